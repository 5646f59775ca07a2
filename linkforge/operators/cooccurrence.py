"""Count which items occur together, without a row for every pair of every group.

Items are numbered and dealt out to blocks.  A group sends each pair of blocks the
items that it has there, which is far less than their pairs if the group is large,
and a table of two blocks is counted at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.session import materialize

BLOCK = 2048
#: So many pairs are expanded at once; more than a single row can have.
PAIRS = 2 * BLOCK * BLOCK


def _pair_codes(left: pa.ListArray, right: pa.ListArray) -> Iterator[np.ndarray]:
    """``item * BLOCK + other`` for every item of a row's left list with every one of its right list."""
    n, m = (np.diff(np.asarray(side.offsets)).astype(np.int64) for side in (left, right))
    first, second = (np.asarray(side.flatten()).astype(np.int64) for side in (left, right))
    start, other = np.cumsum(n) - n, np.cumsum(m) - m
    ends = np.cumsum(n * m)
    at = 0
    while at < len(n):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS, "right")))
        item = np.arange(start[at], start[stop - 1] + n[stop - 1])
        row = np.repeat(np.arange(at, stop), n[at:stop])
        size = m[row]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        yield np.repeat(first[item] * BLOCK, size) + second[np.repeat(other[row], size) + within]
        at = stop


def _counted(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Pairs in at least ``least`` groups, from rows ``(i, j, left, right)`` in order of the blocks ``i`` and ``j``."""
    cell, few, table = None, [], None

    def found() -> Iterator[pa.RecordBatch]:
        if table is not None:
            code = np.flatnonzero(table >= least)
            n = table[code]
        elif few:
            code, n = np.unique(np.concatenate(few), return_counts=True)
            code, n = code[n >= least], n[n >= least]
        else:
            return
        a, b = cell[0] * BLOCK + code // BLOCK, cell[1] * BLOCK + code % BLOCK
        for at in range(0, len(code), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(c[at : at + (1 << 16)].astype(np.int64)) for c in (a, b, n)], names=["a", "b", "n"])

    for batch in batches:
        i, j = (np.asarray(batch.column(c)) for c in (0, 1))
        edges = np.flatnonzero((np.diff(i) != 0) | (np.diff(j) != 0)) + 1
        for at, stop in zip([0, *edges], [*edges, batch.num_rows], strict=True):
            if at == stop:
                continue
            if cell != (i[at], j[at]):
                yield from found()
                cell, few, table = (i[at], j[at]), [], None
            part = batch.slice(at, stop - at)
            for codes in _pair_codes(*(pa.concat_arrays([part.column(c)]) for c in (2, 3))):
                if cell[0] == cell[1]:
                    codes = codes[codes // BLOCK < codes % BLOCK]
                few.append(codes)
                if table is not None or sum(map(len, few)) > BLOCK * BLOCK // 4:
                    table = np.zeros(BLOCK * BLOCK, np.int64) if table is None else table
                    for some in few:
                        np.add.at(table, some, 1)
                    few = []
    yield from found()


def common_groups(members: DataFrame, least: int) -> DataFrame:
    """Pairs ``a < b`` of items that at least ``least`` groups have in common, with their number: ``(a, b, n)``.

    ``members`` has distinct rows ``(group, item)``; items are numbers from 0 without large gaps.
    """
    block = F.floor(F.col("item") / BLOCK).cast("int")
    parts = members.groupBy("group", block.alias("block")).agg(F.collect_list((F.col("item") % BLOCK).cast("int")).alias("items"))
    parts = materialize(parts, "blocks")
    left = parts.select("group", F.col("block").alias("i"), F.col("items").alias("left"))
    right = parts.select("group", F.col("block").alias("j"), F.col("items").alias("right"))
    cells = left.join(right.hint("merge"), "group").where("i <= j").select("i", "j", "left", "right")
    return cells.repartition("i", "j").sortWithinPartitions("i", "j").mapInArrow(lambda batches: _counted(batches, least), "a bigint, b bigint, n bigint")
