"""Exact top-k search by inner product over impact-ordered postings.

Vectors are indexed in blocks.  A block lists, for each dimension, which vectors
have a component there and how large its impact is, in segments of falling
impact.  A search takes the segments of all dimensions level by level, highest
impact first, and adds up partial scores.  After a level, what is still missing
from a score is bounded by the length of the query and of the vector's unread
rest.  The search stops only when this proves that few vectors can still be
among the best; those are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkforge.session import materialize

BLOCK = 4096
QUERIES = 256


def quantized(vector: Column, scale: int = 64) -> Column:
    """Each component times ``scale``, rounded down; null for vectors that are null or hold null or non-finite values."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class ImpactIndex:
    """Postings of one block of vectors in segments of falling impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        size = np.abs(vectors)
        level = np.ceil(np.log2(size + 1.0)).astype(np.int64)  # 0 for no impact, else the number of bits
        self.levels = []
        for now in range(int(level.max(initial=0)), 0, -1):
            segments = [(d, np.flatnonzero(level[:, d] == now)) for d in range(vectors.shape[1])]
            rest = np.where(level < now, vectors, 0).astype(np.float64)
            self.levels.append(([(d, rows, vectors[rows, d]) for d, rows in segments if len(rows)], np.sqrt((rest * rest).sum(axis=1))))

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query: its id, and ids and scores of the ``k`` best other vectors of the block."""
        largest = float(np.abs(self.vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * queries.shape[1]
        kind = np.float32 if largest < 1 << 24 else np.float64
        partial = np.zeros((len(self.ids), len(ids)), kind)
        possible = np.ones(partial.shape, bool)
        lengths, weights = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1)), np.ascontiguousarray(queries.T.astype(kind))
        itself = self.ids[:, None] == ids
        for segments, rest in self.levels:
            for d, rows, impact in segments:
                partial[rows] += impact[:, None].astype(kind) * weights[d]
            missing = np.outer(rest, lengths) * (1 + 1e-6) + largest * 1e-6 * (kind is np.float64)
            if len(self.ids) > k + 1 and rest.max() < 16:
                sure = np.where(itself, -np.inf, partial - missing)
                least = np.partition(sure, len(sure) - k, axis=0)[len(sure) - k]
                possible = partial + missing >= least
                if possible.mean() < 0.1:  # proven: no other vector can be among the k best
                    break
        possible &= ~itself
        for q in range(len(ids)):
            rows = np.flatnonzero(possible[:, q])
            score = self.vectors[rows] @ queries[q]
            best = np.lexsort((self.ids[rows], -score))[:k]
            yield int(ids[q]), self.ids[rows[best]], score[best]


def _packed(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Vectors in blocks of about ``size``: ``(block, ids, data, bytes)``, components taking as few ``bytes`` as the block allows."""
    blocks = vectors.count() // size + 1

    def pack(table: pa.Table) -> pa.Table:
        parts = table["vector"].to_pylist()
        wide = max(map(len, parts))
        data = np.array([v + [0] * (wide - len(v)) for v in parts], np.int64).reshape(len(parts), wide)
        top = max(int(data.max(initial=0)), -int(data.min(initial=0)) - 1)
        size = next((n for n in (1, 2, 4) if 0 <= top < 1 << 8 * n - 1), 8)
        return pa.table({"block": table["block"][:1], "ids": [np.asarray(table["id"], np.int64).tobytes()], "data": [data.astype(f"i{size}").tobytes()], "bytes": pa.array([size], pa.int32())})

    rows = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return materialize(rows.groupBy("block").applyInArrow(pack, "block int, ids binary, data binary, bytes int"), name)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, without the query itself.

    Both tables have ``id`` (a unique integer) and ``vector`` (integers; shorter
    ones count as filled up with zeros).  Rows with a null vector take no part.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and all vectors are returned if there are fewer than ``k``.
    """
    index = _packed(vectors.where("vector is not null"), BLOCK, "vectors")
    asked = _packed(queries.where("vector is not null"), QUERIES, "queries")
    # Every block of queries meets every block of vectors once.  The copies of the queries outgrow by far the stored
    # ones, by which Spark would judge them small enough for a broadcast, so they have to be shuffled.
    blocks = index.count()
    asked = asked.select(F.col("ids").alias("query_ids"), F.col("data").alias("query_data"), F.col("bytes").alias("query_bytes"), F.explode(F.sequence(F.lit(0), F.lit(max(0, index.agg(F.max("block")).first()[0] or 0)))).alias("block"))
    pairs = asked.repartition(max(1, blocks), "block").hint("merge").join(index, "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, own = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                block, query_ids, query_data, query_bytes, ids, data, size = (column[row].as_py() for column in batch.columns)
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                asked_for, stored = (np.frombuffer(d, f"i{n}").reshape(len(i), -1).astype(np.int64) for d, n, i in ((query_data, query_bytes, query_ids), (data, size, ids)))
                wide = max(asked_for.shape[1], stored.shape[1])
                asked_for, stored = (np.pad(v, ((0, 0), (0, wide - v.shape[1]))) for v in (asked_for, stored))
                if held != (block, wide):
                    held, own = (block, wide), ImpactIndex(ids, stored)
                found = list(own.search(query_ids, asked_for, k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)), *(pa.array(np.concatenate([f[i] for f in found]).astype(np.int64)) for i in (1, 2))],
                    names=["query_id", "vec_id", "score"],
                )

    found = pairs.select("block", "query_ids", "query_data", "query_bytes", "ids", "data", "bytes").mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
