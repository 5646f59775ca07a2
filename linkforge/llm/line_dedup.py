"""Reversible deduplication of lines across documents.

The exact state is a table of references: one row for each line and document
that holds it, with +1 when the document came and -1 when it was deleted.  From
it follow the exact reference counts of repeated lines.  A cuckoo filter for
each shard of line keys holds the repeated lines; cleaning asks the filters
first, so only lines that are perhaps repeated are joined with the exact counts.
Because references can be taken back and cuckoo filters can forget, deleting
documents restores the lines that they alone made repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.llm.cuckoo import CuckooFilter, line_key
from linkforge.session import materialize

SHARDS = 64
#: Repeated lines of one shard, at most on average; the number of shards grows with them.
SHARD_LINES = 1 << 17
#: Filters up to this size in all are sent to every task; larger ones go only where lines of their shard are.
FILTER_BYTES = 64 << 20
#: Tasks among which the lines of one shard are then dealt out, each with a copy of the filter.
SPREAD = 16


@dataclass(frozen=True)
class LineIndex:
    """State after some insertions and deletions; every version stays valid."""

    references: DataFrame  # line, doc, change
    repeated: DataFrame  # line, n_docs, last
    filters: DataFrame  # shard, slots
    min_docs: int
    min_chars: int
    shards: int


def new_index(spark: SparkSession, min_docs: int = 3, min_chars: int = 20) -> LineIndex:
    """An empty index of lines with ``min_chars`` characters or more that count as repeated from ``min_docs`` documents on."""
    return LineIndex(
        spark.createDataFrame([], "line binary, doc bigint, change int"),
        spark.createDataFrame([], "line binary, n_docs bigint, last bigint"),
        spark.createDataFrame([], "shard int, slots binary"),
        min_docs,
        min_chars,
        SHARDS,
    )


def _live(references: DataFrame) -> DataFrame:
    return references.groupBy("line", "doc").agg(F.sum("change").alias("held")).where("held > 0")


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int").alias("shard")


def _update(index: LineIndex, change: DataFrame) -> LineIndex:
    """Add reference changes, recount, and bring the filters up to date."""
    references = index.references.union(materialize(change, "references"))
    counts = _live(references).groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc").alias("last")).where(F.col("n_docs") >= index.min_docs)
    repeated = materialize(counts.select("line", "n_docs", "last"), "repeated")
    shards, known, stored_filters, needed = index.shards, index.repeated, index.filters, repeated.count() // SHARD_LINES + 1
    if needed > shards:  # more and smaller shards, whose filters are all made anew
        shards, known, stored_filters = 2 * needed, known.limit(0), stored_filters.limit(0)
    before, now = (r.select(_shard(shards), "line", F.lit(1).alias(name)) for r, name in ((known, "was"), (repeated, "is")))
    flips = before.join(now, ["shard", "line"], "full").where("was is null or is is null").select("shard", "line", F.col("is").isNotNull().alias("added"))

    def apply(changes: pa.Table, stored: pa.Table) -> pa.Table:
        lines, added = changes["line"].to_pylist(), changes["added"].to_pylist()
        number = (changes if len(lines) else stored)["shard"][0].as_py()
        held = CuckooFilter(stored["slots"][0].as_py()) if stored.num_rows else CuckooFilter(2 * len(lines))
        for line, new in zip(lines, added, strict=True):
            if not new:
                held.remove(line)
        full = not all(held.add(line) for line, new in zip(lines, added, strict=True) if new)
        return pa.table({"shard": pa.array([number], pa.int32()), "slots": pa.array([None if full else bytes(held)], pa.binary())})

    def rebuild(lines: pa.Table) -> pa.Table:
        keys, room = lines["line"].to_pylist(), 2 * lines.num_rows
        while not all(map((held := CuckooFilter(room)).add, keys)):
            room *= 2
        return pa.table({"shard": lines["shard"][:1], "slots": pa.array([bytes(held)], pa.binary())})

    kind = "shard int, slots binary"
    filters = materialize(flips.groupBy("shard").cogroup(stored_filters.groupBy("shard")).applyInArrow(apply, kind), "filters")
    full = filters.where("slots is null").select("shard")
    rebuilt = repeated.select(_shard(shards), "line").join(full, "shard", "left_semi").select("shard", "line").groupBy("shard").applyInArrow(rebuild, kind)
    filters = materialize(filters.where("slots is not null").union(rebuilt), "filters")
    return replace(index, references=references, repeated=repeated, filters=filters, shards=shards)


def add_documents(index: LineIndex, df: DataFrame, key: str = "doc_id", text: str = "text") -> LineIndex:
    """Count the lines of new documents.  Rows with a null key are left out; a key must not be added twice."""
    least = index.min_chars

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, docs = [], []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = {line_key(line, least) for line in (value.as_py() or "").split("\n")} - {None}
                lines += own
                docs += [doc] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()), pa.array(docs, pa.int64())], names=["line", "doc"])

    rows = df.where(F.col(f"`{key}`").isNotNull()).select(F.col(f"`{key}`").cast("bigint"), F.col(f"`{text}`"))
    return _update(index, rows.mapInArrow(run, "line binary, doc bigint").select("line", "doc", F.lit(1).alias("change")))


def delete_documents(index: LineIndex, ids: DataFrame, key: str = "doc_id") -> LineIndex:
    """Take back the references of deleted documents; ids that are not held change nothing."""
    gone = ids.select(F.col(f"`{key}`").cast("bigint").alias("doc")).distinct()
    return _update(index, _live(index.references).join(gone, "doc", "left_semi").select("line", "doc", F.lit(-1).alias("change")))


def _ask_dealt_filters(index: LineIndex, live: DataFrame) -> DataFrame:
    """Leave out lines that are surely not repeated, by filters that travel to the lines of their shard.

    Sorting puts a filter before its lines, so a task holds one filter at a time.
    """
    none = F.lit(None)
    lines = live.select(_shard(index.shards), F.pmod(F.xxhash64("doc"), F.lit(SPREAD)).cast("int").alias("part"), "doc", "line", none.cast("binary").alias("slots"))
    filters = index.filters.select("shard", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))), none.cast("bigint"), none.cast("binary"), "slots")
    dealt = lines.union(filters).repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("slots").isNull())

    def perhaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, held = None, None
        for batch in batches:
            shards, hit = np.asarray(batch.column(0)), np.zeros(batch.num_rows, bool)
            is_filter = np.asarray(batch.column(4).is_valid().to_numpy(zero_copy_only=False))
            starts = np.union1d([0], np.flatnonzero(is_filter | (np.diff(shards, prepend=shards[:1]) != 0))) if len(shards) else []
            for low, high in zip(starts, [*starts[1:], len(shards)], strict=True):
                if is_filter[low]:
                    of, held = shards[low], CuckooFilter(batch.column(4)[int(low)].as_py())
                    low += 1
                if low < high and of == shards[low]:
                    keys = np.frombuffer(b"".join(batch.column(3)[int(low) : int(high)].to_pylist()), np.uint8).reshape(-1, 16)
                    hit[low:high] = held.may_hold(keys)
            yield batch.filter(pa.array(hit)).select([3, 2])

    return dealt.mapInArrow(perhaps, "line binary, doc bigint")


def lines_to_drop(index: LineIndex) -> DataFrame:
    """Per document, the keys of repeated lines that a later document keeps: ``(doc, lines)``."""
    live = _live(index.references).select("line", "doc")
    size = index.filters.agg(F.coalesce(F.sum(F.length("slots")), F.lit(0))).first()[0]
    if size <= FILTER_BYTES:
        shared = live.sparkSession.sparkContext.broadcast({r["shard"]: bytes(r["slots"]) for r in index.filters.collect()})

        def perhaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = {shard: CuckooFilter(slots) for shard, slots in shared.value.items()}
            for batch in batches:
                shards, hit = np.asarray(batch.column(2)), np.zeros(batch.num_rows, bool)
                keys = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(-1, 16)
                order = np.argsort(shards, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
                    if len(part) and (own := filters.get(int(shards[part[0]]))):
                        hit[part] = own.may_hold(keys[part])
                yield batch.filter(pa.array(hit)).select([0, 1])

        live = live.select("line", "doc", _shard(index.shards)).mapInArrow(perhaps, "line binary, doc bigint")
    else:
        live = _ask_dealt_filters(index, live)
    drops = materialize(live, "perhaps").join(index.repeated.select("line", "last"), "line").where(F.col("doc") != F.col("last"))
    return drops.groupBy("doc").agg(F.collect_list("line").alias("lines"))


def drop_repeated_lines(index: LineIndex, df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove repeated lines from indexed documents; the document with the largest key keeps its own.

    Changes ``text`` and adds ``n_lines`` (before) and ``n_dropped``.  Columns of
    these names are replaced; the others stay.  Null texts count as one empty
    line and become empty.  Rows that are not in the index stay as they are.
    """
    keep = [c for c in df.columns if c not in (text, "n_lines", "n_dropped")]
    rows = df.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("__text"), F.col(f"`{key}`").cast("bigint").alias("__doc"))
    drops = materialize(lines_to_drop(index), "drops").withColumnsRenamed({"doc": "__doc", "lines": "__lines"})
    joined = rows.join(drops.hint("shuffle_hash"), "__doc", "left").select(*[F.col(f"`{c}`") for c in keep], "__text", "__lines")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema[:-2]), f"`{text}` string", "n_lines bigint", "n_dropped bigint"])
    least = index.min_chars

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for value, gone in zip(*batch.columns[-2:], strict=True):
                lines = (value.as_py() or "").split("\n")
                away = set(gone.as_py() or ())
                left = [line for line in lines if line_key(line, least) not in away] if away else lines
                texts.append("\n".join(left))
                before.append(len(lines))
                dropped.append(len(lines) - len(left))
            made = [pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *made], names=[*keep, text, "n_lines", "n_dropped"])

    return joined.mapInArrow(run, schema)
