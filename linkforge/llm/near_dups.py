"""Near-duplicate texts: a Jaccard join on word n-grams by MinHash banding.

Texts with the same n-gram set form one class, and one member stands for it.
Band hashes bring together classes that may be similar; connected buckets give
candidate clusters, and inside a cluster every pair is compared on full n-gram
sets.  Clusters are compared in blocks of bounded size, so a cluster with very
many members spreads over many tasks, and pairs are counted inside the tasks
instead of being returned as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.llm.groups import connected_groups
from linkforge.llm.shingles import MinHash, choose_bands, shingles
from linkforge.session import materialize

#: Members of a cluster compared in one task.
BLOCK = 1000
COLUMNS = 4096


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    sizes = list(map(len, sets))
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column)[column] > 1
    new = np.cumsum(np.bincount(column, minlength=len(values)) > 1) - 1
    owner, column = owner[shared], new[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = int(column[-1]) + 1 if len(column) else 0
    for at in range(0, width, COLUMNS):
        lo, hi = np.searchsorted(column, [at, at + COLUMNS])
        part = np.zeros((len(sets), min(COLUMNS, width - at)), np.float32)
        part[owner[lo:hi], column[lo:hi] - at] = 1
        out += part @ part.T
    return out


def forest(near: np.ndarray) -> list[tuple[int, int]]:
    """Links that keep connected what a symmetric matrix of links connects."""
    out, new = [], np.ones(len(near), bool)
    for root in range(len(near)):
        if not new[root]:
            continue
        new[root], queue = False, [root]
        while queue:
            i = queue.pop()
            found = np.flatnonzero(near[i] & new)
            new[found] = False
            out += [(i, j) for j in found.tolist()]
            queue += found.tolist()
    return out


def compare(ids: np.ndarray, chunk: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], similarity: float) -> list[tuple[int, int, int | None]]:
    """Links inside one block: rows ``(id, linked documents, other id)``."""
    common = overlaps(sets).astype(np.float64)
    count = np.array(list(map(len, sets)), np.float64)
    near = common >= similarity * (count[:, None] + count - common) - 1e-9
    np.fill_diagonal(near, False)
    if chunk.min() != chunk.max():  # two chunks meet: pairs inside one are counted elsewhere
        near &= chunk[:, None] != chunk
    linked = near @ sizes
    rows = [(int(i), int(n), None) for i, n in zip(ids, linked, strict=True) if n]
    rows += [(int(ids[i]), 0, int(ids[j])) for i, j in forest(near)]
    return rows


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8, words: int = 5, recall: float = 0.999
) -> DataFrame:
    """Link texts whose sets of ``words``-word n-grams have a Jaccard similarity of ``similarity`` or more.

    Returns one row per row of ``df``: the integer ``key``; ``class_id``, the
    smallest key with the same n-gram set; ``group_id``, the smallest key that
    is reached over links; and ``n_links``, how many other rows are similar to
    this one, copies included.  ``recall`` is the probability of finding a pair
    just at the threshold.  Words are lower-cased and separated by white space;
    a text with fewer words is one n-gram.  Null and blank texts link to nothing.
    Keys must be unique.
    """
    bands, rows = choose_bands(similarity, recall)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashing = MinHash(bands, rows)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                out: list[tuple[int | None, int | None, list[int]]] = []
                for t in part.column(1):
                    grams = shingles(t.as_py(), words)
                    low, high = (grams.sum(dtype=np.uint64), (grams * (grams >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64)) if len(grams) else (None, None)
                    hashes = hashing.band_hashes(grams).view(np.int64).tolist() if len(grams) else []
                    out.append((low if low is None else int(low.view(np.int64)), high if high is None else int(high.view(np.int64)), hashes))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array([o[k] for o in out], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.list_(pa.int64()))))],
                    names=["id", "low", "high", "bands"],
                )

    source = df.select(F.col(f"`{key}`").cast("bigint").alias("id"), F.col(f"`{text}`").alias("text"))
    described = materialize(source.mapInArrow(describe, "id bigint, low bigint, high bigint, bands array<bigint>"), "minhash")
    full = described.where(F.col("low").isNotNull())
    classes = materialize(full.groupBy("low", "high").agg(F.min("id").alias("class_id"), F.count("*").alias("n")), "classes")

    # Buckets with two classes or more link their members to the smallest one.
    heads = full.join(classes.where("n > 1"), ["low", "high"], "left").where("class_id is null or id = class_id")
    hashed = materialize(heads.select("id", F.explode("bands").alias("band")), "bands")
    buckets = materialize(hashed.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("band", "first"), "buckets")
    links = hashed.join(buckets, "band").select(F.col("id").alias("a"), F.col("first").alias("b"))
    clusters = materialize(connected_groups(links), "clusters")

    sized = clusters.groupBy("label").agg(F.count("*").alias("members"))
    sized = materialize(sized.select("label", F.ceil(F.col("members") / BLOCK).cast("int").alias("chunks")), "sizes")
    weights = classes.select(F.col("class_id").alias("id"), F.col("n").alias("weight"))
    placed = materialize(
        clusters.join(sized, "label").join(weights, "id").select("id", "label", "chunks", "weight", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int").alias("chunk")),
        "placed",
    )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                grams = pa.array([shingles(t.as_py(), words).tobytes() for t in part.columns[-1]], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], grams], names=[*part.schema.names[:-1], "grams"])

    sets = source.join(placed.hint("shuffle_hash"), "id").select("id", "label", "chunks", "weight", "chunk", "text")
    sets = sets.mapInArrow(gather, "id bigint, label bigint, chunks int, weight bigint, chunk int, grams binary")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    # Small clusters share a task's group; a block of a large one is a group of its own.
    packs = placed.count() // (BLOCK // 2) + 1
    pack = F.when(F.col("chunks") > 1, F.xxhash64("label", "p", "q")).otherwise(F.pmod(F.xxhash64("label"), F.lit(packs)))
    blocks = sets.select("*", other.alias("other")).select(
        "id", "label", "weight", "chunk", "grams", "chunks", F.least("chunk", "other").alias("p"), F.greatest("chunk", "other").alias("q")
    ).withColumn("pack", pack)

    def verify(table: pa.Table) -> pa.Table:
        label = np.asarray(table["label"])
        order = np.argsort(label, kind="stable")
        starts = np.flatnonzero(np.diff(label[order], prepend=label[order][0] - 1))
        ids, chunk, weight = (np.asarray(table[c]) for c in ("id", "chunk", "weight"))
        grams = table["grams"].combine_chunks()
        out: list[tuple[int, int, int | None]] = []
        for part in np.split(order, starts[1:]):
            if len(part) > 1:
                out += compare(ids[part], chunk[part], weight[part], [np.frombuffer(grams[int(i)].as_buffer(), np.uint64) for i in part], similarity)
        return pa.table({name: pa.array([o[k] for o in out], pa.int64()) for k, name in enumerate(("id", "linked", "other"))})

    found = materialize(blocks.groupBy("pack").applyInArrow(verify, "id bigint, linked bigint, other bigint"), "near-links")
    linked = found.groupBy("id").agg(F.sum("linked").alias("linked"))
    groups = connected_groups(found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    heads = classes.select("low", "high", "class_id", "n").join(linked.withColumnRenamed("id", "class_id"), "class_id", "left")
    heads = heads.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
    heads = materialize(heads.select("low", "high", "class_id", F.coalesce("label", "class_id").alias("group_id"), (F.coalesce("linked", F.lit(0)) + F.col("n") - 1).alias("n_links")), "heads")
    return described.join(heads, ["low", "high"], "left").select(
        F.col("id").alias(key),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("group_id", "id").alias("group_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
    )
