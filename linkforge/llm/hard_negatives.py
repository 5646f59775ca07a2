"""Hard negatives for contrastive training, by the threshold algorithm.

An anchor's positives are the vectors of its own label that score highest
against it.  A hard negative of such a pair has another label and scores nearly
as high as the positive, but not higher.

Vectors are stored in blocks of one label.  A block has, for every dimension, a
list of its vectors sorted by that component.  A search walks all lists at once,
from the large end where the anchor's component is positive and from the small
end where it is negative.  Each vector that turns up is scored in full.  No
vector that has not turned up can score more than the components last seen
would give together: the threshold.  The walk ends once the threshold lies
strictly below the last place of every result that is still wanted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkforge.operators.scan import gap_free_index
from linkforge.session import materialize

BLOCK = 4096
ANCHORS = 256
#: List entries read per dimension before the threshold is looked at for the first time; each later step doubles the depth.
DEPTH = 16

EVERYTHING = (-(1 << 63), (1 << 63) - 1)


class SortedLists:
    """One block of vectors with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, self.order, axis=0)
        self.largest = int(np.abs(vectors).max(initial=0))
        self.exact: dict[type, np.ndarray] = {}

    def _scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Exact integer scores; floating-point numbers hold them as long as they stay small enough."""
        most = self.largest * int(np.abs(anchor).sum())
        kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
        if kind not in self.exact:
            self.exact[kind] = self.vectors.astype(kind)
        return (self.exact[kind][rows] @ anchor.astype(kind)).astype(np.int64)

    def fitted(self, anchor: np.ndarray) -> np.ndarray:
        """The anchor with as many components as the vectors; missing ones are zero."""
        wide = self.vectors.shape[1]
        return np.pad(anchor[:wide], (0, max(0, wide - len(anchor))))

    def best(self, anchor: np.ndarray, itself: int, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, lowest and highest included, ids and scores of its ``k`` best vectors; ties go to smaller ids."""
        n = len(self.ids)
        seen, scored = np.zeros(n, bool), np.zeros(n, bool)
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        found = [(ids, scores)] * len(windows)
        at, depth = 0, DEPTH
        while at < n:
            stop = min(n, at + depth)
            seen[self.order[n - stop : n - at, up].ravel()] = True
            seen[self.order[at:stop, down].ravel()] = True
            if stop == n:
                seen[:] = True  # also reached when the anchor is zero everywhere
            new = np.flatnonzero(seen & ~scored)
            scored[new] = True
            new = new[self.ids[new] != itself]
            got = self._scores(new, anchor)
            threshold = int(self.sorted[n - stop, up] @ anchor[up]) + int(self.sorted[stop - 1, down] @ anchor[down])
            done = True
            for w, (low, high) in enumerate(windows):
                fits = (got >= low) & (got <= high)
                ids, scores = np.append(found[w][0], self.ids[new[fits]]), np.append(found[w][1], got[fits])
                keep = np.lexsort((ids, -scores))[:k]
                found[w] = ids[keep], scores[keep]
                last = int(found[w][1][-1]) if len(keep) == k else low
                done &= threshold < last
            if done:
                break
            at, depth = stop, depth * 2
        return found


def quantized(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null for vectors that are null or hold null or non-finite values."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.to_pylist()
    width = max(map(len, rows))
    return np.array([v + [0] * (width - len(v)) for v in rows], np.int64).reshape(len(rows), width)


def _packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Vectors of one label in packs of about ``size``: ``(label, part, ids, data, tops)``."""
    sizes = rows.groupBy("label").agg(F.ceil(F.count("*") / size).alias("parts"))
    dealt = rows.join(sizes, "label").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))

    def pack(table: pa.Table) -> pa.Table:
        ids, data = np.asarray(table["id"], np.int64), _matrix(table["vector"])
        one = {"label": table["label"][:1], "part": table["part"][:1], "ids": [ids.tobytes()], "data": [data.tobytes()]}
        return pa.table(one | {"tops": pa.array([table["tops"].to_pylist()], pa.list_(pa.list_(pa.int64())))})

    shape = "label bigint, part bigint, ids binary, data binary, tops array<array<bigint>>"
    return materialize(dealt.groupBy("label", "part").applyInArrow(pack, shape), name)


def _numbered(packs: DataFrame) -> DataFrame:
    """Give packs the numbers ``block``, so that those of one label follow each other from ``first`` to ``last``."""
    names = gap_free_index(packs.select("label", "part"), ["label", "part"], "block")
    ends = names.groupBy("label").agg(F.min("block").alias("first"), F.max("block").alias("last"))
    return materialize(packs.join(names.join(ends, "label"), ["label", "part"]), "blocks")


def _search(blocks: DataFrame, anchors: DataFrame, same_label: bool, k: int, least_percent: int = 0) -> DataFrame:
    """The ``k`` best vectors of the anchors' own label, or of all others below each score in ``tops``: ``(anchor_id, top, rank, vec_id, score)``."""
    total = blocks.count()
    ends = blocks.select("label", "first", "last").distinct()
    own = F.coalesce(F.col("number").between(F.col("first"), F.col("last")), F.lit(False))
    asked = anchors.join(ends, "label", "left").withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(max(total, 1) - 1))))
    asked = asked.where(own if same_label else ~own).select(F.col("number").cast("bigint").alias("block"), F.lit(1).alias("turn"), "ids", "data", "tops")
    # A block of vectors comes first in its task, then the anchors that search it.
    rows = blocks.select("block", F.lit(0).alias("turn"), "ids", "data", "tops").union(asked)
    rows = rows.repartition(max(total, 1), "block").sortWithinPartitions("block", "turn")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = None
        for batch in batches:
            for at in range(batch.num_rows):
                _, turn, ids, data, tops = (column[at].as_py() for column in batch.columns)
                ids = np.frombuffer(ids, np.int64)
                data = np.frombuffer(data, np.int64).reshape(len(ids), -1)
                if turn == 0:
                    lists = SortedLists(ids, data)
                    continue
                out = []
                for i, anchor, highest in zip(ids.tolist(), data, tops, strict=True):
                    windows = [EVERYTHING] if same_label else [(-(-least_percent * top // 100), top) for top in highest]
                    found = lists.best(lists.fitted(anchor), i, windows, k)
                    out += [(i, top, *best) for (_, top), best in zip(windows, found, strict=True)]
                sizes = [len(o[2]) for o in out]
                columns = [np.repeat(np.array([o[c] for o in out], np.int64), sizes) for c in (0, 1)]
                columns += [np.concatenate([np.zeros(0, np.int64), *(o[c] for o in out)]) for c in (2, 3)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "top", "vec_id", "score"])

    found = rows.mapInArrow(run, "anchor_id bigint, top bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "top").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    Both tables have ``id`` (unique), ``label`` (integers) and ``vector``
    (integers, see :func:`quantized`; shorter ones count as filled up with zeros).
    An anchor's positives are the ``positives`` other vectors of its label with the
    highest inner products.  The negatives of a pair have another label and score
    between ``least_percent`` of the positive's score and that score, so a positive
    below zero has none.  Ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows with a null label or vector take no part.  A row never
    meets itself, judged by its id.
    """
    usable = F.col("label").isNotNull() & F.col("vector").isNotNull()
    none = F.expr("cast(array() as array<bigint>)").alias("tops")
    vectors, anchors = (t.where(usable).select("id", F.col("label").cast("bigint").alias("label"), "vector", none) for t in (vectors, anchors))
    blocks = _numbered(_packed(vectors, BLOCK, "vectors"))
    found = _search(blocks, _packed(anchors, ANCHORS, "anchors"), True, positives)
    found = materialize(found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    tops = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("tops"))
    hard = _search(blocks, _packed(anchors.drop("tops").join(tops, "id"), ANCHORS, "windows"), False, negatives, least_percent)
    hard = hard.select("anchor_id", F.col("top").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(hard, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
