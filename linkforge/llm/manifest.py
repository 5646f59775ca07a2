"""A Merkle manifest of a table: one digest for all rows, and a short proof for each.

Every row is a leaf.  The leaves of a group (such as a source) form a tree in
which 16 consecutive nodes become one, up to the group's root; the roots of the
groups form a tree of the same kind, up to the root of the table.

Only every second level is stored.  A proof needs the levels between as well:
for each stored node, the subtree below it is rebuilt from its at most 256
stored descendants, the siblings along each path are read off, and the rebuilt
nodes are dropped again.  All steps are built-in functions on rows of bounded
size, so a group with a third of all rows is spread like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkforge.operators.scan import gap_free_index
from linkforge.session import materialize

WIDTH = 16
#: One level in this many is stored.
STORED = 2
_SPAN = WIDTH**STORED
_PATH = "array<struct<before:string,after:string>>"


@dataclass
class Tree:
    """Stored levels of one or more trees: ``(tree, position, height, node)``, the lowest level also with ``row``.

    ``height`` counts the levels above the leaves.  A tree is on all stored
    levels up to the first that lies no lower than its root.
    """

    levels: list[DataFrame]


@dataclass
class Manifest:
    """``rows`` is the tree of leaves by group, ``groups`` that of the groups' roots; ``root`` is null for an empty table."""

    rows: Tree
    groups: Tree
    root: str | None


def encoded(values: Sequence[Column]) -> Column:
    """The digest of some values, each as its byte count, a colon and its text, or ``-`` for null."""
    parts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(p), F.lit(":"), p), F.lit("-")) for p in parts]), 256)


def _between(nodes: Column, start: Column, stop: Column) -> Column:
    """Nodes ``start`` to before ``stop``, counted from 0, joined."""
    return F.array_join(F.slice(nodes, start.cast("int") + 1, F.greatest(F.lit(0), stop - start).cast("int")), "")


def _subtrees(level: DataFrame, height: int) -> DataFrame:
    """The subtree over each run of stored nodes: ``level0`` holds the nodes, ``level1`` and so on the rebuilt ones above them."""
    rows = level.where(F.col("height") > height)
    children = F.struct(*[c for c in ("position", "node", "row") if c in level.columns])
    runs = rows.groupBy("tree", F.floor(F.col("position") / _SPAN).alias("parent"), "height").agg(
        F.array_sort(F.collect_list(children)).alias("children")
    )
    runs = runs.withColumn("level0", F.col("children.node"))
    for k in range(STORED):
        below = F.col(f"level{k}")
        starts = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / WIDTH).cast("int"))
        above = F.transform(starts, lambda run: F.sha2(_between(below, run * WIDTH, run * WIDTH + WIDTH), 256))
        runs = runs.withColumn(f"level{k + 1}", F.when(F.col("height") > height + k, above).otherwise(below))
    return runs


def grow(leaves: DataFrame) -> Tree:
    """Build trees from ``(tree, position, node)``, positions counting from 0 in each tree, and store every second level."""
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("n"))
    height = F.size(F.filter(F.array(*[F.lit(WIDTH**k).cast("bigint") for k in range(15)]), lambda most: most < F.col("n")))
    levels = [materialize(leaves.join(sizes.select("tree", height.alias("height")), "tree"), "tree-0")]
    tallest = levels[0].agg(F.max("height")).first()[0] or 0
    for at in range(0, tallest, STORED):
        runs = _subtrees(levels[-1], at)
        top = F.element_at(f"level{STORED}", 1)
        levels.append(materialize(runs.select("tree", F.col("parent").alias("position"), "height", top.alias("node")), f"tree-{at + STORED}"))
    return Tree(levels)


def roots(tree: Tree) -> DataFrame:
    """The root of each tree: ``(tree, root)``."""
    tops = [level.where(F.col("height") <= k * STORED).select("tree", F.col("node").alias("root")) for k, level in enumerate(tree.levels)]
    out = tops[0]
    for top in tops[1:]:
        out = out.union(top)
    return out


def paths(tree: Tree, above: DataFrame) -> DataFrame:
    """The siblings on the way from each leaf to the root: ``(tree, position, node, row, top, path)``.

    ``above`` holds ``(tree, path)``, the way on from each tree's root, ``top``.
    A step of a path has the joined siblings ``before`` and ``after`` the node.
    """
    found = None
    for k in reversed(range(len(tree.levels))):
        level, height = tree.levels[k], k * STORED
        columns = [c for c in ("position", "node", "row") if c in level.columns]
        reached = level.where(F.col("height") <= height).join(above, "tree").select("tree", *columns, F.col("node").alias("top"), "path")
        if found is not None:
            onward = found.select("tree", F.col("position").alias("parent"), "top", F.col("path").alias("onward"))
            runs = _subtrees(level, height).join(onward, ["tree", "parent"])

            def way(child: Column, i: Column) -> Column:
                steps = []
                for up in range(STORED):
                    nodes, at = F.col(f"level{up}"), F.floor(i / WIDTH**up)
                    start = F.floor(at / WIDTH) * WIDTH
                    steps.append(F.struct(_between(nodes, start, at).alias("before"), _between(nodes, at + 1, start + WIDTH).alias("after")))
                taken = F.slice(F.array(*steps), 1, F.least(F.lit(STORED), F.col("height") - height))
                return F.struct(*[child[c].alias(c) for c in columns], F.concat(taken, F.col("onward")).alias("path"))

            below = runs.select("tree", "top", F.inline(F.transform("children", way)))
            reached = reached.union(below.select(*reached.columns))
        found = reached
    return found


def build(df: DataFrame, key: str, group: str, columns: Sequence[str]) -> Manifest:
    """Build the manifest of ``df``: leaves are the digests of ``columns``, in order of ``key`` within each ``group``.

    Groups come in byte order, null first.  Rows with equal keys are ordered by
    their digests, rows with a null key come first.  An empty table has no root.
    """
    leaves = df.select(F.col(f"`{group}`").alias("group"), F.col(f"`{key}`").alias("key"), encoded([F.col(f"`{c}`") for c in columns]).alias("node"))
    placed = materialize(gap_free_index(materialize(leaves, "leaves"), ["group", "key", "node"], "at"), "ordered-leaves")
    groups = materialize(gap_free_index(placed.groupBy("group").agg(F.min("at").alias("first")), ["group"], "tree"), "groups")
    rows = placed.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
    rows = grow(rows.select("tree", (F.col("at") - F.col("first")).alias("position"), "node", F.struct("key").alias("row")))
    tops = grow(roots(rows).select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("position"), F.col("root").alias("node")))
    root = roots(tops).first()
    return Manifest(rows, tops, root and root["root"])


def _paths_to_root(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    start = leaves.sparkSession.range(1).select(F.col("id").alias("tree"), F.expr(f"cast(array() as {_PATH})").alias("path"))
    groups = paths(manifest.groups, start).select(F.col("position").alias("tree"), "path")
    found = paths(Tree([leaves, *manifest.rows.levels[1:]]), groups)
    return found.select("row.*", F.col("node").alias("leaf"), F.col("top").alias("subroot"), F.lit(manifest.root).alias("root"), "path")


def proofs(manifest: Manifest) -> DataFrame:
    """The proof of every row: ``key``, ``leaf``, ``subroot`` (its group's root), ``root`` and ``path``.

    ``path`` lists, from the leaf up, the digests ``before`` and ``after`` the node in its run; :func:`folded` follows it.
    """
    return _paths_to_root(manifest, manifest.rows.levels[0])


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def verify(manifest: Manifest, df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Check a copy of the table against its manifest, row by row.

    Returns one row per row of the manifest: ``key``, ``leaf``, ``subroot``,
    ``root``, ``path``, ``folded_root`` (where the copy's row leads) and
    ``verified``.  A row that the copy lacks leads nowhere and is not verified;
    rows that only the copy has are not listed.  Rows with equal keys are matched
    in order of their digests.
    """
    nth = F.row_number().over(Window.partitionBy("key").orderBy("node")).alias("nth")
    leaves = manifest.rows.levels[0].select("tree", "position", "height", "node", F.col("row.key").alias("key"))
    copy = df.select(F.col(f"`{key}`").alias("key"), encoded([F.col(f"`{c}`") for c in columns]).alias("node"))
    copy = copy.select(F.col("key").alias("copy_key"), F.col("node").alias("copy_leaf"), nth.alias("copy_nth"))
    both = leaves.select("*", nth).join(copy, F.col("key").eqNullSafe(F.col("copy_key")) & (F.col("nth") == F.col("copy_nth")), "left")
    both = materialize(both.select("tree", "position", "height", "node", F.struct("key", "copy_leaf").alias("row")), "compared-leaves")
    found = _paths_to_root(manifest, both).withColumn("folded_root", folded(F.col("copy_leaf"), F.col("path")))
    return found.select("key", "leaf", "subroot", "root", "path", "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))


def siblings_digest(path: Column) -> Column:
    """The digest of all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
