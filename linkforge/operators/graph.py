"""Graph building and analytics over edge tables.

The stored link graph is a table of ``(title, links)`` rows; repeated rows and
repeated links are allowed.  Its *edge occurrences* are the exploded links; its
*edges* ``E`` are the distinct ``(src, dst)`` pairs; its *nodes* are all titles
and targets.  Every operator aggregates with partial (map-side) aggregation
first, so a hub target costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkforge.operators.cooccurrence import common_groups
from linkforge.operators.scan import gap_free_index
from linkforge.session import materialize, release


def build_adjacency(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(title, out_degree, links)``: each title's targets sorted by UTF-8 bytes, repeats kept."""
    return (
        edges.groupBy(F.col(src).alias("title"))
        .agg(F.sort_array(F.collect_list(dst)).alias("links"))
        .select("title", F.size("links").cast("bigint").alias("out_degree"), "links")
    )


def edge_occurrences(adjacency: DataFrame) -> DataFrame:
    """One row ``(src, dst)`` per link occurrence."""
    return adjacency.select(F.col("title").alias("src"), F.explode("links").alias("dst"))


def edge_multiplicity(adjacency: DataFrame) -> DataFrame:
    """Distinct edges with their occurrence counts ``(src, dst, n)``."""
    return edge_occurrences(adjacency).groupBy("src", "dst").agg(F.count("*").alias("n"))


def distinct_edges(adjacency: DataFrame) -> DataFrame:
    return edge_occurrences(adjacency).distinct()


def node_table(adjacency: DataFrame) -> DataFrame:
    """All titles and targets, once each, as ``node``."""
    titles = adjacency.select(F.col("title").alias("node"))
    targets = adjacency.select(F.explode("links").alias("node"))
    return titles.unionByName(targets).distinct()


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Simple undirected edges ``(a, b)`` with ``a < b``, self-loops dropped."""
    e = edges.where(F.col(src) != F.col(dst))
    return e.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct()


def target_in_degree(adjacency: DataFrame) -> DataFrame:
    """``(dst, occurrences, linking_titles)`` for every target."""
    return (
        edge_multiplicity(adjacency)
        .groupBy("dst")
        .agg(F.sum("n").cast("bigint").alias("occurrences"), F.count("*").cast("bigint").alias("linking_titles"))
    )


def top_linked_targets(adjacency: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` targets with the most distinct linking titles, ties by target bytes.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of
    ``k`` rows per task; the rank is numbered on those ``k`` rows only.
    """
    top = (
        target_in_degree(adjacency)
        .select("dst", "linking_titles")
        .orderBy(F.col("linking_titles").desc(), F.col("dst").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("linking_titles").desc(), F.col("dst").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "dst", "linking_titles")


def out_degree_histogram(adjacency: DataFrame) -> DataFrame:
    """``(out_degree, titles)``: how many titles have each number of distinct targets."""
    degrees = distinct_edges(adjacency).groupBy("src").agg(F.count("*").alias("out_degree"))
    return degrees.groupBy(F.col("out_degree").cast("bigint").alias("out_degree")).agg(
        F.count("*").cast("bigint").alias("titles")
    )


def dangling_targets(adjacency: DataFrame) -> DataFrame:
    """Targets that are no row's title, with their distinct linking titles."""
    titles = adjacency.select(F.col("title").alias("dst")).distinct()
    return (
        distinct_edges(adjacency)
        .groupBy("dst")
        .agg(F.count("*").cast("bigint").alias("linking_titles"))
        .join(titles, "dst", "left_anti")
    )


def reciprocal_links(adjacency: DataFrame) -> DataFrame:
    """Unordered pairs ``(a, b)``, ``a < b``, linked in both directions."""
    e = distinct_edges(adjacency).where(F.col("src") != F.col("dst"))
    forward = e.where(F.col("src") < F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    backward = e.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return forward.join(backward, ["a", "b"], "left_semi")


def self_links(adjacency: DataFrame) -> DataFrame:
    """Titles linking to themselves, with the number of such link occurrences."""
    return (
        edge_occurrences(adjacency)
        .where(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("title"))
        .agg(F.count("*").cast("bigint").alias("occurrences"))
    )


def duplicate_title_lines(lines: DataFrame) -> DataFrame:
    """Titles on two or more rows of a ``(file, line, title)`` table."""
    per_line = lines.groupBy("title", "line", "file").agg(F.count("*").alias("n"))
    per_text = per_line.groupBy("title", "line").agg(F.sum("n").alias("n"))
    by_file = per_line.groupBy("title").agg(F.countDistinct("file").alias("files"))
    agg = per_text.groupBy("title").agg(F.sum("n").alias("lines"), F.count("*").alias("distinct_lines"))
    return (
        agg.where(F.col("lines") >= 2)
        .join(by_file, "title")
        .select(
            "title",
            F.col("lines").cast("bigint"),
            F.col("distinct_lines").cast("bigint"),
            F.col("files").cast("bigint"),
        )
    )


def two_hop_reach(adjacency: DataFrame, paths_per_task: int = 4_000_000) -> DataFrame:
    """Per title: distinct direct targets and distinct nodes within two hops, itself excluded.

    The two-hop paths come from one equi-join of ``E`` with itself on the middle
    node; paths are deduplicated per ``(title, node)`` before counting.  Nodes are
    numbered, so paths carry no texts.  The join gets a task for every
    ``paths_per_task`` paths, and the paths through a hub are dealt out to several.
    """
    names = materialize(gap_free_index(node_table(adjacency), ["node"], "id"), "nodes")
    sources, targets = (names.select(F.col("node").alias(end), F.col("id").cast("bigint").alias(code)).hint("shuffle_hash") for end, code in (("src", "s"), ("dst", "d")))
    e = distinct_edges(adjacency).join(sources, "src").join(targets, "dst")
    e = materialize(e.where("s != d").select("s", "d"), "links")
    into, out = (e.groupBy(F.col(end).alias("id")).agg(F.count("*").alias(n)) for end, n in (("d", "into"), ("s", "out")))
    paths = materialize(into.join(out.hint("shuffle_hash"), "id").select(F.col("id").alias("d"), (F.col("into") * F.col("out")).alias("n")), "paths")
    parts = max(int(adjacency.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + (paths.agg(F.sum("n")).first()[0] or 0) // paths_per_task)
    hubs = paths.where(F.col("n") > paths_per_task).select("d", F.ceil(F.col("n") / paths_per_task).alias("split"))
    titles = adjacency.select(F.col("title").alias("src")).distinct().join(sources, "src", "left")
    direct = e.groupBy("s").agg(F.count("*").alias("direct"))
    split = F.coalesce("split", F.lit(1).cast("bigint"))
    first = e.join(hubs, "d", "left").select("s", "d", F.pmod(F.xxhash64("s"), split).alias("part"))
    then = e.select(F.col("s").alias("d"), F.col("d").alias("v")).join(hubs, "d", "left").select("d", "v", F.explode(F.sequence(F.lit(0).cast("bigint"), split - 1)).alias("part"))
    second = first.repartition(parts, "d", "part").join(then.repartition(parts, "d", "part").hint("merge"), ["d", "part"])
    second = second.where("s != v").select("s", F.col("v").alias("d"))
    reach = e.unionByName(second).distinct().groupBy("s").agg(F.count("*").alias("reach"))
    return (
        titles.join(direct.hint("shuffle_hash"), "s", "left")
        .join(reach.hint("shuffle_hash"), "s", "left")
        .select(
            F.col("src").alias("title"),
            F.coalesce("direct", F.lit(0)).cast("bigint").alias("direct"),
            F.coalesce("reach", F.lit(0)).cast("bigint").alias("reach"),
        )
    )


def cocited_pairs(adjacency: DataFrame, k: int = 5) -> DataFrame:
    """Target pairs ``a < b`` linked together from at least ``k`` distinct titles.

    A target with fewer than ``k`` linking titles cannot be in such a pair, so
    those edges are dropped first.  The others are counted block by block: a title
    with thousands of targets never becomes a row for each pair of them.
    """
    e = distinct_edges(adjacency)
    popular = e.groupBy("dst").agg(F.count("*").alias("deg")).where(F.col("deg") >= k).select("dst")
    names = gap_free_index(popular, ["dst"], "item")
    pairs = common_groups(e.join(names, "dst").select(F.col("src").alias("group"), "item"), k)
    return (
        pairs.join(names.select(F.col("item").alias("a"), F.col("dst").alias("_a")), "a")
        .join(names.select(F.col("item").alias("b"), F.col("dst").alias("_b")), "b")
        .select(F.col("_a").alias("a"), F.col("_b").alias("b"), F.col("n").alias("co_citations"))
    )


def likely_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of the sets ``(title, size, items)`` that may reach the similarity, see :func:`similar_pages_jaccard`."""
    prefix_len = F.col("size") - F.ceil(F.col("size") * F.lit(threshold)) + 1
    prefix = sets.select("title", "size", F.posexplode(F.slice("items", F.lit(1), prefix_len.cast("int"))).alias("at", "item"))
    # Counts from the first common target on; a pair that fails there fails at its later ones too.
    most_common = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at"))
    return (
        prefix.alias("x")
        .join(
            prefix.alias("y").hint("merge"),
            (F.col("x.item") == F.col("y.item"))
            & (F.col("x.title") < F.col("y.title"))
            & (F.col("y.size") >= F.col("x.size") * F.lit(threshold))
            & (F.col("x.size") >= F.col("y.size") * F.lit(threshold))
            & (most_common * (1 + threshold) >= (F.col("x.size") + F.col("y.size")) * F.lit(threshold) - 1e-6),
        )
        .select(F.col("x.title").alias("a"), F.col("y.title").alias("b"))
        .distinct()
    )


def similar_pages_jaccard(adjacency: DataFrame, min_size: int = 3, threshold: float = 0.5) -> DataFrame:
    """Title pairs whose distinct target sets have Jaccard similarity at least ``threshold``.

    Exact all-pairs similarity join with prefix filtering: targets are ordered
    from rarest to most common, and each set contributes only its first
    ``|S| - ceil(threshold * |S|) + 1`` targets as join keys.  Two sets reaching
    the threshold must share one of those, so pairs that meet only on hub
    targets are never generated.  A size filter prunes further, and every
    candidate is verified on the two sets.  Titles and targets are numbered, so
    a candidate carries numbers instead of texts.
    """
    e = distinct_edges(adjacency)
    sizes = e.groupBy("src").agg(F.count("*").alias("size")).where(F.col("size") >= min_size)
    titles = gap_free_index(sizes, ["src"], "title")
    e = e.join(titles.hint("merge"), "src")
    targets = gap_free_index(e.groupBy("dst").agg(F.count("*").alias("df")), ["df", "dst"], "item")
    sets = e.join(targets.hint("merge"), "dst").groupBy("title", "size").agg(F.sort_array(F.collect_list(F.col("item").cast("int"))).alias("items"))
    sets = materialize(sets, "target-sets")
    cand = likely_pairs(sets, threshold)
    both = cand.join(sets.select(F.col("title").alias("a"), F.col("items").alias("left")).hint("merge"), "a").join(
        sets.select(F.col("title").alias("b"), F.col("items").alias("right")).hint("merge"), "b"
    )
    common = both.select("a", "b", F.size(F.array_intersect("left", "right")).alias("common"), (F.size("left") + F.size("right")).alias("both"))
    found = common.withColumn("jaccard", F.col("common") / (F.col("both") - F.col("common"))).where(F.col("jaccard") >= threshold)
    return (
        found.join(titles.select(F.col("title").alias("a"), F.col("src").alias("_a")).hint("merge"), "a")
        .join(titles.select(F.col("title").alias("b"), F.col("src").alias("_b")).hint("merge"), "b")
        .select(F.col("_a").alias("a"), F.col("_b").alias("b"), F.col("common").cast("bigint"), F.col("jaccard").cast("double"))
    )


def triangle_counts(adjacency: DataFrame) -> DataFrame:
    """Triangles per node of the undirected simple graph.

    Nodes are numbered from the fewest neighbours to the most, and every edge
    leads from its lower number ``x`` to its higher one ``y``, so at most about
    ``sqrt(2m)`` edges leave a node.  Each triangle is found once, at its lowest
    node: the edges that leave it are paired, and an edge between their ends
    closes them.  A hub ends many edges but starts few, so it makes few pairs.
    """
    u = materialize(undirected_edges(distinct_edges(adjacency)), "links")
    degrees = u.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("d"))
    names = gap_free_index(degrees, ["d", "node"], "id").select("node", "id")
    first, second = (names.select(F.col("node").alias(end), F.col("id").alias(f"{end}_id")).hint("merge") for end in ("a", "b"))
    numbered = u.join(first, "a").join(second, "b")
    o = materialize(numbered.select(F.least("a_id", "b_id").alias("x"), F.greatest("a_id", "b_id").alias("y")), "numbered-links")
    release(u)
    pairs = o.join(o.select("x", F.col("y").alias("z")).hint("merge"), "x").where("y < z")
    closing = o.select(F.col("x").alias("y"), F.col("y").alias("z"))
    triangles = pairs.join(closing.hint("merge"), ["y", "z"], "left_semi")
    counts = triangles.select(F.explode(F.array("x", "y", "z")).alias("id")).groupBy("id").agg(F.count("*").cast("bigint").alias("triangles"))
    return counts.join(names.hint("merge"), "id").select("node", "triangles")
