"""Iterative graph algorithms on integer-coded graphs.

Nodes are numbered densely in UTF-8 byte order of their text
(:func:`index_graph`), so "the smallest node text" is simply the smallest id
and every join runs on 64-bit keys.  Each algorithm keeps its per-node state in
a DataFrame and advances it with joins and aggregations; the state is
checkpointed to the shared checkpoint folder every round, which cuts the plan's
lineage and lets a lost executor cost one round, not the whole job.  Only
scalars (a change count, a norm, the dangling mass) reach the driver.

Edge tables are hash-partitioned on their source once and checkpointed with
that partitioning, so each round shuffles the node state, never the edges.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.operators.graph import edge_occurrences, node_table
from linkforge.operators.scan import gap_free_index
from linkforge.session import materialize, release, reliable_checkpoint


@dataclass
class IndexedGraph:
    """A link graph with dense ids: ``nodes(id, node)``, ``edges(src, dst, n)`` and the node count."""

    nodes: DataFrame
    edges: DataFrame
    num_nodes: int


def index_graph(adjacency: DataFrame) -> IndexedGraph:
    """Number all titles and targets 0..M-1 by text and code the distinct edges with their multiplicity."""
    nodes = gap_free_index(node_table(adjacency), ["node"], "id", total_col="_m")
    num_nodes = nodes.select("_m").first()
    num_nodes = int(num_nodes[0]) if num_nodes else 0
    nodes = nodes.select(F.col("id").cast("bigint").alias("id"), "node")
    occ = edge_occurrences(adjacency).groupBy("src", "dst").agg(F.count("*").alias("n"))
    edges = (
        occ.join(by_node(nodes.select(F.col("node").alias("src"), F.col("id").alias("s"))), "src")
        .join(by_node(nodes.select(F.col("node").alias("dst"), F.col("id").alias("d"))), "dst")
        .select(F.col("s").alias("src"), F.col("d").alias("dst"), F.col("n").cast("bigint").alias("n"))
    )
    return IndexedGraph(nodes, kept_by(edges, "src"), num_nodes)


def kept_by(edges: DataFrame, key: str) -> DataFrame:
    """Store edges partitioned by the column that every round joins them on, so they are never shuffled again.

    A checkpoint forgets its partitioning if adaptive execution made it, so that
    is off while the finished edges are dealt out.
    """
    conf, stored = edges.sparkSession.conf, materialize(edges, "edges")
    adaptive, parts = conf.get("spark.sql.adaptive.enabled"), max(int(conf.get("spark.sql.shuffle.partitions")), 1)
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        kept = reliable_checkpoint(stored.repartition(parts, key))
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)
    release(stored)
    return kept


def by_node(state: DataFrame) -> DataFrame:
    """Mark a table of nodes to be shuffled to what it is joined with.

    Spark would broadcast it through the driver, again in every round, as long as
    it looks small.
    """
    return state.hint("shuffle_hash")


def with_text(state: DataFrame, graph: IndexedGraph, id_col: str = "id") -> DataFrame:
    return state.join(by_node(graph.nodes.withColumnRenamed("id", id_col)), id_col)


def named_components(found: DataFrame, graph: IndexedGraph) -> DataFrame:
    """``(node, component, size)`` from ``(id, label)``.

    Sizes and names are stored first, one row per component, so the members of
    a giant component meet them in a single join that adaptive execution can split.
    """
    sizes = found.groupBy("label").agg(F.count("*").cast("bigint").alias("size"))
    names = graph.nodes.select(F.col("id").alias("label"), F.col("node").alias("component"))
    return with_text(found.join(materialize(sizes.join(names, "label"), "components"), "label"), graph).select("node", "component", "size")


def undirected(graph: IndexedGraph) -> DataFrame:
    """Both directions of every simple undirected edge: ``(u, v)`` with ``u != v``, distinct."""
    e = graph.edges.where(F.col("src") != F.col("dst"))
    return (
        e.select(F.col("src").alias("u"), F.col("dst").alias("v"))
        .unionByName(e.select(F.col("dst").alias("u"), F.col("src").alias("v")))
        .distinct()
    )


# PageRank ------------------------------------------------------------------------------------


def pagerank(
    graph: IndexedGraph,
    damping: float = 0.85,
    seed_id: int | None = None,
    tol: float = 1e-5,
) -> DataFrame:
    """Power iteration of (personalised) PageRank over the weighted transition matrix.

    Each link occurrence of ``s`` weighs ``1 / L(s)``, ``L(s)`` being the
    occurrence count of ``s``.  The rank of dangling nodes is spread uniformly
    (or, with ``seed_id``, returned to the seed).  Stops when no node's rank
    changes by more than ``tol`` relative to its value.  Columns: id, rank.
    """
    m = graph.num_nodes
    if m == 0:
        return graph.nodes.select("id", F.lit(0.0).alias("rank")).limit(0)
    out_w = graph.edges.groupBy("src").agg(F.sum("n").alias("L"))
    w_edges = kept_by(graph.edges.join(by_node(out_w), "src").select("src", "dst", (F.col("n") / F.col("L")).alias("w")), "src")
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    init = F.lit(1.0 / m) if seed_id is None else F.when(F.col("id") == seed_id, 1.0).otherwise(0.0)
    state = materialize(
        graph.nodes.select("id")
        .join(by_node(has_out), "id", "left")
        .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out"), init.alias("rank"))
    )
    stored = state
    for it in itertools.count():
        # Rank held by dangling nodes, as a scalar subquery over the stored state.
        dangling = F.coalesce(state.where(~F.col("has_out")).agg(F.sum("rank")).scalar(), F.lit(0.0))
        contrib = (
            w_edges.join(by_node(state.select(F.col("id").alias("src"), "rank")), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        )
        c = F.coalesce(F.col("c"), F.lit(0.0))
        if seed_id is None:
            new_rank = F.lit((1 - damping) / m) + F.lit(damping / m) * dangling + F.lit(damping) * c
        else:
            restart = F.lit(1 - damping) + F.lit(damping) * dangling
            new_rank = F.when(F.col("id") == seed_id, restart).otherwise(F.lit(0.0)) + F.lit(damping) * c
        nxt = materialize(
            state.join(by_node(contrib), "id", "left").select("id", "has_out", new_rank.alias("rank"), F.col("rank").alias("prev"))
        )
        release(stored)
        stored = nxt
        state = nxt.select("id", "has_out", "rank")
        # The change is checked every third round, which saves a job in two rounds of three.
        if it % 3 == 2:
            change = nxt.agg(
                F.max(F.abs(F.col("rank") - F.col("prev")) / F.greatest(F.col("rank"), F.lit(1e-300)))
            ).first()[0]
            if (change or 0.0) < tol:
                break
    return state.select("id", "rank")


def pagerank_by_node(graph: IndexedGraph, damping: float = 0.85) -> DataFrame:
    """``(node, rank)`` for every node."""
    return with_text(pagerank(graph, damping), graph).select("node", "rank")


def personalized_pagerank_by_node(graph: IndexedGraph, seed: str, damping: float = 0.85) -> DataFrame:
    """``(node, rank)`` for nodes with positive rank when restarting at ``seed``; empty if it is no node."""
    row = graph.nodes.where(F.col("node") == seed).select("id").first()
    if row is None:
        return graph.nodes.select("node", F.lit(0.0).alias("rank")).limit(0)
    ranks = pagerank(graph, damping, seed_id=int(row["id"]))
    return with_text(ranks.where(F.col("rank") > 0), graph).select("node", "rank")


# Components ----------------------------------------------------------------------------------


def connected_components(graph: IndexedGraph) -> DataFrame:
    """Weak components: ``(node, component, size)``, the component named by its smallest node.

    Minimum-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of that
    label's node, which halves label chains and keeps the number of rounds
    close to the logarithm of the component diameter.
    """
    und = kept_by(undirected(graph), "v")
    labels = materialize(graph.nodes.select("id", F.col("id").alias("label")))
    stored = labels
    while True:
        nbr = und.join(labels.select(F.col("id").alias("v"), "label"), "v").groupBy(F.col("u").alias("id")).agg(
            F.min("label").alias("nl")
        )
        step = labels.join(nbr, "id", "left").select("id", F.least("label", F.coalesce("nl", "label")).alias("l1"), F.col("label").alias("old"))
        jump = step.select(F.col("id").alias("l1"), F.col("l1").alias("l2"))
        nxt = materialize(
            step.join(jump, "l1", "left").select("id", F.least("l1", F.coalesce("l2", "l1")).alias("label"), "old")
        )
        changed = nxt.where(F.col("label") != F.col("old")).count()
        release(stored)
        stored = nxt
        labels = nxt.select("id", "label")
        if changed == 0:
            break
    return named_components(labels, graph)


def strongly_connected_components(graph: IndexedGraph) -> DataFrame:
    """Strong components by forward colouring and backward reachability.

    Each phase: nodes without in- or out-edges among the remaining nodes are
    their own components (trimming); the smallest id reaching each node
    propagates forward as its colour; from every node whose colour is itself,
    a backward search inside its colour class finds exactly its component,
    whose smallest member is that node.  Found components are removed and the
    phase repeats.  Columns: node, component, size.
    """
    edges = materialize(graph.edges.where(F.col("src") != F.col("dst")).select("src", "dst"))
    active = materialize(graph.nodes.select("id"))
    found: DataFrame | None = None

    def add(found_df, part):
        return part if found_df is None else found_df.unionByName(part)

    def swap(old: DataFrame | None, new: DataFrame) -> DataFrame:
        if old is not None:
            release(old)
        return new

    def inside(e: DataFrame, nodes: DataFrame) -> DataFrame:
        return e.join(nodes.select(F.col("id").alias("src")), "src", "left_semi").join(
            nodes.select(F.col("id").alias("dst")), "dst", "left_semi"
        )

    while active.limit(1).count() > 0:
        # Trimming.
        for _ in range(3):
            live = inside(edges, active)
            outs = live.select(F.col("src").alias("id")).distinct()
            ins = live.select(F.col("dst").alias("id")).distinct()
            trivial = materialize(active.join(outs, "id", "left_anti").unionByName(active.join(ins, "id", "left_anti")).distinct())
            if trivial.limit(1).count() == 0:
                release(trivial)
                break
            found = swap(found, materialize(add(found, trivial.select("id", F.col("id").alias("comp")))))
            active = swap(active, materialize(active.join(trivial, "id", "left_anti")))
            release(trivial)
            edges = swap(edges, materialize(inside(edges, active)))
        if active.limit(1).count() == 0:
            break
        edges = swap(edges, materialize(inside(edges, active)))
        # Forward colouring.
        color = materialize(active.select("id", F.col("id").alias("c")))
        while True:
            inc = edges.join(color.select(F.col("id").alias("src"), "c"), "src").groupBy(F.col("dst").alias("id")).agg(
                F.min("c").alias("ic")
            )
            nxt = materialize(
                color.join(inc, "id", "left").select("id", F.least("c", F.coalesce("ic", "c")).alias("c"), F.col("c").alias("old"))
            )
            changed = nxt.where(F.col("c") != F.col("old")).count()
            color = swap(color, nxt)
            if changed == 0:
                break
        color = color.select("id", "c")
        # Backward reachability inside each colour class.
        same = materialize(
            edges.join(color.select(F.col("id").alias("src"), F.col("c").alias("cs")), "src")
            .join(color.select(F.col("id").alias("dst"), F.col("c").alias("cd")), "dst")
            .where(F.col("cs") == F.col("cd"))
            .select("src", "dst")
        )
        reached = materialize(color.where(F.col("id") == F.col("c")).select("id"))
        size = reached.count()
        while True:
            step = same.join(reached.select(F.col("id").alias("dst")), "dst", "left_semi").select(F.col("src").alias("id"))
            nxt = materialize(reached.unionByName(step).distinct())
            grown = nxt.count()
            reached = swap(reached, nxt)
            if grown == size:
                break
            size = grown
        comp = materialize(reached.join(color, "id").select("id", F.col("c").alias("comp")))
        found = swap(found, materialize(add(found, comp)))
        active = swap(active, materialize(active.join(comp.select("id"), "id", "left_anti")))
        for done in (comp, reached, same):
            release(done)
        edges = swap(edges, materialize(inside(edges, active)))
    if found is None:
        return graph.nodes.select("node", F.col("node").alias("component"), F.lit(0).cast("bigint").alias("size")).limit(0)
    return named_components(found.select("id", F.col("comp").alias("label")), graph)


# Traversal and scores ---------------------------------------------------------------------------


def bfs_distances(graph: IndexedGraph, seed: str) -> DataFrame:
    """Fewest directed edges from ``seed`` to each reachable node: ``(node, distance)``."""
    row = graph.nodes.where(F.col("node") == seed).select("id").first()
    if row is None:
        return graph.nodes.select("node", F.lit(0).cast("bigint").alias("distance")).limit(0)
    edges = graph.edges.select("src", "dst")
    spark = graph.nodes.sparkSession
    visited = materialize(spark.createDataFrame([(int(row["id"]), 0)], "id bigint, distance bigint"))
    frontier = visited
    level = 0
    while True:
        level += 1
        nxt = (
            edges.join(frontier.select(F.col("id").alias("src")), "src", "left_semi")
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(visited, "id", "left_anti")
        )
        frontier = materialize(nxt.select("id", F.lit(level).cast("bigint").alias("distance")))
        if frontier.limit(1).count() == 0:
            break
        visited = materialize(visited.unionByName(frontier))
    return with_text(visited, graph).select("node", "distance")


def hits(graph: IndexedGraph, rounds: int = 50) -> DataFrame:
    """Hub and authority scores after ``rounds`` rounds on the distinct edges: ``(node, hub, authority)``.

    Each round computes authorities from hubs and hubs from authorities.  Scaling
    commutes with these sums, so only every fifth round scales the hubs to
    Euclidean norm 1, and the last one both; the values are the same.  Nodes
    without links into them have no authority and no row until the end, and so
    have nodes without links of their own as hubs.
    """
    edges = graph.edges.select("src", "dst")
    backward = kept_by(edges, "dst")

    def scaled(df: DataFrame, col: str) -> DataFrame:
        norm = df.agg(F.sqrt(F.sum(F.col(col) * F.col(col)))).first()[0] or 0.0
        return df.select("id", (F.col(col) / F.lit(norm) if norm > 0 else F.lit(0.0)).alias(col))

    auth = graph.nodes.select("id", F.lit(0.0).alias("auth"))
    stored = materialize(graph.nodes.select("id", F.lit(1.0).alias("hub")), "hits-h")
    hub = stored
    for r in range(rounds):
        last = r == rounds - 1
        auth = edges.join(by_node(hub.select(F.col("id").alias("src"), "hub")), "src").groupBy(F.col("dst").alias("id")).agg(F.sum("hub").alias("auth"))
        if last:
            auth = scaled(materialize(auth, "hits-a"), "auth")
        new = backward.join(by_node(auth.select(F.col("id").alias("dst"), "auth")), "dst").groupBy(F.col("src").alias("id")).agg(F.sum("auth").alias("hub"))
        new = materialize(new, "hits-h")
        release(stored)
        stored = new
        hub = scaled(new, "hub") if last or r % 5 == 4 else new
    both = graph.nodes.select("id").join(by_node(hub), "id", "left").join(by_node(auth), "id", "left")
    return with_text(both, graph).select("node", *(F.coalesce(col, F.lit(0.0)).alias(name) for col, name in (("hub", "hub"), ("auth", "authority"))))


def core_numbers(graph: IndexedGraph) -> DataFrame:
    """Core number of every node with a neighbour: ``(node, degree, core)``.

    Distributed h-index iteration: every estimate starts at the degree and is
    repeatedly replaced by the largest ``h`` such that ``h`` neighbours have an
    estimate of at least ``h``, never rising.  The fixed point is the core
    number.  Per node, neighbour estimates are counted per value, capped at the
    node's own estimate, so no neighbour list is ever gathered into one row.
    """
    und = kept_by(undirected(graph), "v")
    deg = und.groupBy(F.col("u").alias("id")).agg(F.count("*").alias("degree"))
    est = materialize(deg.select("id", "degree", F.col("degree").alias("k")))
    stored_est = est
    from pyspark.sql import Window

    while True:
        vals = und.join(est.select(F.col("id").alias("v"), F.col("k").alias("kv")), "v").join(
            est.select(F.col("id").alias("u"), F.col("k").alias("ku")), "u"
        )
        capped = vals.select("u", F.least("kv", "ku").alias("x")).groupBy("u", "x").agg(F.count("*").alias("cnt"))
        w = Window.partitionBy("u").orderBy(F.col("x").desc()).rowsBetween(Window.unboundedPreceding, 0)
        h = (
            capped.select("u", "x", F.sum("cnt").over(w).alias("atleast"))
            .groupBy(F.col("u").alias("id"))
            .agg(F.max(F.least("x", "atleast")).alias("h"))
        )
        nxt = materialize(
            est.join(h, "id", "left").select("id", "degree", F.least("k", F.coalesce("h", F.lit(0))).alias("k"), F.col("k").alias("old"))
        )
        changed = nxt.where(F.col("k") != F.col("old")).count()
        release(stored_est)
        stored_est = nxt
        est = nxt.select("id", "degree", "k")
        if changed == 0:
            break
    return with_text(est, graph).select("node", F.col("degree").cast("bigint"), F.col("k").cast("bigint").alias("core"))


def label_propagation(graph: IndexedGraph, rounds: int = 10) -> DataFrame:
    """Synchronous label propagation on the undirected simple graph: ``(node, community)``.

    Each round a node with neighbours adopts the label most common among them,
    ties to the smallest label; labels are node ids, so the smallest id is the
    smallest text.
    """
    und = kept_by(undirected(graph), "v")
    labels = materialize(graph.nodes.select("id", F.col("id").alias("label")))
    for _ in range(rounds):
        counts = (
            und.join(labels.select(F.col("id").alias("v"), "label"), "v")
            .groupBy("u", "label")
            .agg(F.count("*").alias("cnt"))
        )
        best = counts.groupBy(F.col("u").alias("id")).agg(F.max(F.struct("cnt", (-F.col("label")).alias("neg"))).alias("b"))
        nxt = materialize(
            labels.join(best, "id", "left").select(
                "id", F.coalesce(-F.col("b.neg"), F.col("label")).alias("label")
            )
        )
        release(labels)
        labels = nxt
    names = graph.nodes.select(F.col("id").alias("label"), F.col("node").alias("community"))
    return with_text(labels.join(names, "label"), graph).select("node", "community")


# Critical links -------------------------------------------------------------------------------


def _spanning_forest(und: DataFrame, roots: DataFrame) -> DataFrame:
    """Breadth-first trees from the ``roots``: ``(id, parent)``, the parent of a root being null.

    A neighbour of one level lies in the same level, the one before or the next,
    so each round looks at two levels only.
    """
    levels = [materialize(roots.select("id", F.lit(None).cast("bigint").alias("parent")), "level")]
    while True:
        reached = und.join(levels[-1].select(F.col("id").alias("v")), "v").groupBy(F.col("u").alias("id")).agg(F.min("v").alias("parent"))
        for known in levels[-2:]:
            reached = reached.join(known.select("id"), "id", "left_anti")
        levels.append(materialize(reached, "level"))
        if levels[-1].isEmpty():
            break
    out = levels[0]
    for level in levels[1:-1]:
        out = out.union(level)
    kept = materialize(out, "forest")
    for level in levels:
        release(level)
    return kept


def critical_links(graph: IndexedGraph) -> DataFrame:
    """Links, without regard to direction, whose loss splits their component: ``(inner, outer, cut_off)``.

    Every link outside a spanning forest gets a random-looking 128-bit number,
    and the numbers of all links at the nodes of a subtree are combined by
    exclusive or.  A link inside the subtree counts twice and vanishes, so the
    result is zero exactly if no second link leaves the subtree; another zero has
    a chance of 2 ** -128.  Subtrees are summed up over ancestors at doubling
    distances, so deep trees need few rounds.  ``cut_off`` is the number of nodes
    in the smaller part, which holds ``outer``; of equal parts, it is the one whose
    end of the link comes later in byte order.
    """
    und = kept_by(undirected(graph), "v")
    members = connected_components(graph).join(graph.nodes, "node").select("id", (F.col("node") == F.col("component")).alias("root"), F.col("size").alias("whole"))
    members = materialize(members, "members")
    forest = _spanning_forest(und, members.where("root"))

    ends = [F.least("id", "parent").alias("u"), F.greatest("id", "parent").alias("v")]
    others = und.where("u < v").join(forest.where("parent is not null").select(*ends), ["u", "v"], "left_anti")
    others = others.select("u", "v", F.xxhash64("u", "v").alias("x"), F.xxhash64(F.lit("second"), "v", "u").alias("y"))
    marks = others.select(F.col("u").alias("id"), "x", "y").union(others.select("v", "x", "y")).groupBy("id").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    none = F.lit(0).cast("bigint")
    state = forest.join(marks, "id", "left").select("id", F.col("parent").alias("up"), F.coalesce("x", none).alias("x"), F.coalesce("y", none).alias("y"), F.lit(1).cast("bigint").alias("size"))
    state = materialize(state, "subtrees")
    while not state.where("up is not null").isEmpty():
        below = state.where("up is not null").groupBy(F.col("up").alias("id")).agg(F.bit_xor("x").alias("bx"), F.bit_xor("y").alias("by"), F.sum("size").alias("more"))
        above = state.where("up is not null").select(F.col("id").alias("up"), F.col("up").alias("next"))
        joined = state.join(below, "id", "left").join(above, "up", "left")
        sums = [F.col(c).bitwiseXOR(F.coalesce(b, none)).alias(c) for c, b in (("x", "bx"), ("y", "by"))]
        new = materialize(joined.select("id", F.col("next").alias("up"), *sums, (F.col("size") + F.coalesce("more", none)).alias("size")), "subtrees")
        release(state)
        state = new

    cut = state.where("x = 0 and y = 0").join(forest.where("parent is not null"), "id").join(members, "id")
    rest = F.col("whole") - F.col("size")
    below = (F.col("size") < rest) | ((F.col("size") == rest) & (F.col("id") > F.col("parent")))
    cut = cut.select(F.when(below, F.col("parent")).otherwise(F.col("id")).alias("a"), F.when(below, F.col("id")).otherwise(F.col("parent")).alias("b"), F.least("size", rest).alias("cut_off"))
    named = cut.join(graph.nodes.select(F.col("id").alias("a"), F.col("node").alias("inner")), "a").join(graph.nodes.select(F.col("id").alias("b"), F.col("node").alias("outer")), "b")
    return named.select("inner", "outer", "cut_off")
