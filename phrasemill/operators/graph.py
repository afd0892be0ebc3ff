"""Iterative graph algorithms as DataFrame loops: PageRank and components.

Each iteration is a join of the edge list with the current node values and a
``groupBy`` on the target node, so work grows with the edges and no node's
neighbourhood has to fit in one place (per-node sums are aggregated
partially before the shuffle).  Lineage is cut with ``checkpoint()`` into
the session's checkpoint folder every few iterations, so a lost executor
recomputes at most those iterations and the plan never grows without bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.session import checkpoint_root

DAMPING = 0.85
CHECKPOINT_EVERY = 5


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING,
             tolerance: float = 1e-10, max_iterations: int = 300) -> DataFrame:
    """PageRank of ``nodes(node)`` over directed ``edges(src, dst)``.

    Duplicate edges and self-links are removed and edges must join nodes.
    Rank of dangling nodes is spread evenly over all nodes, so ranks sum to
    one.  Iterates until a step changes the ranks by less than
    ``tolerance`` (L1), and raises an error if ``max_iterations`` steps
    don't get there.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    nodes = nodes.select("node").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    edges = edges.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    edges = (edges
             .join(nodes.withColumnRenamed("node", "src"), "src", "left_semi")
             .join(nodes.withColumnRenamed("node", "dst"), "dst", "left_semi"))
    out_degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    # The edge table is static: partition it by source once, so each
    # iteration moves only the (node, rank) table to it.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    weighted = (edges.join(out_degree, "src")
                .select("src", "dst", (1.0 / F.col("deg")).alias("w"))
                .repartition(parts, "src").sortWithinPartitions("src")).checkpoint()
    has_out = out_degree.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = (nodes.join(has_out, "node", "left")
             .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"),
                     F.lit(1.0 / n).alias("rank"))).checkpoint()
    held = ranks
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for i in range(1, max_iterations + 1):
        # Merged, as broadcasts would send the ranks through the driver in every step.
        contrib = (weighted.join(ranks.select(F.col("node").alias("src"), "rank").hint("merge"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("c")))
        base = (1 - damping) / n + damping * dangling / n
        new = (ranks.select("node", "has_out", F.col("rank").alias("old"))
               .join(contrib.withColumnRenamed("dst", "node").hint("merge"), "node", "left")
               .select("node", "has_out", "old",
                       (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank")))
        # Materialize every step; every few steps the copy is a checkpoint,
        # which also cuts lineage.  The step's one action returns the change
        # and the rank held by dangling nodes, used by the next step.
        new = new.checkpoint() if i % CHECKPOINT_EVERY == 0 else new.cache()
        change, dangling = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0))).first()
        held.unpersist()
        held, ranks = new, new.drop("old")
        if change is None or change < tolerance:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {change:.3g} after {max_iterations} steps")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``edges(a, b)``: (node, component).

    ``component`` is the smallest node it holds.  Every round links each
    node's larger neighbours to its smallest neighbour, then each node's
    smaller neighbours to the smallest of them.  Long chains shrink by a
    constant factor per round, and rounds go on until the edges stay the
    same.  Edges with a null end are left out; an edge from a node to itself
    gives a component of one.
    """
    checkpoint_root(edges.sparkSession)
    start = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    nodes = start.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = start.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = links.distinct().checkpoint(), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = links.where("a <> b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = links.select("e.a", "e.b").where("a <> b").distinct().checkpoint()
    return nodes.join(links.withColumnRenamed("a", "node"), "node", "left") \
        .select("node", F.coalesce("b", "node").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected bipartite graph ``edges(left, right)``.

    Returns ``(left, component)`` where ``component`` is the smallest
    ``left`` value in the component.  Each right node only has to tie its
    left nodes to the smallest of them.
    """
    edges = edges.select("left", "right").distinct()
    first = edges.groupBy("right").agg(F.min("left").alias("b"))
    return components(edges.join(first, "right").select(F.col("left").alias("a"), "b")) \
        .withColumnRenamed("node", "left")
