"""Graph operators on edge DataFrames, iterated with DataFrame joins.

Each iteration is a join of the edge list with the current node values and
a grouping by target node; blocks of iterations are cut with reliable
``checkpoint()`` (to the session's checkpoint folder) so plans stay short
and a lost executor only recomputes the current block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import ensure_checkpoint_dir


def weighted_edges(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Edge list ``(src, dst, weight)`` counting the rows per (src, dst) pair."""
    return df.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every node that occurs as a source or a target."""
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    block: int = 10,
) -> DataFrame:
    """Weighted PageRank with uniform teleport and uniform redistribution of dangling mass.

    The ranks solve ``rank(v) = (1 - d) / N + d * (sum_u rank(u) w(u, v) / W(u) + D / N)``
    with ``D`` the rank of the nodes without out-links, summing to 1.
    Because dangling mass is spread like the teleport, the solution is
    proportional to the fixed point of ``y = (1 - d) / N + d * P'^T y``
    where ``P'`` has empty rows for dangling nodes; iterating that needs no
    global sum per step, so every step is one join and one grouping.  The
    vector is normalised once at the end.  Iterates until the relative
    total change of one step is below ``tol / 10``; every step shrinks it by
    the damping factor at least, so this ends.  Returns ``(node, rank)``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    nodes = graph_nodes(edges).checkpoint()
    n = nodes.count()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    # Transition probabilities plus one "self" row per node, so that a single
    # join and grouping yields both a node's inflow and its previous value.
    transitions = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"), F.lit(False).alias("is_self"))
        .union(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0), F.lit(True)))
        .checkpoint()
    )
    teleport = (1.0 - damping) / n
    state = nodes.select("node", F.lit(1.0 / n).alias("y"), F.lit(None).cast("double").alias("prev")).checkpoint()
    tol = max(tol, 1e-13)
    while True:
        for _ in range(block):
            values = state.select(F.col("node").alias("src"), "y")
            state = (
                transitions.join(values, "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(
                    F.sum(F.when(~F.col("is_self"), F.col("p") * F.col("y")).otherwise(F.lit(0.0))).alias("inflow"),
                    F.sum(F.when(F.col("is_self"), F.col("y"))).alias("prev"),
                )
                .select("node", (F.lit(teleport) + F.lit(damping) * F.col("inflow")).alias("y"), "prev")
            )
        state = state.checkpoint()
        change, total = state.select(F.sum(F.abs(F.col("y") - F.col("prev"))), F.sum("y")).first()
        if change is not None and change < (tol / 10.0) * total:
            break
    total = state.select(F.sum("y")).scalar()
    return state.select("node", (F.col("y") / total).alias("rank"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected connected components by alternating star contraction.

    Links always point from a node to a smaller one.  The large star hangs a
    node's greater neighbours on its smallest neighbour, the small star hangs
    its smaller neighbours there.  Neither changes the components, and the
    links shrink to one star per component in few rounds, whatever the length
    of the paths.  Returns ``(node, component)`` with the smallest node of
    each component.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    given = edges.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("to")).distinct().checkpoint()
    links = given.where(F.col("node") != F.col("to"))
    seen = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        now = links.select(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        if now == seen:
            break
        seen = now
    nodes = graph_nodes(given.select(F.col("node").alias("src"), F.col("to").alias("dst")))
    return nodes.join(links, "node", "left").select("node", F.coalesce("to", "node").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
    hung = both.join(smallest, "node").where(F.col("to") > F.col("node"))
    return hung.select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("to").alias("least"))
    hung = links.join(smallest, "node").where(F.col("to") != F.col("least"))
    return hung.select(F.col("to").alias("node"), F.col("least").alias("to")).union(smallest).distinct()
