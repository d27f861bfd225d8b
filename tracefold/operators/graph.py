"""Iterative graph computations as DataFrame joins: connected components and PageRank.

Both iterate joins of an edge table with a vertex table, until nothing is left to
change. Lineage is cut with tables or checkpoints in the cluster's shared folder,
so a lost executor recomputes at most the passes since the last one. No vertex or
edge table passes through the driver.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.sources.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of `links` (a, b): the least id that it can reach.

    Each pass gives every vertex to that one among itself and its neighbours with
    the least random rank, and goes on with the links between the chosen ones.
    Ranks are drawn anew in each pass, so about half of the vertices go each time,
    whatever the graph's form; the passes end when no link is left. Links of a
    vertex to itself are allowed.
    """
    links = stored(links.select("a", "b").distinct(), "links")
    passes: list[DataFrame] = []
    while not passes or not links.isEmpty():
        rank = lambda c, n=len(passes): F.xxhash64(c, F.lit(n))
        both = links.select(F.col("a").alias("id"), F.col("b").alias("to")).union(links.select("b", "a"))
        ranked = lambda c: F.struct(rank(c).alias("rank"), F.col(c).alias("id"))
        chosen = both.groupBy("id").agg(F.min(ranked("to")).alias("best")).select(
            "id", F.least("best", ranked("id"))["id"].alias("chosen")
        )
        passes.append(chosen := stored(chosen, "chosen"))
        links = stored(
            links.join(chosen.select(F.col("id").alias("a"), F.col("chosen").alias("a2")), "a")
            .join(chosen.select(F.col("id").alias("b"), F.col("chosen").alias("b2")), "b")
            .where("a2 != b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct(),
            "links",
        )
    found = passes[0]
    for later in passes[1:]:
        found = found.join(later.select(F.col("id").alias("chosen"), F.col("chosen").alias("next")), "chosen", "left").select(
            "id", F.coalesce("next", "chosen").alias("chosen")
        )
    found = stored(found, "found")
    least = found.groupBy("chosen").agg(F.min("id").alias("component"))
    return found.join(least, "chosen").select("id", "component")


def bipartite_components(links: DataFrame, node: str, group: str, nodes: DataFrame) -> DataFrame:
    """Components of nodes linked through shared groups (e.g. hosts through traces).

    `links` has one row per (node, group) membership; `nodes` lists every node,
    linked or not. Each group links its nodes to its least one, so the graph has
    distinct pairs of nodes only, however many groups share them. Returns
    (node, component) with component = least node in the component.
    """
    least = links.groupBy(group).agg(F.min(node).alias("b"))
    pairs = links.select(F.col(node).alias("a"), group).distinct().join(least, group).select("a", "b")
    found = connected_components(pairs).withColumnRenamed("id", node)
    return nodes.select(node).distinct().join(found, node, "left").select(node, F.coalesce("component", node).alias("component"))


def pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    check_every: int = 10,
) -> DataFrame:
    """Stationary PageRank of a weighted directed graph; ranks sum to 1.

    `edges` has (src, dst, weight); `nodes` has (node). The mass of nodes
    without out-edges is spread evenly over all nodes.

    The uniform part (teleport and dangling mass) is routed through one extra
    sink vertex, which passes its mass evenly to every node (itself included,
    which keeps the chain aperiodic). The ratios of the real nodes' stationary
    ranks are unchanged, so they are rescaled to sum 1 at the end. Each round is
    then a single join and aggregate with no global scalar, and the rank table
    is checkpointed every `check_every` rounds, when the L1 change over those
    rounds is compared with `tol`.
    """
    real = nodes.select(F.col("node").cast("string").alias("node")).distinct().withColumn("sink", F.lit(False)).checkpoint()
    n = real.count()
    sink = real.sparkSession.createDataFrame([("", True)], "node string, sink boolean")
    vertices = real.unionByName(sink)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    follow = edges.join(out_w, "src").select(
        F.col("src").alias("node"), F.lit(False).alias("sink"), F.col("dst").alias("to"), F.lit(False).alias("to_sink"),
        (F.lit(damping) * F.col("weight") / F.col("_w")).alias("p"),
    )
    to_sink = real.join(out_w.select(F.col("src").alias("node")), "node", "left").select(
        "node", "sink", F.lit("").alias("to"), F.lit(True).alias("to_sink"),
    ).join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("_has_out")), "node", "left").select(
        "node", "sink", "to", "to_sink",
        F.when(F.col("_has_out").isNotNull(), F.lit(1.0 - damping)).otherwise(F.lit(1.0)).alias("p"),
    )
    spread = vertices.select(
        F.lit("").alias("node"), F.lit(True).alias("sink"), F.col("node").alias("to"), F.col("sink").alias("to_sink"),
        F.lit(1.0 / (n + 1)).alias("p"),
    )
    # Partition the move table once by its source vertex: every round joins it with
    # ranks grouped by the same key, so only the small rank table moves per round.
    parts = int(real.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moves = follow.unionByName(to_sink).unionByName(spread).repartition(parts, "node", "sink").checkpoint()
    ranks = vertices.withColumn("rank", F.when(F.col("sink"), F.lit(0.0)).otherwise(F.lit(1.0 / n))).checkpoint()
    previous = ranks
    for i in itertools.count(1):
        ranks = (
            moves.join(ranks, ["node", "sink"])
            .groupBy(F.col("to").alias("node"), F.col("to_sink").alias("sink"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("rank"))
        )
        if i % check_every == 0:
            ranks = ranks.checkpoint()
            delta = (
                ranks.join(previous.withColumnRenamed("rank", "old"), ["node", "sink"])
                .agg(F.sum(F.abs(F.col("rank") - F.col("old"))))
                .first()[0]
            )
            previous = ranks
            if delta is not None and delta < tol:
                break
    real_ranks = ranks.filter(~F.col("sink"))
    total = real_ranks.agg(F.sum("rank")).first()[0]
    return real_ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))
