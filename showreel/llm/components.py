"""Connected components of a graph whose edges are a Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showreel.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the same for all nodes of a component, for links ``a``, ``b``.

    Each round hooks every node to the one with the lowest hash among itself and its
    neighbours, then keeps the links between the nodes that are left.  The hash changes
    by round, so a constant share of nodes goes each time whatever the shape of the graph,
    and rounds grow with the logarithm of its size.  Links, parents and labels stay in
    tables; only their emptiness reaches the driver.  Each round's tables are checkpointed
    so that a lost executor costs one round at most, and so that Spark can split the
    rows of a node with very many links.  Self-links count as nodes of their own.
    """
    shared_root(links.sparkSession)
    links = links.distinct().checkpoint()
    own = links.filter(F.col("a") == F.col("b")).select(F.col("a").alias("node"), F.col("a").alias("root"))
    links = links.filter(F.col("a") != F.col("b"))
    steps: list[DataFrame] = []
    while not links.isEmpty():
        rank = F.xxhash64("b", F.lit(len(steps)))
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min(F.struct(rank.alias("rank"), F.col("b").alias("up"))).alias("low"))
        at_own = F.xxhash64("a", F.lit(len(steps)))
        step = low.select(F.col("a").alias("node"), F.when(F.col("low.rank") < at_own, F.col("low.up")).otherwise(F.col("a")).alias("up"))
        step = step.checkpoint()
        steps.append(step)
        links = (
            links.join(step.select(F.col("node").alias("a"), F.col("up").alias("up_a")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("up").alias("up_b")), "b")
            .filter(F.col("up_a") != F.col("up_b"))
            .select(F.least("up_a", "up_b").alias("a"), F.greatest("up_a", "up_b").alias("b"))
            .distinct()
            .checkpoint()
        )
    if not steps:
        return own
    roots = steps[0].withColumnRenamed("up", "root")
    for step in steps[1:]:
        moved = step.select(F.col("node").alias("root"), "up")
        roots = roots.join(moved, "root", "left").select("node", F.coalesce("up", "root").alias("root"))
    return roots.union(own.join(roots, "node", "left_anti"))
