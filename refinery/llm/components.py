"""Groups of nodes that links chain together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.scratch import Scratch


def connected_groups(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(node, root) for every node of ``links`` (x, y): the smallest node that a
    chain of links reaches.

    Every round gives each node the smallest root among its neighbours and then
    the root of that root, until nothing changes.  A node with very many links
    costs one row per task before the shuffle, and both sides of each join are
    stored tables, so skewed partitions can be split."""
    both = scratch.keep(links.select("x", "y").union(links.select("y", "x")).distinct(), f"{name}-links")
    roots = scratch.keep(both.groupBy(F.col("x").alias("node")).agg(F.least("node", F.min("y")).alias("root")), f"{name}-0")
    step = 0
    while True:
        step += 1
        offered = both.join(roots.withColumnRenamed("node", "y"), "y").select(F.col("x").alias("node"), "root")
        lower = roots.union(offered).groupBy("node").agg(F.min("root").alias("root"), F.max("root").alias("highest"))
        lower = scratch.keep(lower, f"{name}-{step}-lower")
        # Only the root's own row can be lower than what its members were offered.
        jumped = lower.alias("a").join(lower.alias("b"), F.col("a.root") == F.col("b.node")).select(
            "a.node", F.col("b.root").alias("root"), (F.col("a.highest") != F.col("b.root")).alias("moved")
        )
        new = scratch.keep(jumped, f"{name}-{step}")
        if new.where("moved").isEmpty():
            return new.select("node", "root")
        scratch.drop(f"{name}-{step}-lower")
        scratch.drop(f"{name}-{step - 1}")
        roots = new.select("node", "root")
