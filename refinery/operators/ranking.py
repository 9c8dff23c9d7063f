"""Exact rank of every row in one global order, without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.session import stored_once


def global_rank(df: DataFrame, order: Sequence[str], rank_as: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` with each row's place, from 1, when sorted ascending by the columns ``order``.

    Rows are dealt into ranges of the order and stored with their range, so every
    later read sees the same split.  Ranges are sorted apart from each other; a
    row's place is its place in the range plus the sizes of the ranges before,
    of which there are as many as partitions.  Rows equal in all of ``order``
    would share a range, so make it unique where many rows may tie."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    ranged = stored_once(ranged, "ranked")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_size"))
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.withColumn("_place", place).join(F.broadcast(starts), "_range").withColumn(
        rank_as, F.col("_start") + F.col("_place")
    ).drop("_range", "_place", "_start")


def even_groups(rank: Column, total: int, groups: int) -> Column:
    """Which of ``groups`` consecutive groups a rank from 1 to ``total`` falls in.
    Sizes differ by at most one, larger groups first."""
    size, larger = divmod(total, groups)
    within_larger = F.floor((rank - 1) / (size + 1))
    beyond = larger + F.floor((rank - 1 - larger * (size + 1)) / max(size, 1))
    return (F.when(rank <= larger * (size + 1), within_larger).otherwise(beyond) + 1).cast("int")
