"""Outliers of a measure within each group, by median and spread around it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_outliers(rows: DataFrame, group: str, value: str, spreads: int = 5, least_percent: int = 5, median_as: str = "median") -> DataFrame:
    """The rows of ``rows`` whose ``value`` (a decimal) is far from their group's median,
    with that median.

    Far means by more than ``spreads`` times the median distance from the median, and
    by more than ``spreads`` times ``least_percent`` of the median itself, so that a
    group of nearly equal values has no outliers.  Both are robust: neither moves
    with the few wrong values that are looked for.  Rows whose group or value is
    NULL are left out.

    Values are counted first, so a group costs as much as it has different values,
    however many rows it holds; the medians are exact."""
    rows = rows.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    counts = rows.groupBy(group, value).agg(F.count("*").alias("_n"))
    middle = lambda c, kind: F.percentile(c, 0.5, F.col("_n")).cast(kind)
    medians = counts.groupBy(group).agg(middle(value, "decimal(11,3)").alias(median_as))
    apart = counts.join(medians, group).withColumn("_apart", F.abs(F.col(value) - F.col(median_as)))
    spread = apart.groupBy(group).agg(middle("_apart", "decimal(13,4)").alias("_spread"))
    far = (F.col("_apart") > spreads * F.col("_spread")) & (100 * F.col("_apart") > spreads * least_percent * F.abs(median_as))
    return rows.join(apart.join(spread, group).where(far).select(group, value, median_as), [group, value])
