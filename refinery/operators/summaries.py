"""Distinct counts for many periods from small stored summaries of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8%, in at most 16 KB a day.
PRECISION = 14


def daily_summaries(df: DataFrame, day: str, value: str) -> DataFrame:
    """One mergeable summary of the distinct ``value`` texts per ``day``.

    Every task sums up its own rows first, so a day with a third of all rows sends
    no more than any other."""
    known = df.where(F.col(day).isNotNull() & F.col(value).isNotNull())
    return known.groupBy(F.col(day).alias("day")).agg(F.hll_sketch_agg(value, PRECISION).alias("summary"))


def distinct_by_period(daily: DataFrame, count_as: str, rolling_days: int = 30) -> DataFrame:
    """Estimated distinct values of every month, quarter, year and run of ``rolling_days``.

    Calendar periods appear if one of their days does, rolling ones if their last day
    does.  The work depends on the number of days alone."""
    day = F.col("day")

    def period(name, first, last, reported):
        return F.struct(F.lit(name).alias("period"), first.alias("first_day"), last.alias("last_day"), reported.alias("reported"))

    calendar = [
        period(name, F.trunc(day, name), F.date_sub(F.add_months(F.trunc(day, name), months), 1), F.lit(True))
        for name, months in (("month", 1), ("quarter", 3), ("year", 12))
    ]
    rolling = F.transform(
        F.sequence(F.lit(0), F.lit(rolling_days - 1)),
        lambda n: period(f"{rolling_days} days", F.date_add(day, n - rolling_days + 1), F.date_add(day, n), n == 0),
    )
    spread = daily.select("summary", F.inline(F.concat(F.array(*calendar), rolling)))
    merged = spread.groupBy("period", "first_day", "last_day").agg(F.hll_union_agg("summary").alias("summary"), F.bool_or("reported").alias("reported"))
    return merged.where("reported").select("period", "first_day", "last_day", F.hll_sketch_estimate("summary").alias(count_as))
