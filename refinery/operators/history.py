"""Slowly changing dimension, type 2: one version per change of attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def change_history(df: DataFrame, key: str, time_col: str, attrs: Sequence[str], bucket: str = "month") -> DataFrame:
    """Versions of each key's attributes over time.

    A row starts a version when any attribute differs, NULL-safely, from the
    current version of its key.  Each version is valid from its row's time to the
    next version's start.  Of differing rows with one time, those equal to the
    current version come first and the greatest of the others last; only that one
    has any duration, and only it is returned.  So no version equals the one
    before it.  Rows with a NULL key are ignored.

    Windows run per key and time ``bucket`` (a ``date_trunc`` unit), never
    per key alone, so a key with a huge history is spread over many tasks.
    The previous row across a bucket boundary comes from a per-bucket
    aggregate, which holds one row per key and bucket (bounded by the
    calendar, not by the data)."""
    attrs = list(attrs)
    row = F.struct(*attrs)
    base = df.filter(F.col(key).isNotNull()).select(key, time_col, *attrs)
    snap = _settle_ties(base.distinct(), key, time_col, attrs, bucket).withColumn("_b", F.date_trunc(bucket, F.col(time_col)))

    in_bucket = Window.partitionBy(key, "_b").orderBy(time_col, *attrs)
    by_bucket = Window.partitionBy(key).orderBy("_b")

    snap = snap.withColumn("_prev", F.lag(row).over(in_bucket))
    carry = (
        snap.groupBy(key, "_b")
        .agg(F.max_by(row, F.struct(time_col, *attrs)).alias("_last"))
        .withColumn("_carry", F.lag("_last").over(by_bucket))
        .select(key, "_b", "_carry")
    )
    snap = snap.join(carry, [key, "_b"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    starts = snap.filter(prev.isNull() | ~row.eqNullSafe(prev)).select(key, time_col, "_b", *attrs)

    starts = starts.withColumn("_next", F.lead(time_col).over(in_bucket))
    following = (
        starts.groupBy(key, "_b")
        .agg(F.min(time_col).alias("_first"))
        .withColumn("_next_bucket", F.lead("_first").over(by_bucket))
        .select(key, "_b", "_next_bucket")
    )
    out = starts.join(following, [key, "_b"], "left").select(
        key, *attrs, F.col(time_col).alias("valid_from"),
        F.coalesce(F.col("_next"), F.col("_next_bucket")).alias("valid_to"),
    )
    return out.withColumn("is_current", F.col("valid_to").isNull())


def _settle_ties(rows: DataFrame, key: str, time_col: str, attrs: list[str], bucket: str) -> DataFrame:
    """One row per key and time: the greatest that differs from the row settled before.

    Only times with differing rows depend on what came before, so each chain of
    such times is settled by itself, starting from the last time with a single row."""
    row = F.struct(*attrs)
    at_time = Window.partitionBy(key, time_col).orderBy(*(F.desc(a) for a in attrs))
    two = rows.withColumn("_n", F.row_number().over(at_time)).filter(F.col("_n") <= 2)
    times = two.groupBy(key, time_col).agg(F.max(row).alias("_top"), F.min(row).alias("_other"))
    single = F.when(F.col("_top").eqNullSafe(F.col("_other")), F.col(time_col))
    times = times.withColumns({"_single": single, "_b": F.date_trunc(bucket, F.col(time_col))})

    so_far = Window.partitionBy(key, "_b").orderBy(time_col).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = times.groupBy(key, "_b").agg(F.max("_single").alias("_last"))
    carry = carry.select(key, "_b", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    chained = times.withColumn("_start", F.last("_single", ignorenulls=True).over(so_far)).join(carry, [key, "_b"])
    steps = F.sort_array(F.collect_list(F.struct(F.col(time_col).alias("t"), F.col("_top").alias("top"), F.col("_other").alias("other"))))
    chains = chained.groupBy(key, F.coalesce("_start", "_carried").alias("_start")).agg(steps.alias("_steps"))

    def settle(done, step):
        before = F.try_element_at(done, F.lit(-1))["row"]
        chosen = F.when((F.size(done) > 0) & before.eqNullSafe(step["top"]), step["other"]).otherwise(step["top"])
        return F.concat(done, F.array(F.struct(step["t"].alias("t"), chosen.alias("row"))))

    kind = f"array<struct<t:{rows.schema[time_col].dataType.simpleString()},row:{times.schema['_top'].dataType.simpleString()}>>"
    settled = F.aggregate("_steps", F.array().cast(kind), lambda done, step: settle(done, step).cast(kind))
    return chains.select(key, F.explode(settled).alias("_s")).select(key, F.col("_s.t").alias(time_col), "_s.row.*")
