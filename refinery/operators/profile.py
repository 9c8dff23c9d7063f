"""Data profiling: counts, distinct values, key profiles and NULL profiles."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Placeholder texts that stand for a missing value once trimmed and upper-cased.
NULL_WORDS = ("NULL", "N/A", "NONE", "UNKNOWN")


def row_count(df: DataFrame, count_as: str = "rows") -> DataFrame:
    """One row holding the number of rows, as a DataFrame (no action is triggered)."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(count_as))


def value_counts(df: DataFrame, column: str, count_as: str = "rows") -> DataFrame:
    """Each distinct value of ``column`` (NULL included) with its row count."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_as))


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """One row: rows, non-NULL keys and distinct keys, before and after keeping
    one row per key (NULL keys forming one group)."""
    k = F.col(key)
    base = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(k).alias("ids"),
        F.countDistinct(k).alias("distinct_ids"),
        F.max(F.when(k.isNull(), 1).otherwise(0)).alias("_has_null"),
    )
    return base.select(
        F.col("rows").cast("bigint"),
        F.col("ids").cast("bigint"),
        F.col("distinct_ids").cast("bigint"),
        (F.col("distinct_ids") + F.coalesce(F.col("_has_null"), F.lit(0))).cast("bigint").alias("rows_after"),
        F.col("distinct_ids").cast("bigint").alias("ids_after"),
        F.col("distinct_ids").cast("bigint").alias("distinct_ids_after"),
    )


def null_profile(df: DataFrame, table_name: str, columns: Sequence[str], null_words: Iterable[str] = NULL_WORDS) -> DataFrame:
    """Per text column: rows, NULLs, blanks, placeholder words and distinct values.

    The table is unpivoted to (column, value) and counted per distinct value
    first, so repeated values collapse map-side and each column's distinct
    count is a plain count of the collapsed rows."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value"
    )
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    words = [w.upper() for w in null_words]
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(F.trim(v) == "", F.col("n")).otherwise(0)).cast("bigint").alias("blanks"),
        F.sum(F.when(F.upper(F.trim(v)).isin(words), F.col("n")).otherwise(0)).cast("bigint").alias("null_words"),
        F.count(v).cast("bigint").alias("distinct_values"),
    ).select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "blanks", "null_words", "distinct_values")
