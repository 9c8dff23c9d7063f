"""Dimensional-model operators: enrichment join, grouped measures and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F


def find_hot_keys(df: DataFrame, key: str, share: float) -> list:
    """Non-NULL keys holding more than ``share`` of the rows.

    At most ``1 / share`` keys can qualify, so the list brought to the
    driver has a proven bound whatever the data size.  One grouped pass gives
    both the counts and their total."""
    if not 0 < share < 1:
        raise ValueError("share must lie between 0 and 1")
    total = Observation()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).observe(total, F.sum("_n").alias("rows"))
    most = counts.filter(F.col(key).isNotNull()).orderBy(F.desc("_n")).limit(int(1 / share) + 1).collect()
    return [r[0] for r in most if r["_n"] > share * total.get["rows"]]


def enrich_left(
    fact: DataFrame, dim: DataFrame, key: str, attrs: Sequence[str], matched_as: str | None = None,
    split_null_keys: bool = False, hot_keys: Sequence | None = None,
) -> DataFrame:
    """Left equi-join of a fact to a dimension that is unique on ``key``.

    Spark picks broadcast or sort-merge from the dimension's measured size,
    and adaptive execution splits skewed join partitions.  Two explicit
    splits are available for facts that are stored tables (the fact's plan is
    evaluated once per branch):

    * ``split_null_keys``: rows with a NULL key bypass the join (they never
      match) and are unioned back with NULL attributes;
    * ``hot_keys``: rows of these keys (see :func:`find_hot_keys`) join a
      broadcast of just those dimension rows, so a key holding a third of the
      fact never lands in one task, with or without adaptive execution."""
    right = dim.select(F.col(key).alias("_dim_key"), *attrs, *([F.lit(True).alias(matched_as)] if matched_as else []))
    k = F.col(key)
    hot = list(hot_keys or [])
    cold = fact
    if split_null_keys:
        cold = cold.filter(k.isNotNull())
    if hot:
        cold = cold.filter(~k.isin(hot) | k.isNull())
    out = cold.join(right, cold[key] == right["_dim_key"], "left").drop("_dim_key")
    if hot:
        hot_fact = fact.filter(k.isin(hot))
        hot_dim = F.broadcast(right.filter(F.col("_dim_key").isin(hot)))
        out = out.unionByName(hot_fact.join(hot_dim, hot_fact[key] == hot_dim["_dim_key"], "left").drop("_dim_key"))
    if split_null_keys:
        extra = [F.lit(None).cast(dim.schema[a].dataType).alias(a) for a in attrs]
        if matched_as:
            extra.append(F.lit(None).cast("boolean").alias(matched_as))
        out = out.unionByName(fact.filter(k.isNull()).select("*", *extra))
    if matched_as:
        out = out.withColumn(matched_as, F.coalesce(F.col(matched_as), F.lit(False)))
    return out


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_as: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (row_number, so ranks are unique).

    The rank filter sits directly on the window, so Spark inserts a per-task
    group limit before the shuffle and each task sends at most k rows per group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_as, F.row_number().over(w)).filter(F.col(rank_as) <= k)
