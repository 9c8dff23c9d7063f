"""Deduplication by business key.

Survivors are picked with ``row_number() = 1`` over the key, ordered by a
total order on the row's columns.  The filter sits directly on the window,
so Spark applies a per-task group limit before the shuffle: a hot key (a
walk-in account, the NULL group) reaches the reducer as at most one row per
map task instead of piling into a single task.  The surviving row is one
whole input row and the same on every run and partitioning; it is also the
row that ``min`` / ``max`` over the row as a struct would pick, which
:func:`label_survivors` relies on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ordered(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> list[str]:
    rest = [c for c in df.columns if c not in keys]
    return list(order_by) + [c for c in rest if c not in order_by]


def dedup_by_key(df: DataFrame, keys: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per distinct key (all-NULL keys form one group).

    The least row by its remaining columns survives.  With ``count_as`` the
    group's input row count is appended under that name."""
    ordered = _ordered(df, keys, ())
    if not ordered:
        out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as or "_n"))
        return out if count_as else out.drop("_n")
    if not count_as:
        return _first_by(df, keys, [F.col(c).asc_nulls_first() for c in ordered])
    aggs = [F.min(F.struct(*ordered)).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*[F.col(k) for k in keys], "_row.*", *([count_as] if count_as else [])).select(
        *df.columns, *([count_as] if count_as else [])
    )


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order_by`` (e.g. a load time).
    Ties are broken by the remaining columns, so one whole row survives."""
    ordered = _ordered(df, keys, order_by)
    if not ordered:
        return df.select(*keys).distinct()
    return _first_by(df, keys, [F.col(c).desc_nulls_last() for c in ordered])


def _first_by(df: DataFrame, keys: Sequence[str], order) -> DataFrame:
    """The first row of each key under ``order`` (a total order on the row)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def label_survivors(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    largest: bool = False,
    flag: str = "is_kept",
    hot_keys: Sequence = (),
) -> DataFrame:
    """Every input row, repeats kept, with ``flag`` true on exactly one row per key.

    The flagged row is the one :func:`dedup_by_key` (``largest=False``) or
    :func:`keep_latest` (``largest=True``) keeps.  The rows of a key are ranked
    together, which moves each row once.  Rows whose first key column is NULL or
    among ``hot_keys`` may be very many; they are spread over all tasks instead."""
    frequent = F.col(keys[0]).isNull() | F.coalesce(F.col(keys[0]).isin(list(hot_keys)), F.lit(False))
    order = [F.col(c).desc_nulls_last() if largest else F.col(c).asc_nulls_first() for c in _ordered(df, keys, order_by)]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*(order or [F.lit(1)])))
    ranked = df.filter(~frequent).select("*", (rank == 1).alias(flag))
    return ranked.unionByName(_label_spread(df.filter(frequent), keys, order_by, largest, flag))


def _label_spread(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], largest: bool, flag: str) -> DataFrame:
    """:func:`label_survivors` for keys with very many rows.

    Identical rows are first counted, then the chosen row per key is joined back
    on the key and the row's hash, and the copies are re-expanded.  The hash
    spreads the rows of a key over all tasks."""
    cols = df.columns
    row = F.struct(*_ordered(df, keys, order_by))
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    pick = F.max if largest else F.min
    kept = copies.groupBy(*keys).agg(pick(row).alias("_kept"))
    kept = kept.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], "_kept", F.xxhash64("_kept").alias("_kept_hash"))
    hashed = copies.withColumn("_row", row).withColumn("_hash", F.xxhash64("_row"))
    cond = [F.col("_hash") == F.col("_kept_hash"), F.col("_row").eqNullSafe(F.col("_kept"))]
    cond += [hashed[k].eqNullSafe(kept[f"_key_{i}"]) for i, k in enumerate(keys)]
    flags = F.transform(F.sequence(F.lit(1).cast("long"), "_copies"), lambda i: F.col("_kept").isNotNull() & (i == 1))
    return hashed.join(kept, cond, "left").select(*cols, F.explode(flags).alias(flag))
