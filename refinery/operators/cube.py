"""Subtotals over every set of dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.session import stored_once

#: Combinations of one ``distinct`` value that are told apart within its own row.
FEW = 64


def cube_with_distinct(df: DataFrame, dims: Sequence[str], sums: Sequence[str], distinct: str, count_as: str, sets_as: str = "grouped_by") -> DataFrame:
    """Sums and one distinct count for each subset of ``dims``, named in ``sets_as``.

    Sums of the subsets come from those of all dimensions together.  For the count, the
    combinations that a ``distinct`` value occurs with are listed once, and each subset's
    are taken from that list, so only counts are moved for the subsets.  Values with more
    than FEW combinations are counted row by row instead, shared by all tasks."""
    added = [F.sum(c).alias(c) for c in sums]
    sets = [chosen for size in range(len(dims) + 1) for chosen in combinations(dims, size)]
    named = F.concat_ws(",", *(F.when(F.grouping(d) == 0, F.lit(d)) for d in dims)).alias(sets_as)
    base = stored_once(df.groupBy(*dims, distinct).agg(*added), "cube")
    totals = base.groupBy(*dims).agg(*added).groupingSets([[F.col(d) for d in s] for s in sets], *dims).agg(named, *added)

    def within(chosen):
        kept = lambda row: [(row[d] if d in chosen else F.lit(None).cast(base.schema[d].dataType)).alias(d) for d in dims]
        return F.array_distinct(F.transform("_held", lambda row: F.struct(F.lit(",".join(chosen)).alias(sets_as), *kept(row))))

    held = base.where(F.col(distinct).isNotNull()).groupBy(distinct).agg(F.collect_list(F.struct(*dims)).alias("_held"))
    few = held.where(F.size("_held") <= FEW).select(F.inline(F.flatten(F.array(*map(within, sets)))))
    many = held.where(F.size("_held") > FEW).select(distinct, F.inline("_held"))
    many = many.groupingSets([[*(F.col(d) for d in s), F.col(distinct)] for s in sets], *dims, distinct).agg(named)
    counts = few.unionByName(many.drop(distinct)).groupBy(sets_as, *dims).agg(F.count("*").alias(count_as))
    both = totals.withColumn(count_as, F.lit(0).cast("long")).unionByName(counts, allowMissingColumns=True)
    return both.groupBy(sets_as, *dims).agg(*added, F.sum(count_as).alias(count_as))
