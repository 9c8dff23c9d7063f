"""As-of join: for each moment, the version of a key that was valid then."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.operators.model import enrich_left

#: Versions of one key that its rows carry along to choose from.
FEW = 64

def version_as_of(
    moments: DataFrame, versions: DataFrame, key: str, at: str, since: str, attrs: Sequence[str],
    known_as: str = "known_then", bucket: str = "month",
) -> DataFrame:
    """One row per distinct non-NULL (``key``, ``at``) of ``moments`` whose key has a version.

    It carries ``since`` and ``attrs`` of the version with the latest ``since``
    before ``at`` and ``known_as`` true; if there was none yet, those of the
    key's first version and false.  ``versions`` is unique on ``key`` and ``since``.

    Moments and versions run in one stream per key and time ``bucket`` (a
    ``date_trunc`` unit).  The last version of earlier buckets is carried forward
    through a table of one row per key and bucket.  Only distinct moments enter
    the stream, so a key with a third of all rows adds a row per moment."""
    version = F.struct(since, *attrs)
    asked = moments.select(key, F.col(at).alias("_t")).where(F.col(key).isNotNull() & F.col("_t").isNotNull()).distinct()
    dated = versions.select(key, F.col(since).alias("_t"), version.alias("_version"))
    stream = asked.withColumn("_version", F.lit(None).cast(dated.schema["_version"].dataType)).unionByName(dated)
    stream = stream.withColumns({"_asks": F.col("_version").isNull(), "_bucket": F.date_trunc(bucket, "_t")})

    # A moment comes before a version that starts with it.
    so_far = Window.partitionBy(key, "_bucket").orderBy("_t", F.desc("_asks")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = stream.groupBy(key, "_bucket").agg(F.max_by("_version", F.when(~F.col("_asks"), F.col("_t"))).alias("_last"))
    carried = carried.select(key, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    first = versions.groupBy(key).agg(F.min_by(version, since).alias("_first"))

    found = stream.withColumn("_now", F.last("_version", ignorenulls=True).over(so_far)).where("_asks")
    found = found.join(carried, [key, "_bucket"]).join(first, key)
    found = found.withColumn("_then", F.coalesce("_now", "_carried"))
    chosen = F.coalesce("_then", "_first")
    return found.select(
        key, F.col("_t").alias(at), *(chosen[c].alias(c) for c in (since, *attrs)), F.col("_then").isNotNull().alias(known_as)
    )


def with_version_as_of(
    rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, attrs: Sequence[str],
    known_as: str = "known_then", hot_keys: Sequence = (),
) -> DataFrame:
    """Every row of ``rows`` with the columns that :func:`version_as_of` finds for it, or NULLs.

    Each row meets the list of its key's versions and takes one, so ``rows`` are moved once;
    those of ``hot_keys`` stay where they are.  ``rows`` should be a stored table.  For keys
    with more than FEW versions, :func:`version_as_of` looks the version up."""
    many = F.count("*").over(Window.partitionBy(key)) > FEW
    counted = versions.where(F.col(key).isNotNull()).select(key, since, *attrs, many.alias("_many"))
    listed = F.collect_list(F.when(~F.col("_many"), F.struct(since, *attrs))).alias("_versions")
    held = counted.groupBy(key).agg(listed, F.max("_many").alias("_many"))
    met = enrich_left(rows, held, key, ["_versions", "_many"], split_null_keys=True, hot_keys=hot_keys)

    then = F.array_max(F.filter("_versions", lambda v: v[since] < F.col(at)))
    found = met.where(~F.coalesce("_many", F.lit(False))).withColumn("_then", then)
    found = found.withColumn("_chosen", F.when(F.col(at).isNotNull(), F.coalesce("_then", F.array_min("_versions"))))
    known = F.when(F.col("_chosen").isNotNull(), F.col("_then").isNotNull())
    found = found.select(*rows.columns, *(F.col("_chosen")[c].alias(c) for c in (since, *attrs)), known.alias(known_as))
    long_histories = counted.where("_many")
    if long_histories.isEmpty():
        return found
    rest = met.where("_many").select(*rows.columns)
    looked_up = version_as_of(rest, long_histories, key, at, since, attrs, known_as)
    return found.unionByName(rest.join(looked_up, [key, at], "left"))
