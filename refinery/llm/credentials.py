"""Credentials in text, weighed by who holds them.

Three patterns find credentials by their form.  Other long random-looking
tokens are only candidates: each candidate's hash is counted over the whole
corpus by the distinct owners and the distinct texts that hold it.  One that few
hold looks live, mirrored pages included; one that many hold is a copied example
or a build artefact.  Both are reported, under different names.  What counts as
few grows with the logarithm of all owners and of all texts.

Everything is a DataFrame expression; texts never leave the scan, and only
hashes and offsets are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.scratch import Scratch

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_VALUE = r"""^(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: Order of the kinds among credentials that start at the same place.
KINDS = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}", "opaque": "[A-Za-z0-9+/_-]{32,}"}
SPAN = "array<struct<start:long,rank:int,end:long,kind:string,value:string>>"


def _spans(text: Column, rank: int, kind: str) -> Column:
    """Every match of a kind with its place, as code points.  The texts between
    the matches give the offsets, since SQL patterns report no positions."""
    found = F.regexp_extract_all(text, F.lit(KINDS[kind]), F.lit(0))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).cast(SPAN).alias("spans"))

    pairs = F.arrays_zip(F.slice(F.split(text, KINDS[kind]), 1, F.size(found)).alias("gap"), found.alias("value"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, step)["spans"]).otherwise(F.array().cast(SPAN))


def _few(total: int) -> float:
    """How many of ``total`` owners or texts may hold a live token."""
    return 1 + math.log2(max(total, 1))


def find_credentials(docs: DataFrame, owner: str = "source") -> DataFrame:
    """One row per row of ``docs`` (with ``doc_id`` and ``text``): ``doc_id``,
    ``found`` (the credentials of the three fixed kinds), ``live`` (other tokens
    that few owners and few distinct texts hold and that overlap no found one),
    ``copied`` (such tokens that more hold, of kind ``copied``) and ``n_copied``
    (found ones that more hold).  The lists are sorted structs of start, rank,
    end, kind and value.

    A NULL text is empty; NULL owners count as one owner."""
    scratch = Scratch(docs.sparkSession, "credentials")
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(_spans(text, 0, "assign"), lambda s: F.length(_secret(s["value"])) >= 6)
    spans = docs.select(
        "doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.xxhash64(text).alias("text_hash"),
        F.array_sort(F.concat(assigned, _spans(text, 1, "access"), _spans(text, 2, "hex"))).alias("found"),
        _spans(text, 3, "opaque").alias("opaque"),
    )
    mixed = lambda v: v.rlike("[0-9]") & v.rlike("[a-z]") & v.rlike("[A-Z]")
    free = lambda s: ~F.exists("found", lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"]))
    spans = spans.withColumn("opaque", F.filter("opaque", lambda s: mixed(s["value"]) & free(s)))
    spans = scratch.keep(spans.withColumn("row", F.monotonically_increasing_id()), "spans")

    held = spans.select("row", "owner", "text_hash", F.explode(F.concat("found", "opaque")).alias("span"))
    held = held.withColumn("digest", F.sha2(_secret(F.col("span.value")), 256))
    holders = held.groupBy("digest").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("text_hash").alias("texts"))
    total = spans.agg(F.count_distinct("owner").alias("owners"), F.count_distinct("text_hash").alias("texts")).first()
    few = (F.col("owners") <= _few(total.owners)) & (F.col("texts") <= _few(total.texts))
    opaque = F.col("span.kind") == "opaque"
    ruled = (
        held.join(scratch.keep(holders, "holders"), "digest").where(opaque | ~few).groupBy("row")
        .agg(
            F.collect_list(F.when(opaque & few, F.col("span"))).alias("live"),
            F.collect_list(F.when(opaque & ~few, F.col("span").withField("kind", F.lit("copied")))).alias("copied"),
            F.count_if(~opaque).alias("n_copied"),
        )
    )
    return spans.join(ruled, "row", "left").select(
        "doc_id", "found",
        *(F.array_sort(F.coalesce(c, F.array().cast(SPAN))).alias(c) for c in ("live", "copied")),
        F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
    )


def _secret(value: Column) -> Column:
    """The credential without the name it is assigned to."""
    return F.regexp_replace(value, ASSIGNED_VALUE, "")


def written_spans(spans: Column) -> Column:
    """``kind:start:end`` of sorted spans, comma-joined."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
