"""URL filter by host rules and by trust that spreads over links.

Rules decide the addresses they fit.  For the rest, hosts are judged by their
neighbourhood: trust starts at hosts with allowed pages and follows links
forward, distrust starts at hosts with blocked pages and follows links
backward, since who links to a bad host is suspect.  A subdomain and the
nearest domain above it also count as linked, both ways, if pages or links name
both.  A host is blocked when its distrust exceeds its trust and reaches that of
a lone host with half of its pages blocked.  Only blocked hosts pass distrust on,
by the share of a host's own links that lead to them, however many others link
there too."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.scratch import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HREF = r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""
DAMPING = 0.85
SETTLED = 0.001
BLOCKED_SHARE = 0.5


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, action) of the longest fitting rule, or NULL.  A rule ``host/path``
    fits the host and its subdomains where the path starts alike."""
    out = F.lit(None).cast("struct<rule:string,action:string>")
    for action, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(action).alias("action"))).otherwise(out)
    return out


def host_edges(pages: DataFrame, links: Column) -> DataFrame:
    """(src, dst, family, n): each host's links with the number of pages that hold
    them, and both ways between each host and the nearest domain above it.  Only
    hosts that pages or links name take part."""
    target = F.explode(F.array_distinct(F.transform(links, lambda u: host_of(F.when(u.startswith("//"), F.concat(F.lit("x:"), u)).otherwise(u)))))
    linked = pages.select(F.col("host").alias("src"), target.alias("dst")).where("dst <> '' AND src <> '' AND src <> dst")
    linked = linked.groupBy("src", "dst").agg(F.lit(False).alias("family"), F.count("*").alias("n"))
    known = linked.select(F.col("src").alias("host")).union(linked.select("dst")).union(pages.select("host")).distinct()
    labels = F.split("host", r"\.")
    # Domains of three labels at least.
    above = F.when(
        F.size(labels) > 3,
        F.transform(F.sequence(F.lit(2), F.greatest(F.size(labels) - 2, F.lit(2))), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")),
    )
    named = known.select("host", F.explode(above).alias("parent")).join(known.select(F.col("host").alias("parent")), "parent")
    nearest = named.groupBy("host").agg(F.max_by("parent", F.length("parent")).alias("parent"))
    ends = F.explode(F.array(F.struct(F.col("host").alias("src"), F.col("parent").alias("dst")), F.struct(F.col("parent").alias("src"), F.col("host").alias("dst"))))
    return linked.union(nearest.select(ends.alias("e")).select("e.*", F.lit(True), F.lit(1).cast("long")))


def too_bad(share: float) -> Column:
    return (F.col("distrust") > F.col("trust")) & (F.col("distrust") >= share)


def spread(edges: DataFrame, seeds: DataFrame, share: float, scratch: Scratch) -> DataFrame:
    """(host, trust, distrust) from the start weights in ``seeds``, once no host's
    weight grows by more than SETTLED in a step.  Weights only grow and each link
    passes on less than it gets, so this ends, after as many steps as the longest
    chain of links that still matters.

    Trust goes first, along the edges.  Distrust then goes against them, and only
    from hosts that are blocked by then: what a host sends can return to it only
    after it was judged.  Links and related domains are weighed apart and the worse
    counts, so that many subdomains don't thin out what a host links to."""
    edges = scratch.keep(edges, "edges")
    family = F.col("family")
    out = edges.groupBy("src").agg(F.sum("n").alias("total"), F.sum(F.when(family, F.col("n")).otherwise(0)).alias("related"))
    alike = F.when(family, F.col("related")).otherwise(F.col("total") - F.col("related"))
    edges = scratch.keep(
        edges.join(out, "src").select("src", "dst", "family", (F.col("n") / F.col("total")).alias("passed"), (F.col("n") / alike).alias("heard")), "shares"
    )
    base = scratch.keep(seeds.select("host", "trust", "distrust"), "seeds")

    trust, step, grown = base.select("host", "trust"), 0, True
    while grown:
        moved = edges.join(trust, edges["src"] == trust["host"]).select(F.col("dst").alias("host"), (DAMPING * F.col("trust") * F.col("passed")).alias("trust"))
        both = base.select("host", "trust", F.lit(0.0).alias("old")).union(moved.withColumn("old", F.lit(0.0)))
        both = both.union(trust.select("host", F.lit(0.0), "trust")).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("old").alias("old"))
        trust, step = scratch.keep(both, f"trust-{step}"), step + 1
        grown = not trust.where(F.col("trust") - F.col("old") > SETTLED).isEmpty()
        trust = trust.select("host", "trust")

    start = scratch.keep(
        trust.join(base.select("host", "distrust"), "host", "left").select("host", "trust", F.coalesce("distrust", F.lit(0.0)).alias("distrust")), "start"
    )
    ranks, step, grown = start, 0, True
    columns = ("trust", "distrust", "linked", "related", "old")
    only = lambda frame, **given: frame.select("host", *(given.get(c, F.lit(0.0)).alias(c) for c in columns))
    while grown:
        bad = ranks.where(too_bad(share)).select("host", F.least("distrust", F.lit(1.0)).alias("sent"))
        heard = edges.join(bad, edges["dst"] == bad["host"]).select(F.col("src").alias("host"), "family", (DAMPING * F.col("sent") * F.col("heard")).alias("heard"))
        ranks = (
            only(start, trust=F.col("trust"), distrust=F.col("distrust"))
            .union(only(heard, linked=F.when(~family, F.col("heard")).otherwise(0.0), related=F.when(family, F.col("heard")).otherwise(0.0)))
            .union(only(ranks, old=F.col("distrust")))
            .groupBy("host").agg(
                F.sum("trust").alias("trust"), (F.sum("distrust") + F.greatest(F.sum("linked"), F.sum("related"))).alias("distrust"), F.sum("old").alias("old")
            )
        )
        ranks, step = scratch.keep(ranks, f"ranks-{step}"), step + 1
        grown = not ranks.where(F.col("distrust") - F.col("old") > SETTLED).isEmpty()
    return ranks


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], share: float = BLOCKED_SHARE) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): ``page_id``, ``host``,
    ``path``, ``rule`` (the longest fitting one, else NULL) and ``verdict``, ``allow``
    or ``block``.

    An address without a fitting rule is blocked when its host has more distrust
    than trust, and at least as much as a host without links would have with
    ``share`` of its pages blocked.  Unknown hosts, and addresses without a
    host, are allowed."""
    scratch = Scratch(pages.sparkSession, "url-filter")
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = scratch.keep(
        pages.select(
            "page_id", host.alias("host"), path.alias("path"), fitting_rule(host, path, rules).alias("fit"),
            F.array_distinct(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(HREF), F.lit(1))).alias("links"),
        ),
        "pages",
    )
    seeds = (
        judged.where("host <> ''").groupBy("host")
        .agg(F.count_if(F.col("fit.action") == "allow").alias("good"), F.count_if(F.col("fit.action") == "block").alias("bad"), F.count("*").alias("n"))
        .select("host", (F.col("good") / F.col("n")).alias("trust"), (F.col("bad") / F.col("n")).alias("distrust"))
    )
    ranks = scratch.keep(spread(host_edges(judged, F.col("links")), seeds, share, scratch), "ranks")
    suspect = ranks.where(too_bad(share)).select("host", F.lit("block").alias("spread"))
    return judged.join(suspect, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.action", "spread", F.lit("allow")).alias("verdict"),
    )
