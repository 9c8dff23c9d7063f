"""Mixing of sources to target weights.

Documents may belong to several sources.  They are added up by membership
pattern (the set of their sources), and a minimum-cost flow routes each
pattern's words to the sources' targets.  Reading a document again costs more
than reading it once, so repeats are used only where first readings don't
suffice.  Documents are then chosen by a seeded hash until each pattern's
share is reached.

The flow sees one row per pattern, however many documents there are."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
BINS = 1 << 16
STEP = 1 << 8
PATTERN = "array<struct<none:boolean,name:string>>"


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def capped_targets(sizes: dict, weights: dict, share: float = 1.5, max_repeats: int = 2) -> dict:
    """Split ``share`` of all words by weight.  A source stops at ``max_repeats``
    times its size, and the others share the excess by weight, until none is
    above its limit."""
    open_, targets, left = {s for s in sizes if sizes[s] > 0}, dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > max_repeats * sizes[s]} if total else open_
        if not full:
            targets |= {s: left * weights[s] / total for s in open_}
            break
        targets |= {s: float(max_repeats * sizes[s]) if total else 0.0 for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def route(patterns: dict[tuple, int], targets: dict, max_repeats: int = 2) -> dict[tuple, float]:
    """Words to take from each pattern, by successive cheapest augmenting paths.

    The graph runs from patterns to their sources; the k-th reading of a
    pattern holds as many words as its first and costs k."""
    taken = dict.fromkeys(patterns, 0.0)
    flow = {(p, s): 0.0 for p in patterns for s in p}
    need = {s: float(t) for s, t in targets.items()}
    members = {s: [p for p in patterns if s in p] for s in targets}
    for reading in range(1, max_repeats + 1):
        for source in sorted(targets, key=repr):
            while need[source] > 1e-6:
                # Breadth first from the source: a pattern with room, or one whose words can move to another source.
                came, queue, end = {source: None}, [source], None
                while queue and end is None:
                    at = queue.pop(0)
                    for p in members[at]:
                        if p in came:
                            continue
                        came[p] = at
                        if reading * patterns[p] - taken[p] > 1e-6:
                            end = p
                            break
                        for s in p:
                            if s not in came and flow[p, s] > 1e-6:
                                came[s] = p
                                queue.append(s)
                if end is None:
                    break
                path, at = [end], end
                while came[at] is not None:
                    path.append(at := came[at])
                moved = [(path[k + 1], path[k + 2]) for k in range(0, len(path) - 2, 2)]  # source gives words of the next pattern back
                amount = min([need[source], reading * patterns[end] - taken[end], *(flow[p, s] for s, p in moved)])
                taken[end] += amount
                for k in range(0, len(path) - 1, 2):
                    flow[path[k], path[k + 1]] += amount
                for s, p in moved:
                    flow[p, s] -= amount
                need[source] -= amount
    return taken


def mix(
    docs: DataFrame,
    weigh: Callable[[list[str | None]], list[float]],
    sources: Sequence[str] = ("source",),
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 7,
    result: str = "mix",
) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) and a struct column ``result``: ``size``
    (words), ``source_size`` and ``target`` (of the first source), ``taken`` (words
    the mix takes, up to ``max_repeats`` times the size).

    ``sources`` are the columns that name a document's sources, ``weigh`` gives
    each source's weight from the sorted list of them.  NULL is a source of its
    own, sorted last.  At most one 65,536th of a pattern is taken in part; all
    other documents are taken a whole number of times.  Reruns choose alike.  Other
    columns stay, whatever their names; only one named as ``result`` is replaced."""
    spark = docs.sparkSession
    scratch = Scratch(spark, "mixing")
    pattern = F.array_sort(F.array_distinct(F.transform(F.array(*sources), lambda s: F.struct(s.isNull().alias("none"), s.alias("name")))))
    sized = (
        docs.withColumn("__size", word_count()).withColumn("__pattern", pattern)
        .withColumn("__bin", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BINS)))
    )
    binned = scratch.keep(sized.groupBy("__pattern", "__bin").agg(F.sum("__size").alias("words")), "bins")

    coarse: dict[tuple, dict[int, int]] = {}
    for r in binned.groupBy("__pattern", F.floor(F.col("__bin") / STEP).alias("bin")).agg(F.sum("words").alias("words")).collect():
        coarse.setdefault(_key(r["__pattern"]), {})[r.bin] = r.words
    totals = {p: sum(bins.values()) for p, bins in coarse.items()}
    names = sorted({s for p in totals for s in p}, key=lambda s: (s[0], s[1] or ""))
    sizes = {s: sum(w for p, w in totals.items() if s in p) for s in names}
    weights = dict(zip(names, weigh([s[1] for s in names])))
    targets = capped_targets(sizes, weights, share, max_repeats)
    taken = route(totals, targets, max_repeats)

    # The last reading of a pattern covers its documents up to one bin: first the coarse bin, then the fine one in it.
    rest = {p: taken[p] % w if w else 0.0 for p, w in totals.items()}
    edges = {p: _edge(coarse[p], rest[p]) for p in totals}
    at = spark.createDataFrame([(_struct(p), e[0]) for p, e in edges.items()], f"pattern {PATTERN}, bin long")
    fine: dict[tuple, dict[int, int]] = {}
    inside = (F.col("__pattern") == F.col("pattern")) & (F.floor(F.col("__bin") / STEP) == F.col("bin"))
    for r in binned.join(F.broadcast(at), inside).collect():
        fine.setdefault(_key(r["__pattern"]), {})[r["__bin"]] = r.words
    plan = []
    for p, w in totals.items():
        edge, covered = _edge(fine.get(p, {}), edges[p][1])
        share_of_edge = min(1.0, covered / fine[p][edge]) if fine.get(p, {}).get(edge) else 0.0
        plan.append((_struct(p), sizes[p[0]], float(targets[p[0]]), int(taken[p] // w) if w else 0, edge, share_of_edge))
    plan = spark.createDataFrame(
        [(p[0], p[1:]) for p in plan],
        f"__of {PATTERN}, __plan struct<source_size:long,target:double,readings:long,edge:long,edge_share:double>",
    )
    planned = lambda c: F.col(f"__plan.{c}")
    part = F.when(F.col("__bin") < planned("edge"), 1.0).when(F.col("__bin") == planned("edge"), planned("edge_share")).otherwise(0.0)
    words = F.col("__size") * planned("readings") + F.round(F.col("__size") * part).cast("long")
    mixed = F.struct(F.col("__size").alias("size"), planned("source_size"), planned("target"), words.alias("taken"))
    kept = [F.col(f"d.{c}") for c in docs.columns if c != result]
    return sized.alias("d").join(F.broadcast(plan), F.col("__pattern") == F.col("__of")).select(*kept, mixed.alias(result))


def _key(pattern: list) -> tuple:
    return tuple((s.none, s.name) for s in pattern)


def _struct(pattern: tuple) -> list[dict]:
    return [{"none": none, "name": name} for none, name in pattern]


def _edge(bins: dict[int, int], words: float) -> tuple[int, float]:
    """The bin in which the running total reaches ``words``, and what is left for it."""
    for k in sorted(bins):
        if words < bins[k]:
            return k, words
        words -= bins[k]
    return max(bins, default=0) + 1, 0.0
