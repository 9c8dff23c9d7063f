"""Quality rules as a short-circuit cascade.

Each rule looks at one text and says whether to reject it.  A sample of the
table (at most ``SAMPLE_ROWS`` rows) gives every rule's cost and the share of
texts it rejects; the rules then run in the order of rejections per second,
and a rejected text skips the remaining ones.  The order changes the time
spent and which of several broken rules is named, never the verdict."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.scratch import bound_batches
from refinery.llm.words import hash_words, windows, word_bounds

SAMPLE_ROWS = 1000
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))


class Text:
    """Measures of one text, each computed when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def raw(self) -> np.ndarray:
        return np.frombuffer(self.text.encode("utf-8", "surrogatepass"), dtype=np.uint8)

    @cached_property
    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        return word_bounds(self.raw)

    @property
    def n_words(self) -> int:
        return len(self.bounds[0])

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        starts = np.concatenate([[0], np.cumsum((self.raw & 0xC0) != 0x80)])
        return int((starts[self.bounds[1]] - starts[self.bounds[0]]).sum())

    @cached_property
    def n_symbols(self) -> int:
        return int(SYMBOLS[self.raw].sum())

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [x for x in self.text.split("\n") if x.strip(" \t\n\v\f\r")]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside 3-word windows that occur twice or more."""
        found = windows(hash_words(self.raw, *self.bounds), 3)
        _, which, times = np.unique(found, return_inverse=True, return_counts=True)
        repeated = times[which] > 1
        covered = np.zeros(self.n_words, dtype=bool)
        for k in range(3 if len(found) else 0):
            covered[k : k + len(found)] |= repeated
        return int(covered.sum())


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


LENGTH_AND_REPETITION = (
    Rule("few_words", lambda t: t.n_words < 50),
    Rule("repeated_words", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
)
#: Clean prose has a symbol in every few hundred words at most, and words of
#: two to twelve characters on average.
CLEAN_PROSE = (
    *LENGTH_AND_REPETITION,
    Rule("symbols", lambda t: 100 * t.n_symbols > 30 * t.n_words),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 25 * t.n_words),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > t.text.count("\n") + 1),
)


def rule_order(texts: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on a sample of the one text column.
    Rules that reject nothing there come last, the cheapest first."""

    def trial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k, rule in enumerate(rules):
                fresh = [Text(x) for x in batch.iloc[:, 0]]
                began = time.perf_counter()
                rejected = sum(map(rule.rejects, fresh))
                yield pd.DataFrame({"rule": [k], "seconds": [time.perf_counter() - began], "rejected": [rejected]})

    # take() reads only as many partitions as the sample needs.
    sample = texts.sparkSession.createDataFrame(texts.take(sample_rows), texts.schema)
    seen = (
        sample
        .mapInPandas(trial, "rule int, seconds double, rejected long")
        .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
        .collect()
    )
    rank = {r.rule: (-r.rejected / max(r.seconds, 1e-9), r.seconds) for r in seen}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: (*rank.get(k, (0.0, 0.0)), k))]


def judge(
    docs: DataFrame,
    rules: Sequence[Rule] = CLEAN_PROSE,
    text: str = "text",
    measures: Sequence[str] = (),
    result: str = "judged",
) -> DataFrame:
    """``docs`` with a struct column ``result``: ``rejected_by`` (the rule that
    rejected the text, else NULL) and the named ``measures`` of every text.

    A NULL text counts as empty.  Repeated rows are judged alike, and an
    existing column called ``result`` is replaced."""
    bound_batches(docs.sparkSession)
    ordered = rule_order(docs.select(text), rules)
    schema = ", ".join(["rejected_by string", *(f"{m} long" for m in measures)])

    @F.pandas_udf(schema)
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            t = Text(value)
            rows.append((next((r.name for r in ordered if r.rejects(t)), None), *(getattr(t, m) for m in measures)))
        return pd.DataFrame(rows, columns=["rejected_by", *measures], dtype=object)

    return docs.withColumn(result, run(F.col(text)))
