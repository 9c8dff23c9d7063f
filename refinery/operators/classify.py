"""Text classification with multinomial naive Bayes, trained and applied as
Spark aggregations.

Training counts tokens per label; the model is a token table (one row per
token, one smoothed log-weight per label) plus per-label constants, and the
label set is fixed and small.  Scoring explodes a document's tokens, joins
them to the token table and sums the weights per document, so both steps
scale with the data and never collect documents to the driver."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.session import shared_dir


def tokens(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    parts = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.filter(parts, lambda t: F.length(t) > 0)


@dataclass
class NaiveBayesModel:
    labels: tuple[str, ...]
    weights: DataFrame
    log_prior: tuple[float, ...]
    log_norm: tuple[float, ...]

    def predict(self, docs: DataFrame, text_col: str, out_col: str = "prediction") -> DataFrame:
        """Append the most probable label to each row of ``docs`` (distinct texts are scored once)."""
        texts = docs.select(F.col(text_col).alias("_text")).filter(F.col("_text").isNotNull()).distinct()
        exploded = texts.select("_text", F.explode(tokens(F.col("_text"))).alias("token"))
        hits = exploded.join(self.weights, "token")
        n = len(self.labels)
        sums = hits.groupBy("_text").agg(
            F.count(F.lit(1)).alias("_len"), *[F.sum(f"w{i}").alias(f"s{i}") for i in range(n)]
        )
        scored = texts.join(sums, "_text", "left")
        scores = [
            F.lit(self.log_prior[i]) - F.coalesce(F.col("_len"), F.lit(0)) * F.lit(self.log_norm[i])
            + F.coalesce(F.col(f"s{i}"), F.lit(0.0))
            for i in range(n)
        ]
        arr = F.array(*scores)
        best = F.array_position(arr, F.array_max(arr))
        names = F.array(*[F.lit(lbl) for lbl in self.labels])
        preds = scored.select("_text", F.element_at(names, best.cast("int")).alias(out_col))
        return docs.join(preds, docs[text_col] == preds["_text"], "left").drop("_text")


def train_naive_bayes(df: DataFrame, text_col: str, label_col: str, labels: Sequence[str], alpha: float = 1.0) -> NaiveBayesModel:
    """Fit token counts per label with additive smoothing ``alpha``.

    Only the per-label document and token totals (one row per label of the
    fixed label set) are brought to the driver."""
    shared_dir(df.sparkSession)
    labels = tuple(labels)
    docs = df.filter(F.col(label_col).isin(list(labels)) & F.col(text_col).isNotNull())
    toks = docs.select(F.col(label_col).alias("label"), F.explode(tokens(F.col(text_col))).alias("token"))
    counts = toks.groupBy("token", "label").agg(F.count(F.lit(1)).alias("n"))
    weights = counts.groupBy("token").pivot("label", list(labels)).agg(F.first("n"))
    weights = weights.select(
        "token", *[F.log(F.coalesce(F.col(f"`{lbl}`"), F.lit(0)) / F.lit(alpha) + F.lit(1.0)).alias(f"w{i}") for i, lbl in enumerate(labels)]
    ).checkpoint()
    per_label = {r["label"]: (r["docs"], r["toks"] or 0) for r in (
        docs.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("docs"))
        .join(toks.groupBy("label").agg(F.count(F.lit(1)).alias("toks")), "label", "left").collect()
    )}
    vocab = weights.count()
    total_docs = sum(d for d, _ in per_label.values()) or 1
    prior, norm = [], []
    for lbl in labels:
        d, t = per_label.get(lbl, (0, 0))
        prior.append(math.log((d + alpha) / (total_docs + alpha * len(labels))))
        norm.append(math.log((t + alpha * vocab) / alpha) if (t + alpha * vocab) > 0 else 0.0)
    return NaiveBayesModel(labels, weights, tuple(prior), tuple(norm))
