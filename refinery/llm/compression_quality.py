"""Text quality from compression.

Two zstandard dictionaries, one of good and one of bad labelled texts, both
compress a text; what the better fitting one saves, per byte, is turned into
a probability by a logistic curve fitted on labelled texts that neither
dictionary has seen.

The dictionaries and the curve are fitted on a bounded sample of labelled
rows (``SAMPLE_DOCS`` of each label); every text is scored whole."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.scratch import bound_batches

SAMPLE_DOCS = 1500
PIECE_BYTES = 1024
DICTIONARY_BYTES = 1 << 15


def _pieces(text: str | None) -> list[bytes]:
    """The whole text in pieces short enough for the dictionary to matter."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return [raw[k : k + PIECE_BYTES] for k in range(0, len(raw), PIECE_BYTES)]


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self):
        self._compress = None

    def __getstate__(self):
        return self.__dict__ | {"_compress": None}

    def saving(self, text: str | None) -> float:
        """(bytes with the bad dictionary - bytes with the good one) / text bytes."""
        if self._compress is None:
            self._compress = [
                zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d) if d else None).compress
                for d in (self.good, self.bad)
            ]
        good, bad = self._compress
        pieces = _pieces(text)
        return sum(len(bad(p)) - len(good(p)) for p in pieces) / max(1, sum(map(len, pieces)))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.saving(text) + self.offset, -40, 40))))


def _dictionary(texts: list[str]) -> bytes:
    pieces = [p for text in texts for p in _pieces(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too few texts to select from: all of them serve
        return b"".join(pieces)[:DICTIONARY_BYTES]


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one variable by Newton's method.  Both labels weigh
    alike, however many texts each has, and a slight ridge keeps the slope of
    separable labels finite."""
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
    scale = float(np.std(x)) or 1.0
    features = np.stack([x / scale, np.ones_like(x)], axis=1)
    weights, ridge = np.zeros(2), np.diag([1e-2, 1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -40, 40)))
        gradient = features.T @ (share * (p - y)) + ridge @ weights
        hessian = (features * (share * p * (1 - p))[:, None]).T @ features + ridge
        weights = weights - np.clip(np.linalg.solve(hessian, gradient), -4, 4)
    return float(weights[0] / scale), float(weights[1])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Fit on at most ``sample_docs`` documents of each label, chosen by a hash
    of their id.  Two thirds build the dictionaries, the rest fit the curve.  Without labelled
    texts every score is 0.5."""
    marked = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("y"))
    ids = [r for y in (0, 1) for r in marked.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).collect()]
    wanted = F.broadcast(docs.sparkSession.createDataFrame(ids, marked.schema))
    rows = sorted({(r.doc_id, r.y, r.text or "") for r in docs.select("doc_id", "text").join(wanted, "doc_id").collect()})
    by = {y: [t for _, label_, t in rows if label_ == y] for y in (0, 1)}
    model = QualityModel(*(_dictionary([t for k, t in enumerate(by[y]) if k % 3]) for y in (1, 0)))
    unseen = [(model.saving(t), y) for y in (0, 1) for k, t in enumerate(by[y]) if k % 3 == 0]
    if unseen:
        x, y = np.array(unseen, dtype=float).T
        model.slope, model.offset = _fit_curve(x, y)
    else:
        model.slope = 0.0
    return model


def add_score(docs: DataFrame, model: QualityModel, text: str = "text", result: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good.  A NULL text is scored
    like an empty one: by the curve alone."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score, na_action=None).astype(float)

    return docs.withColumn(result, run(F.col(text)))
