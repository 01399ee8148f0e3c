"""Text quality classifier: naive Bayes support vectors.

A text is the set of its byte 1- to 3-grams and a few indicators of
immediately repeated words, hashed to a fixed number of places. Each
indicator is scaled by its log-count ratio between good and bad training
texts, and a linear hinge-loss model is fitted on the scaled indicators by dual
coordinate descent (Wang and Manning, 2012; Hsieh et al., 2008). Margins
become probabilities by a logistic curve fitted on texts kept out of the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import batch_rows, map_batches, sampled

PLACES = 18
SLICE = 1 << 20
REPEATS = 8


def indicators(text: str | None) -> np.ndarray:
    """Places (some repeated) of the text's indicators; whole text, by slices."""
    content = text or ""
    raw = f" {content} ".encode("utf-8", "surrogatepass")
    seen = np.zeros(1 << PLACES, bool)
    for at in range(0, len(raw), SLICE):
        b = np.frombuffer(raw, np.uint8, min(SLICE + 2, len(raw) - at), at).astype(np.uint32)
        pairs = b[:-1] | b[1:] << 8
        for n, g in enumerate((b, pairs, pairs[:-1] | b[2:] << 16)):
            seen[(g + np.uint32((n + 1) << 24)) * np.uint32(0x9E3779B1) >> np.uint32(32 - PLACES)] = True
    words = content.split()
    if words:
        repeats = sum(map(eq, words, words[1:])) / len(words)
        seen[:min(REPEATS, int(repeats * 2 * REPEATS + 0.999))] = True
    return np.flatnonzero(seen)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, places: np.ndarray) -> float:
        return float(self.weights[places].sum() + self.bias)

    def probability(self, text: str | None) -> float:
        z = self.slope * self.margin(indicators(text)) + self.shift
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def fit_support_vectors(rows: list[np.ndarray], labels: np.ndarray, cost: float = 0.01,
                        passes: int = 12, seed: int = 5) -> QualityModel:
    """Scale by log-count ratios, then L2-loss dual coordinate descent."""
    counts = np.ones((2, 1 << PLACES))
    for places, y in zip(rows, labels):
        counts[int(y), places] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, bias, alpha = np.zeros(1 << PLACES), 0.0, np.zeros(len(rows))
    scaled = [ratio[p] for p in rows]
    norm = [x @ x + 1 + 0.5 / cost for x in scaled]
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            y = 1.0 if labels[i] else -1.0
            slope = y * (weights[rows[i]] @ scaled[i] + bias) - 1 + alpha[i] * 0.5 / cost
            new = max(alpha[i] - slope / norm[i], 0.0)
            if new != alpha[i]:
                step = (new - alpha[i]) * y
                weights[rows[i]] += step * scaled[i]
                bias, alpha[i] = bias + step, new
    return QualityModel(weights * ratio, bias)


def _calibrate(model: QualityModel, margins: np.ndarray, labels: np.ndarray) -> None:
    """Fit the logistic curve by Newton steps, with smoothed targets."""
    good, bad = labels.sum(), (1 - labels).sum()
    if not len(labels):
        return
    t = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([margins, np.ones(len(margins))], 1)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w -= np.clip(np.linalg.solve(h, x.T @ (p - t) + 1e-3 * (w - [1, 0])), -2, 2)
    model.slope, model.shift = float(max(w[0], 1e-3)), float(w[1])


def train_quality_model(docs: DataFrame, labels: DataFrame, train_rows: int = 6000,
                        key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Fit on about ``train_rows`` labelled documents, chosen by a hash of
    ``key``: four fifths for the weights, the rest for the probabilities.

    Labels other than 0 and 1 are not used. If only one class occurs, every
    text gets that class's smoothed share.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("_y"))
    n = known.count()
    known = known.where(sampled(key, min(1.0, train_rows / max(n, 1)), 3))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [indicators(t).astype("<u4").tobytes() for (t,) in batch_rows(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch["i"], batch["_y"], pa.array(places, pa.binary())], names=["i", "y", "places"])

    # At most about train_rows small rows are broadcast and collected.
    found = docs.join(F.broadcast(known), key).select(
        F.xxhash64(key).alias("i"), "_y", F.col(text).alias("text"))
    found = map_batches(found, read, "i long, y int, places binary").collect()
    found.sort(key=lambda r: (r["i"], r["y"]))
    rows = [np.frombuffer(r["places"], "<u4") for r in found]
    y = np.array([r["y"] for r in found], int)
    if len(set(y.tolist())) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        return QualityModel(np.zeros(1 << PLACES), 0.0, 1.0, float(np.log(share / (1 - share))))
    kept = np.arange(len(rows)) % 5 == 4
    if len(set(y[~kept].tolist())) < 2:
        kept[:] = False
    model = fit_support_vectors([r for r, k in zip(rows, kept) if not k], y[~kept])
    _calibrate(model, np.array([model.margin(r) for r, k in zip(rows, kept) if k]), y[kept])
    return model


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """(``key``, score): probability that each whole text is good.

    A null text counts as empty, equal texts get equal scores, and other
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([docs.schema[key], T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [shared.value.probability(t) for (t,) in batch_rows(batch, text)]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(out, pa.float64())],
                                             names=schema.names)

    return map_batches(docs.select(key, text), score, schema)
