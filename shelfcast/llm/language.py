"""Language identification with character language models.

One interpolated Kneser-Ney model of character 4-grams per language. An
n-gram is the 64-bit key of its letters; each order is one sorted key array
with a column of log-probabilities per language, so a text is scored by
binary searches. The language with the lowest cross-entropy per character
wins; a text that fits even its best language worse than nearly all
calibration texts of that language is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import batch_rows, map_batches, sampled

ORDER = 4
BITS = np.uint64(16)
SLICE = 1 << 20
BLANK = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case 16-bit code of every letter; anything else is a blank."""
    out = np.full(0x110000, BLANK, np.uint64)
    for c in range(0x110000):
        if (ch := chr(c)).isalpha():
            low = ch.lower()
            out[c] = ord(low) % 65521 if len(low) == 1 else c % 65521
    return out


def text_grams(text: str) -> Iterator[np.ndarray]:
    """Keys of the text's character 4-grams, slice by slice: letters in
    lower case, every run of other characters one blank."""
    before = np.full(ORDER - 1, BLANK, np.uint64)
    for at in range(0, len(text), SLICE):
        raw = text[at:at + SLICE].encode("utf-32-le", "surrogatepass")
        c = np.concatenate([before, _letters()[np.frombuffer(raw, "<u4")]])
        keep = np.concatenate([np.ones(ORDER - 1, bool), (c[ORDER - 1:] != BLANK) | (c[ORDER - 2:-1] != BLANK)])
        c = c[keep]
        g = c[ORDER - 1:].copy()
        for i in range(1, ORDER):
            g |= c[ORDER - 1 - i:len(c) - i] << (BITS * np.uint64(i))
        before = c[len(c) - ORDER + 1:]
        yield g


@dataclass
class LanguageModel:
    languages: list[str]
    levels: list[tuple]           # per order, longest first: keys, log p, context keys, log backoff
    floor: float                  # log p of an unseen letter
    limits: dict[str, tuple[float, float]] | None = None

    def score(self, text: str) -> tuple[np.ndarray, int]:
        """Log-probability of the text per language, and its characters."""
        total, n = np.zeros(len(self.languages)), 0
        for g in text_grams(text):
            n += len(g)
            for order, (keys, logp, contexts, backoff) in zip(range(ORDER, 0, -1), self.levels):
                at = np.minimum(np.searchsorted(keys, g), len(keys) - 1)
                hit = keys[at] == g
                total += np.bincount(at[hit], minlength=len(keys)).astype(np.float64) @ logp \
                    if hit.sum() * 4 > len(keys) else logp[at[hit]].sum(0)
                g = g[~hit]
                if not len(g):
                    break
                at = np.minimum(np.searchsorted(contexts, g >> BITS), len(contexts) - 1)
                total += backoff[at[contexts[at] == g >> BITS]].sum(0)
                g = g & np.uint64((1 << 16 * (order - 1)) - 1)
            total += len(g) * self.floor
        return total, n

    def best(self, text: str | None) -> tuple[str | None, float, float | None, bool]:
        """(language or None, confidence, cross-entropy, rejected)."""
        if not self.languages:
            return None, 0.0, None, False
        if not text or not any(map(str.isalpha, text)):
            return None, 0.0, None, True
        total, n = self.score(text)
        entropy = -total / n
        i = int(entropy.argmin())
        share = np.exp((entropy[i] - entropy) * min(n, 200))
        language = self.languages[i]
        rejected = False
        if self.limits and language in self.limits:
            centre, width = self.limits[language]
            rejected = bool(entropy[i] > centre + width * (1 + 10 / n ** 0.5))
        return language, float(1 / share.sum()), float(entropy[i]), rejected


def fit_kneser_ney(counts: pd.DataFrame) -> LanguageModel:
    """Model from the 4-gram counts (lang, gram, n) of each language.

    Lower orders use continuation counts: in how many different longer
    n-grams an n-gram ends.
    """
    languages = sorted(counts["lang"].unique())
    by = [counts[counts["lang"] == name] for name in languages]
    grams = [x["gram"].to_numpy(np.int64).view(np.uint64) for x in by]
    values = [x["n"].to_numpy(np.float64) for x in by]
    tables = []
    for order in range(ORDER, 0, -1):
        keys = np.unique(np.concatenate(grams))
        contexts = np.unique(keys >> BITS)
        c = np.zeros((len(keys), len(languages)))
        for i, (g, v) in enumerate(zip(grams, values)):
            c[np.searchsorted(keys, g), i] = v
        tables.append((keys, c, contexts))
        mask = np.uint64((1 << 16 * (order - 1)) - 1)
        pairs = [np.unique(g & mask, return_counts=True) for g in grams]
        grams, values = [p[0] for p in pairs], [p[1].astype(np.float64) for p in pairs]
    floor = 2.0 ** -16        # any of the letters that a key can hold
    levels, lower = [], None
    for keys, c, contexts in reversed(tables):
        once, twice = (c == 1).sum(0), (c == 2).sum(0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        of = np.searchsorted(contexts, keys >> BITS)
        sums, kinds = (np.zeros((len(contexts), c.shape[1])) for _ in range(2))
        np.add.at(sums, of, c)
        np.add.at(kinds, of, c > 0)
        backoff = np.where(sums > 0, discount * kinds / np.maximum(sums, 1), 1.0)
        if lower is None:
            below = np.full(c.shape, floor)
        else:
            mask = np.uint64((1 << 16 * len(levels)) - 1)
            below = lower[1][np.searchsorted(lower[0], keys & mask)]
        p = np.maximum(c - discount, 0) / np.maximum(sums, 1)[of] + backoff[of] * below
        lower = (keys, p)
        levels.append((keys, np.log(p), contexts, np.log(backoff)))
    return LanguageModel(languages, levels[::-1], float(np.log(floor)))


def train_language_model(docs: DataFrame, docs_per_language: int = 1500, reject_share: float = 0.001,
                         key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit a model per value of ``lang`` and calibrate its rejection.

    About ``docs_per_language`` documents of each language (four fifths if it has fewer), chosen by a hash
    of ``key``, give the n-gram counts, and as many others the limits: a text
    is rejected when its cross-entropy lies further above the language's median
    than all but ``reject_share`` of the calibration texts, three times over. Rows without text or language are not used; a
    model of no rows at all knows no language and rejects nothing.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    docs = docs.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [], 0.0)

    def chosen(seed: int) -> Column:
        out = F.lit(False)
        for name, n in sizes.items():
            out = out | ((F.col("lang") == name) & sampled("key", min(0.8, docs_per_language / n), seed))
        return out

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[str, list] = {}
            for content, name in batch_rows(batch, "text", "lang"):
                held.setdefault(name, []).extend(text_grams(content))
            for name, parts in held.items():
                grams, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(n)), pa.array(grams.view(np.int64)), pa.array(n)],
                    names=["lang", "gram", "n"])

    train = docs.where(chosen(1)).select("text", "lang")
    counts = (map_batches(train, count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    model = fit_kneser_ney(counts)
    found = label_languages(docs.where(chosen(2) & ~chosen(1)), model, "key", "text", keep=("lang",))
    rows = found.where("language = lang").select("lang", "entropy", "chars").toPandas()
    model.limits = {}
    for name, part in rows.groupby("lang"):
        centre = part["entropy"].median()
        width = ((part["entropy"] - centre) / (1 + 10 / part["chars"] ** 0.5)).quantile(1 - reject_share)
        model.limits[name] = (float(centre), max(3 * float(width), 0.5))
    return model


def label_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Language of every whole text: ``key``, the columns ``keep``, language
    (null when the text is null or has no letter), score (0 to 1), entropy
    (nats per character), chars and rejected.

    Repeated rows each get their row, other columns are not read, and an
    empty table gives no rows.
    """
    kept = [key, *keep]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([docs.schema[c] for c in kept] + [
        T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("entropy", T.DoubleType()), T.StructField("chars", T.LongType()),
        T.StructField("rejected", T.BooleanType())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t for (t,) in batch_rows(batch, text)]
            found = list(zip(*[shared.value.best(t) for t in texts])) or [()] * 4
            yield pa.RecordBatch.from_arrays([
                *[batch.column(c) for c in kept], pa.array(found[0], pa.string()),
                pa.array(found[1], pa.float64()), pa.array(found[2], pa.float64()),
                pa.array([len(t or "") for t in texts], pa.int64()), pa.array(found[3], pa.bool_())],
                names=schema.names)

    return map_batches(docs.select(*dict.fromkeys([*kept, text])), label, schema)
