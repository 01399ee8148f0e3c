"""Removal of long strings that occur more than once in a corpus.

The exact answer needs the order of all suffixes, which is many times the
corpus. Here every string of ``length`` bytes is looked after by one position
inside it, its anchor: the place of the smallest hashed 24-byte gram, which
equal strings have at the same offset. Neighbouring strings share an anchor, so
one row stands for some two hundred suffixes.

1. Rows whose whole stretch of text occurs elsewhere are settled by a count.
2. Where an anchor's gram repeats but its stretch does not, the stretch is sent
   out: sampled splitters over the leading bytes at the anchor range-partition
   the suffixes into buckets; each bucket sorts its suffixes by multikey order
   (anchor gram, leading bytes, then a fingerprint of the remaining bytes in
   place of their single characters) and compares neighbours.
3. A gram with more stretches than a bucket should hold is compared across
   bucket boundaries: its sorted keys are counted by a shuffle of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import batch_rows, group_bounds, map_batches, whole_groups

GRAM = 24
SEGMENT = 1 << 22
GROUP_ROWS = 4096
A, B, C = map(np.uint64, (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
# Odd, so that it has an inverse modulo 2^64 and fingerprints can be shifted.
R = 0x5851F42D4C957F2D
R_INVERSE = pow(R, -1, 1 << 64)


def _eights(raw: bytes | np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on, as a number that sorts like the bytes."""
    x = np.frombuffer(raw, np.uint8).astype(np.uint64)
    for n in (1, 2, 4):
        x = x[:-n] << np.uint64(8 * n) | x[n:]
    return x


def anchors(raw: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(gram hash, first, last, anchor): strings that start at first..last
    have their smallest gram at ``anchor``. By segments, so that a very long
    text needs little memory."""
    window = length - GRAM + 1
    for at in range(0, len(raw) - length + 1, SEGMENT):
        x = _eights(memoryview(raw)[at:at + SEGMENT + length - 1])
        h = x[:-16] * A ^ x[8:-8] * B
        h = (h ^ h >> np.uint64(29)) * C ^ x[16:] * A
        h = (h ^ h >> np.uint64(32)) * B
        low = h >> np.uint64(24) << np.uint64(24) | np.arange(len(h), dtype=np.uint64)
        n = 1
        while 2 * n <= window:
            low = np.minimum(low[:-n], low[n:])
            n *= 2
        if window > n:
            low = np.minimum(low[:n - window], low[window - n:])
        place = (low & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        last = np.append(first[1:], len(place)) - 1
        gram = h[place[first]].view(np.int64)
        yield from zip(gram.tolist(), (first + at).tolist(), (last + at).tolist(), (place[first] + at).tolist())


def suffix_keys(texts: list[bytes], starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the first ``starts[i]`` suffixes of each text: text number, leading
    8 bytes, and fingerprint of the first ``length`` bytes."""
    sizes = np.array([len(t) for t in texts])
    begin = np.cumsum(sizes) - sizes
    x = _eights(b"".join(texts))
    mixed = x * A
    mixed = (mixed ^ mixed >> np.uint64(31)) * B
    power = np.full(len(x), R, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((mixed ^ mixed >> np.uint64(29)) * power, dtype=np.uint64)])
    back = np.full(len(x), R_INVERSE, np.uint64)
    back[0] = 1
    back = np.multiply.accumulate(back)
    text = np.repeat(np.arange(len(texts)), starts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(starts) - starts, starts) + begin[text]
    return text, x[place], (sums[place + length - 7] - sums[place]) * back[place]


def repeated_spans(docs: DataFrame, length: int = 400, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(k1, k2, spans): byte ranges [start, end) of each text covered by strings
    of ``length`` bytes that occur more than once. ``docs`` has a text and columns k1, k2
    that name its rows; rows of equal name have equal texts."""
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    docs = docs.select("k1", "k2", "text").where(F.octet_length("text") >= length)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k1, k2, content in batch_rows(batch, "k1", "k2", "text"):
                raw = content.encode("utf-8", "surrogatepass")
                view = memoryview(raw)
                for gram, first, last, anchor in anchors(raw, length):
                    whole = xxhash.xxh3_64_intdigest(view[first:last + length]) - (1 << 63)
                    rows.append((gram, whole, k1, k2, first, last + 1 - first, anchor - first))
                if len(rows) > 50_000:
                    yield table(rows)
                    rows = []
            yield table(rows)

    def table(rows: list) -> pa.RecordBatch:
        kinds = [pa.int64()] * 5 + [pa.int32()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 7, kinds)],
                                          names=["gram", "whole", "k1", "k2", "start", "n", "anchor"])

    rows = materialize(map_batches(docs, stretches, "gram long, whole long, k1 long, k2 long, start long, n int, "
                                   "anchor int"), "stretches")
    one = F.struct("k1", "k2", "start", "n", "anchor")
    kinds = rows.groupBy("gram", "whole").agg(F.count("*").alias("copies"), F.min(one).alias("one"))
    grams = (kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.max("copies").alias("most"))
             .where("kinds > 1 or most > 1").drop("most"))
    marked = materialize(kinds.join(grams, "gram"), "repeats")
    settled = rows.join(marked.where("copies > 1").select("gram", "whole"), ["gram", "whole"], "left_semi").select(
        "k1", "k2", "start", (F.col("start") + F.col("n") + (length - 1)).alias("end"))

    # One stretch of each kind goes on, where an anchor has several kinds.
    asked = (marked.where("kinds > 1").select("gram", "kinds", "one.*").groupBy("k1", "k2")
             .agg(F.collect_list(F.struct("start", "n", "anchor", "gram", "kinds")).alias("asked")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for k1, k2, content, wanted in batch_rows(batch, "k1", "k2", "text", "asked"):
                raw = content.encode("utf-8", "surrogatepass")
                for w in wanted:
                    start, at = w["start"], w["start"] + w["anchor"]
                    lead = int.from_bytes(raw[at:at + 8], "big") - (1 << 63)
                    out.append((lead, w["gram"], w["kinds"], k1, k2, start, w["n"], raw[start:start + w["n"] + length - 1]))
                    size += w["n"] + length
                if size > 16 << 20:
                    yield pieces(out)
                    out, size = [], 0
            yield pieces(out)

    def pieces(out: list) -> pa.RecordBatch:
        kinds = [pa.int64()] * 6 + [pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 8, kinds)],
                                          names=["lead", "gram", "kinds", "k1", "k2", "start", "n", "text"])

    suffixes = materialize(map_batches(docs.join(asked, ["k1", "k2"]), cut, "lead long, gram long, kinds long, k1 long, "
                                       "k2 long, start long, n int, text binary"), "suffixes")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort each group's suffixes and mark those with an equal neighbour."""
        for chunk in whole_groups(batches, "gram"):
            grams = chunk["gram"].to_numpy()
            bounds = group_bounds(grams)
            first = 0
            while first < len(bounds) - 1:
                # As many whole groups as make about 2000 rows.
                end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + 2000)))
                end = min(end, len(bounds) - 1)
                part = chunk.slice(bounds[first], bounds[end] - bounds[first])
                yield from covered(part, *suffix_keys(part["text"].to_pylist(), part["n"].to_numpy(), length))
                first = end

    def covered(part: pa.Table, text: np.ndarray, lead: np.ndarray, rest: np.ndarray) -> Iterator[pa.RecordBatch]:
        gram = part["gram"].to_numpy()[text]
        order = np.lexsort((rest, lead, gram))
        same = (gram[order][1:] == gram[order][:-1]) & (lead[order][1:] == lead[order][:-1]) & (
            rest[order][1:] == rest[order][:-1])
        hit = np.zeros(len(text), bool)
        hit[order[1:][same]] = hit[order[:-1][same]] = True
        at = np.flatnonzero(hit)
        if len(at):
            n = part["n"].to_numpy()
            offset = at - (np.cumsum(n) - n)[text[at]]
            yield spans(part, text[at], offset, offset)

    def spans(part: pa.Table, text: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
        """Strings of one stretch all hold its anchor, so those from its first to
        its last hit cover one range."""
        first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
        rows, start = text[first], part["start"].to_numpy()
        last = np.append(first[1:], len(text)) - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(part["k1"].to_numpy()[rows]), pa.array(part["k2"].to_numpy()[rows]),
             pa.array(start[rows] + low[first]), pa.array(start[rows] + high[last] + length)],
            names=["k1", "k2", "start", "end"])

    span = "k1 long, k2 long, start long, end long"
    # Spark samples the splitters. Equal grams have equal leading bytes, so a group
    # stays in one bucket even where many groups begin alike.
    few = suffixes.where(F.col("kinds") <= group_rows).repartitionByRange("lead", "gram").sortWithinPartitions("gram")
    local = map_batches(few, compare, span)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                text, lead, rest = suffix_keys(part["text"].to_pylist(), part["n"].to_numpy(), length)
                n = part["n"].to_numpy()
                stretch = part["start"].to_numpy()[text]
                start = stretch + np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part["gram"].to_numpy()[text]), pa.array(lead.view(np.int64)), pa.array(rest.view(np.int64)),
                     pa.array(part["k1"].to_numpy()[text]), pa.array(part["k2"].to_numpy()[text]),
                     pa.array(stretch), pa.array(start)],
                    names=["gram", "lead", "rest", "k1", "k2", "stretch", "start"])

    key = ["gram", "lead", "rest"]
    many = map_batches(suffixes.where(F.col("kinds") > group_rows), explode,
                       "gram long, lead long, rest long, k1 long, k2 long, stretch long, start long")
    across = many.join(many.groupBy(*key).count().where("count > 1").drop("count"), key, "left_semi").groupBy(
        "k1", "k2", "stretch").agg(F.min("start").alias("start"), (F.max("start") + length).alias("end")).drop("stretch")
    return (settled.unionByName(local).unionByName(across).distinct().groupBy("k1", "k2")
            .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))


def remove_repeats(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts
    anywhere else in the texts of ``docs``, the same text included.

    Texts are UTF-8 bytes, and strings never cross texts. Returns the columns
    of ``docs`` without ``text`` plus n_bytes, n_removed, n_spans (maximal removed
    runs) and kept (the remaining bytes); columns of these names are replaced.
    A null text is empty; every copy of a repeated row loses the string, as
    overlaps and copies are judged on the input.
    """
    added = ("n_bytes", "n_removed", "n_spans", "kept")
    docs = docs.drop(*added)
    content = F.coalesce(text, F.lit(""))
    named = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("row"), content.alias("text"),
                        F.xxhash64(key, content).alias("k1"), F.xxhash64(F.lit(1), key, content).alias("k2"))
    joined = named.join(repeated_spans(named, length), ["k1", "k2"], "left").select("row", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for content, ranges in batch_rows(batch, "text", "spans"):
                raw, kept, end, gone, runs = content.encode("utf-8", "surrogatepass"), [], 0, 0, 0
                for r in ranges or ():
                    if not runs or r["start"] > end:
                        kept.append(raw[end:r["start"]])
                        runs, end = runs + 1, r["start"]
                    gone += max(0, r["end"] - end)
                    end = max(end, r["end"])
                kept.append(raw[end:])
                out.append((len(raw), gone, runs, b"".join(kept)))
            cols = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["row"], *[pa.array(c, pa.int64()) for c in cols[:3]], pa.array(cols[3], pa.binary())],
                names=["row", *added])

    kind = joined.schema["row"].dataType.simpleString()
    return map_batches(joined, cut, f"row {kind}, n_bytes long, n_removed long, n_spans long, kept binary").select(
        "row.*", *added)
