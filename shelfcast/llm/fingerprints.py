"""Document fingerprints by randomised edit embedding.

A walk goes through a text and at every step either stays or moves to the next
character, as a shared random table says for this step and character. Two texts
that differ by few edits are walked alike again soon after each edit, so at most
steps both walks stand at the same characters: edit distance has become Hamming
distance (Chakraborty, Goldenberg and Koucky, 2016). A fingerprint samples the
walk at 128 shared random steps and keeps four bits of what stands there.

Texts whose sampled digits agree in a whole band meet and are then compared by
all digits.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Mapping
from functools import cache, lru_cache
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.lookup import attach
from ..session import materialize
from .common import batch_rows, connected_components, group_bounds, local_roots, map_batches, whole_groups

DIGITS = 128
BANDS, BAND_DIGITS = 16, 6
WINDOW = 8        # characters that a digit is taken from
PERIOD = 4096     # groups of four steps after which the random table repeats
HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


@cache
def _moves() -> list[bytes]:
    """How far four steps lead, by group of steps and by the classes (two bits
    each) of the next four characters."""
    r = np.random.default_rng(12).integers(0, 2, (PERIOD, 4, 4))
    ahead, place = np.arange(256), np.zeros((PERIOD, 256), np.int64)
    for step in range(4):
        place += r[np.arange(PERIOD)[:, None], step, ahead >> 2 * place & 3]
    return [row.tobytes() for row in place.astype(np.uint8)]


@cache
def _sampled_steps() -> np.ndarray:
    """Steps at which each digit may be read, in rising order; it is read at the
    last one within the walk. These are the record places of a random order of all
    steps, so walks of t and u steps read a digit at the same step with
    probability min(t, u) / max(t, u)."""
    r = np.random.default_rng(13)
    steps = np.zeros((DIGITS, 64))
    for i in range(1, 64):
        steps[:, i] = np.floor((steps[:, i - 1] + 1) / (1 - r.random(DIGITS)))
    return steps


_MIX = np.random.default_rng(14).integers(1, 1 << 63, WINDOW + DIGITS, np.uint64) * 2 + 1


def walk(classes: bytes) -> array:
    """Places where the walk stands after every fourth step, from the classes of
    four characters from each place on."""
    places, at = array("q", [0]), 0
    add = places.append
    try:
        for moves in cycle(_moves()):
            at += moves[classes[at]]
            add(at)
    except IndexError:
        return places


@lru_cache(4)
def digits(text: str) -> np.ndarray:
    """The 128 digits (0 to 15) of a text's fingerprint."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    two_bits = np.append(codes * np.uint32(2654435761) >> 30, np.zeros(3, np.uint32)).astype(np.uint8)
    n = len(codes)
    ahead = two_bits[:n] | two_bits[1:n + 1] << 2 | two_bits[2:n + 2] << 4 | two_bits[3:] << 6
    places = np.frombuffer(walk(ahead.tobytes()), np.int64)
    steps = _sampled_steps()
    read = steps[np.arange(DIGITS), (steps < len(places)).sum(1) - 1].astype(np.int64)
    at = places[read][:, None] + np.arange(WINDOW)
    seen = np.where(at < n, codes[np.minimum(at, n - 1)] + 1 if n else 0, 0).astype(np.uint64)
    h = (seen * _MIX[:WINDOW]).sum(1) * _MIX[WINDOW:]
    return ((h ^ h >> 29) * _MIX[0] >> 60).astype(np.uint8)


def _strings(rows: list[np.ndarray]) -> pa.Array:
    data = HEX[np.concatenate(rows)] if rows else HEX[:0]
    ends = np.arange(0, len(data) + 1, DIGITS, dtype=np.int32)
    return pa.StringArray.from_buffers(len(rows), pa.py_buffer(ends), pa.py_buffer(data.tobytes()))


def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Likeness of fingerprints, one per row: the share of equal digits, less
    those that chance makes equal."""
    return ((a == b).mean(-1) * 16 / 15 - 1 / 15).clip(0)


def add_fingerprints(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """``df`` with text columns replaced by fingerprints: ``names`` maps each text
    column to its fingerprint's name, 128 hexadecimal digits. Null counts as an
    empty text; equal texts have equal fingerprints."""
    kept = [c for c in df.columns if c not in names and c not in names.values()]
    schema = df.select(*kept).schema
    for name in names.values():
        schema = schema.add(name, "string")

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Row by row, as neighbouring columns and rows often hold the same text.
            found = [[digits(text or "") for text in row] for row in batch_rows(batch, *names)]
            columns = [_strings(list(c)) for c in zip(*found)] or [_strings([]) for _ in names]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *columns], names=schema.names)

    return map_batches(df.select(*kept, *names), fingerprint, schema)


def _digit_rows(column) -> np.ndarray:
    return np.frombuffer("".join(column.to_pylist()).encode(), np.uint8).reshape(-1, DIGITS)


def add_likeness(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """``df`` with a likeness from 0 to 1 for each named pair of fingerprint
    columns; fingerprints may not be null."""
    kept = [c for c in df.columns if c not in pairs]
    schema = df.select(*kept).schema
    for name in pairs:
        schema = schema.add(name, "double")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array(alike(_digit_rows(batch[a]), _digit_rows(batch[b]))) for a, b in pairs.values()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *found], names=schema.names)

    return map_batches(df.select(*kept), compare, schema)


def group_fingerprints(prints: DataFrame, threshold: float = 0.75, key: str = "doc_id",
                       fingerprint: str = "fingerprint", block_rows: int = 2048) -> DataFrame:
    """Groups of documents whose fingerprints are alike: (``key``, component_id),
    the smallest key reachable by links of at least ``threshold``, its own
    included.

    Equal fingerprints are compared once. Others meet if the six digits of one of
    16 bands agree; of pairs exactly at 0.75 one in forty meets in none. A band
    value shared by more than ``block_rows`` fingerprints is cut into blocks, and
    each pair of blocks is compared on its own.
    """
    members = prints.select(F.col(key).alias("id"), F.col(fingerprint).alias("f"))
    kinds = materialize(members.groupBy("f").agg(F.min("id").alias("id")), "fingerprints")
    bands = F.explode(F.array(*[F.xxhash64(F.lit(b), F.substring("f", b * BAND_DIGITS + 1, BAND_DIGITS))
                                for b in range(BANDS)]))
    met = kinds.select("id", bands.alias("band")).repartition("band")
    shared = met.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "band", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("id", F.lit(7)), F.col("blocks")).cast("int")
    met = (met.join(shared, "band").withColumn("block", mine)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("id", "block", (F.col("block") == F.col("other")).alias("whole"), F.xxhash64(
               "band", F.least("block", "other"), F.greatest("block", "other")).alias("place")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "place"):
            ids, block, whole = (table[c].to_numpy() for c in ("id", "block", "whole"))
            prints = _digit_rows(table["f"])
            bounds = group_bounds(table["place"].to_numpy())
            for first, end in zip(bounds[:-1], bounds[1:]):
                x, side, n = prints[first:end], block[first:end], end - first
                root = np.arange(n)
                for i in range(n - 1):
                    # Fingerprints that are linked already need no comparison.
                    rest = np.flatnonzero(root[i + 1:] != root[i]) + i + 1
                    if not whole[first]:
                        rest = rest[side[rest] != side[i]]
                    near = rest[alike(x[i], x[rest]) >= threshold]
                    if len(near):
                        root = local_roots(n, np.append(np.arange(n), np.full(len(near), i)), np.append(root, near))
                linked = np.flatnonzero(root != np.arange(n))
                if len(linked):
                    yield pa.RecordBatch.from_arrays([pa.array(ids[first:end][linked]),
                                                      pa.array(ids[first:end][root[linked]])], names=["a", "b"])

    rows = met.join(kinds, "id").repartition("place").sortWithinPartitions("place")
    groups = connected_components(map_batches(rows, link, "a long, b long"))
    named = attach(kinds, groups.withColumnRenamed("node", "id"), ["id"]).select(
        "f", F.coalesce("component", "id").alias("component_id"))
    # Components are named after their smallest first member, the smallest of all.
    return members.join(named, "f").select(F.col("id").alias(key), "component_id")


def similar_texts(docs: DataFrame, threshold: float = 0.75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """:func:`group_fingerprints` of the texts of ``docs``. Null texts count as
    empty, and empty texts are alike; an empty table gives no rows."""
    prints = add_fingerprints(docs.select(key, text), {text: "fingerprint"})
    return group_fingerprints(materialize(prints, "fingerprints"), threshold, key)
