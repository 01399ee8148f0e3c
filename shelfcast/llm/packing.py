"""Packing documents into training windows of several lengths.

Whole windows are cut from long documents first. What is left of each
document is routed to the smallest context tier that holds it; every tier
packs windows of its own length, and the gap behind a document is filled from
the shorter tiers. The last piece of a window is cut to fit, so every window
is full except at most one per partition. Windows of one tier are dealt into
step groups of equal token counts.

Packing needs no shuffle: each partition packs the documents that it reads,
in bounded memory, and a lost task packs the same rows again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .common import batch_rows, map_batches

# How byte-level BPE vocabularies split a text before merging: contractions,
# letters, digits and signs with one leading blank, and runs of blanks.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
MAX_CACHED_WORDS = 400_000
TIERS = (256, 512, 1024, 2048)


class _Words(dict):
    """Token ids (little-endian unsigned 32-bit) of each word seen so far."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            for old in list(islice(self, MAX_CACHED_WORDS // 2)):
                del self[old]
        self[word] = out = self.ids(word)
        return out


@lru_cache(maxsize=2)
def _encoder(vocabulary: str):
    import regex

    split, words = regex.compile(SPLIT).findall, _Words(vocabulary)

    def encode(text: str) -> bytes:
        # Tokens such as an end-of-text mark are no words: the tokenizer finds them.
        if any(token in text for token in words.added):
            return words.ids(text)
        return b"".join(map(words.__getitem__, split(text)))

    return encode


class Packer:
    """Packs (document, ids) into full windows; ids are 4 bytes each.

    Pools hold the rests of documents by tier. ``ready`` yields rows
    (document, start, ids, doc_tokens, sequence, offset, window, step group).
    """

    def __init__(self, tiers=TIERS, step_tokens: int = 1 << 16):
        self.tiers = sorted(tiers)
        self.pools = {t: [] for t in self.tiers}
        self.held = self.sequences = 0
        self.step_tokens, self.made = step_tokens, dict.fromkeys(self.tiers, 0)

    def add(self, doc, ids: bytes) -> Iterator[tuple]:
        top, n = self.tiers[-1], len(ids) // 4
        for start in range(0, n - top + 1, top):
            yield from self._window([(doc, start, ids[4 * start:4 * (start + top)], n)], top)
        start = n // top * top
        if start < n:
            self._route((doc, start, ids[4 * start:], n))

    def _route(self, piece: tuple) -> None:
        size = len(piece[2]) // 4
        self.pools[next(t for t in self.tiers if t >= size)].append(piece)
        self.held += size

    def _take(self, room: int) -> tuple:
        """A piece of at most ``room`` tokens: from the longest tier that fits,
        else the start of a longer piece."""
        filled = [t for t in self.tiers if self.pools[t]]
        doc, start, ids, n = self.pools[max((t for t in filled if t <= room), default=filled[0])].pop()
        self.held -= len(ids) // 4
        if len(ids) > 4 * room:
            self._route((doc, start + room, ids[4 * room:], n))
        return doc, start, ids[:4 * room], n

    def _window(self, pieces: list[tuple], tier: int) -> Iterator[tuple]:
        group = self.made[tier] // max(1, self.step_tokens // tier) * len(self.tiers) + self.tiers.index(tier)
        self.made[tier] += 1
        offset = 0
        for doc, start, ids, n in pieces:
            yield doc, start, ids, n, self.sequences, offset, tier, group
            offset += len(ids) // 4
        self.sequences += 1

    def ready(self, last: bool = False) -> Iterator[tuple]:
        for tier in reversed(self.tiers):
            while self.held >= tier and (self.pools[tier] or last):
                room, pieces = tier, []
                while room:
                    if not pieces and self.pools[tier]:
                        pieces.append(self.pools[tier].pop())
                        self.held -= len(pieces[0][2]) // 4
                    else:
                        pieces.append(self._take(room))
                    room -= len(pieces[-1][2]) // 4
                yield from self._window(pieces, tier)
        if last and self.held:
            pieces = []
            while self.held:
                pieces.append(self._take(self.tiers[-1]))
            yield from self._window(pieces, self.tiers[-1])


def pack_documents(docs: DataFrame, vocabulary_path: str, tiers: tuple[int, ...] = TIERS,
                   end_id: int = 1, step_tokens: int = 1 << 16, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Tokenise and pack ``docs``; one row per piece of a document.

    Columns: ``key``; start and length (tokens of the document before and in
    the piece); ids (little-endian unsigned 32-bit token ids); doc_tokens (with
    the closing ``end_id``); sequence_id, offset (the piece's place); window
    (the sequence's context size); step_group (sequences of one context size
    with about ``step_tokens`` tokens in all).

    A null text is an empty document, which still has its ``end_id``. Rows that
    repeat are packed as often as they occur. Names of special tokens in a text
    are ordinary text. Other columns of ``docs`` are not read.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = f.read()
    end = np.array([end_id], "<u4").tobytes()
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()), T.StructField("window", T.IntegerType()),
        T.StructField("step_group", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = _encoder(vocabulary), Packer(tiers, step_tokens)
        first = TaskContext.get().partitionId() << 40
        kind, rows, held = None, [], 0

        def made(rows):
            cols = list(zip(*rows)) or [()] * 8
            return pa.RecordBatch.from_arrays([
                pa.array(cols[0], kind), pa.array(cols[1], pa.int64()),
                pa.array([len(x) // 4 for x in cols[2]], pa.int64()), pa.array(cols[2], pa.binary()),
                pa.array(cols[3], pa.int64()), pa.array([first + x for x in cols[4]], pa.int64()),
                pa.array(cols[5], pa.int64()), pa.array(cols[6], pa.int32()),
                pa.array([first + x for x in cols[7]], pa.int64())], names=schema.names)

        for batch in batches:
            kind = batch.schema.field(0).type
            for doc, content in batch_rows(batch, *batch.schema.names):
                ids = encode(content or "") + end
                rows.extend(packer.add(doc, ids))
                held += len(ids)
                if held > 8 << 20:
                    rows.extend(packer.ready())
                    yield made(rows)
                    rows, held = [], 0
        rows.extend(packer.ready(last=True))
        if rows:
            yield made(rows)

    return map_batches(docs.select(key, text), pack, schema)
