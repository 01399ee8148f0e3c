"""Spelling variants: words one edit apart, found with a frequency-vector trie.

Letters fall into groups, and a word's frequency vector counts its letters per
group. One inserted, deleted or replaced letter adds at most one to one count
and takes at most one from another. Words are arranged in a trie by successive
counts, and a search may spend a surplus of one and a deficit of one on its way
down; the words of the leaves that it reaches are compared letter by letter.

The first counts also decide where words meet: a word is stored in the cell of
its own length and first counts, and asks in each cell that one edit can lead
to. Cells are searched in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.lookup import attach
from ..session import materialize
from .common import map_batches, whole_groups

RUN = "[A-Za-zÀ-ÿ]"
# Letters whose counts form the frequency vector; all others share a last group.
GROUPS = ("e", "a", "i", "n", "r", "s", "t", "o", "lmd", "ucg", "hpbv", "fkwyzjxq")
ROUTED = 3        # counts that, with the length, name a cell
BLOCK_WORDS = 50_000
STATES = 1 << 18  # places in the trie that are followed at once
CELLS = 1 << 22   # letters that are compared at once

_GROUP_OF = np.full(128, len(GROUPS), np.int64)
for _place, _letters in enumerate(GROUPS):
    _GROUP_OF[[ord(c) for c in _letters]] = _place
# Cells are named by a weighted sum, so a neighbour's name differs by weights.
_WEIGHT = np.append(np.random.default_rng(11).integers(1 << 40, 1 << 62, ROUTED + 1), 0)


def words(docs: DataFrame, text: str = "text", min_length: int = 6) -> DataFrame:
    """``docs`` without ``text`` but with a row per run of at least ``min_length``
    letters (A-Z, a-z and U+00C0 to U+00FF): column ``word``, A-Z in lower case.
    Null and empty texts give no rows."""
    plain = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(plain, F.lit(f"{RUN}{{{min_length},}}"), F.lit(0))
    return docs.select(*[c for c in docs.columns if c not in (text, "word")], F.explode(runs).alias("word"))


class Letters:
    """Words as one array of code points, with their frequency vectors."""

    def __init__(self, column):
        words = column.to_pylist()
        self.length = np.array([len(w) for w in words], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        group = np.where(self.codes < 128, _GROUP_OF[np.minimum(self.codes, 127)], len(GROUPS))
        width = len(GROUPS) + 1
        row = np.repeat(np.arange(len(words)), self.length)
        self.counts = np.bincount(row * width + group, minlength=len(words) * width).reshape(-1, width)

    def cell(self) -> np.ndarray:
        return self.length * _WEIGHT[0] + self.counts[:, :ROUTED] @ _WEIGHT[1:-1]

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words ``a`` become ``b`` by one replaced or inserted letter."""
        out = np.zeros(len(a), bool)
        order, at = np.argsort(self.length[a], kind="stable"), 0
        while at < len(a):
            # Words are taken in order of length, fewer at once the longer they are.
            part = order[at:at + max(1, CELLS // int(self.length[a[order[min(at + 4096, len(a) - 1)]]] + 1))][:4096]
            at += len(part)
            n = self.length[a[part]]
            places = np.arange(n.max())
            inside = places < n[:, None]
            last = len(self.codes) - 1
            left = self.codes[np.minimum(self.start[a[part]][:, None] + places, last)]
            right = self.codes[np.minimum(self.start[b[part]][:, None] + places, last)]
            moved = self.codes[np.minimum(self.start[b[part]][:, None] + places + 1, last)]
            unlike, unlike_moved = (left != right) & inside, (left != moved) & inside
            # Inserted: equal up to some place, and equal one place on from there.
            first = np.where(unlike.any(1), unlike.argmax(1), n)
            rest = np.where(unlike_moved.any(1), len(places) - unlike_moved[:, ::-1].argmax(1), 0)
            longer = self.length[b[part]] - n
            out[part] = np.where(longer == 0, unlike.sum(1) == 1, (longer == 1) & (rest <= first))
        return out


def trie_pairs(words: Letters, cell: np.ndarray, stored: np.ndarray, asking: np.ndarray
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (asking, stored) of places in ``words`` that share a cell and are
    one edit apart, the stored word as long as the asking one or longer by one."""
    order = stored[np.lexsort((*words.counts[stored, ROUTED:].T[::-1], cell[stored]))]
    counts, base = words.counts[:, ROUTED:], int(words.counts.max(initial=0)) + 3
    cells, node = np.unique(cell[order], return_inverse=True)
    levels = []
    for depth in range(counts.shape[1]):
        children, node = np.unique(node * base + counts[order, depth] + 1, return_inverse=True)
        levels.append(children)
    ends = np.searchsorted(node, np.arange(len(levels[-1]) + 1))

    root = np.searchsorted(cells, cell[asking]).clip(max=len(cells) - 1)
    known = cells[root] == cell[asking]
    asking, root, spent = asking[known], root[known], np.zeros((int(known.sum()), 2), np.int8)
    waiting = [(0, asking[at:at + STATES], root[at:at + STATES], spent[at:at + STATES])
               for at in range(0, len(asking), STATES)]
    while waiting:
        depth, query, node, spent = waiting.pop()
        if depth < len(levels):
            below = []
            for step in (0, 1, -1):
                # Spent surplus and deficit may not pass one each.
                can = np.ones(len(query), bool) if step == 0 else spent[:, 0 if step > 0 else 1] == 0
                want = node[can] * base + counts[query[can], depth] + 1 + step
                at = np.searchsorted(levels[depth], want).clip(max=len(levels[depth]) - 1)
                hit = levels[depth][at] == want
                paid = spent[can][hit]
                if step:
                    paid[:, 0 if step > 0 else 1] = 1
                below.append((query[can][hit], at[hit], paid))
            query, node, spent = (np.concatenate(c) for c in zip(*below))
            for at in range(0, len(query), STATES):
                waiting.append((depth + 1, *(c[at:at + STATES] for c in (query, node, spent))))
            continue
        size = ends[node + 1] - ends[node]
        edges = np.unique(np.searchsorted(np.cumsum(size), np.arange(0, size.sum() + STATES, STATES), side="right"))
        for first, end in zip(edges[:-1], edges[1:]):
            n = size[first:end]
            a = np.repeat(query[first:end], n)
            b = order[np.repeat(ends[node[first:end]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            near = words.one_edit(a, b)
            yield a[near], b[near]


def near_words(vocabulary: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Pairs of words one edit apart: (a, a_n, b, b_n), each pair once.

    ``vocabulary`` has distinct words and their counts (word, n). A cell of more
    than ``block_words`` words is cut into blocks, each with a trie of its own,
    and all that ask in the cell ask in each block.
    """
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                own = Letters(part["word"]).cell()
                # Stored, then asking in the own cell, after one replaced letter
                # (one direction of each pair) and after one more letter.
                more = _WEIGHT[1:]
                moves = [0, 0, *(more[s] - more[t] for s in range(ROUTED + 1) for t in range(s)),
                         *(_WEIGHT[0] + w for w in more)]
                for place, move in enumerate(moves):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own + move), pa.array(np.full(len(own), place, np.int32)), part["word"], part["n"]],
                        names=["cell", "role", "word", "n"])

    routed = materialize(map_batches(vocabulary.select("word", "n"), route, "cell long, role int, word string, n long"),
                         "cells")
    large = (routed.where("role = 0").groupBy("cell").agg(F.ceil(F.count("*") / block_words).cast("int").alias("blocks"))
             .where("blocks > 1"))
    blocks = F.coalesce("blocks", F.lit(1))
    mine = F.pmod(F.xxhash64("word"), blocks).cast("int")
    placed = attach(routed, large, ["cell"]).withColumn("block", F.explode(
        F.when(F.col("role") == 0, F.array(mine)).otherwise(F.sequence(F.lit(0), blocks - 1)))).select(
        F.when(blocks == 1, F.col("cell")).otherwise(F.xxhash64("cell", "block")).alias("cell"), "role", "word", "n")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            role, cell = table["role"].to_numpy(), table["cell"].to_numpy()
            if (role == 0).all() or (role != 0).all():
                continue
            column, n = table["word"].combine_chunks(), table["n"].to_numpy()
            letters = Letters(column)
            for a, b in trie_pairs(letters, cell, np.flatnonzero(role == 0), np.flatnonzero(role)):
                # Words of the same cell meet in both directions.
                once = role[a] != 1
                once[~once] = [x < y for x, y in zip(column.take(pa.array(a[~once])).to_pylist(),
                                                     column.take(pa.array(b[~once])).to_pylist())]
                a, b = a[once], b[once]
                yield pa.RecordBatch.from_arrays(
                    [column.take(pa.array(a)), pa.array(n[a]), column.take(pa.array(b)), pa.array(n[b])],
                    names=["a", "a_n", "b", "b_n"])

    return map_batches(placed.repartition("cell").sortWithinPartitions("cell"), search,
                       "a string, a_n long, b string, b_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to, from (word, form). Each round
    doubles how many forms a word has passed."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5,
                   block_words: int = BLOCK_WORDS) -> DataFrame:
    """Group the spellings of each word.

    ``words`` has a column ``word`` with one row per occurrence; null words are
    left out, and other columns are ignored. Of the words with at least
    ``min_length`` letters and ``min_count`` occurrences, one row each:

    * ``word``, ``n`` (occurrences), ``n_near`` (words exactly one inserted,
      deleted or replaced letter away),
    * ``form``, ``form_n``: the near word with most occurrences (ties: the
      smallest in code-point order) if it has at least ``ratio`` times ``n``,
      else null; ``ratio`` is 2 or more, so forms lead to no circle,
    * ``root``: the last word reached by following forms, or the word itself.

    An empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    vocabulary = materialize(
        words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count), "vocabulary")
    pairs = materialize(near_words(vocabulary, block_words), "near_words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("b_n").alias("a_n"),
                                          F.col("a").alias("b"), F.col("a_n").alias("b_n")))
    best = both.groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), "b")).alias("best"))
    best = best.select("word", "n_near", F.col("best.b").alias("near"), (-F.col("best.less")).alias("near_n"))
    often = F.col("near_n") >= ratio * F.col("n")
    formed = materialize(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("near")).alias("form"),
        F.when(often, F.col("near_n")).alias("form_n")), "forms")
    return formed.join(_roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
