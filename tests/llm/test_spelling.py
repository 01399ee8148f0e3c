"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict, ratio: int = 5) -> dict:
    out = {}
    for word, n in counts.items():
        near = sorted((w for w in counts if one_edit(word, w)), key=lambda w: (-counts[w], w))
        form = near[0] if near and counts[near[0]] >= ratio * n else None
        out[word] = (form, n, len(near), counts[form] if form else None)
    rooted = {}
    for word, (form, *rest) in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        rooted[word] = (form, root, *rest)
    return rooted


def made_up_words() -> dict:
    """Counts of invented words: edits of a few stems, anagrams and very long words."""
    r, counts = random.Random(2), Counter()
    for stem in ["particle", "ärmelkanal", "zzzzzz", "q" * 3000]:
        counts[stem] = 700
        for _ in range(60):
            at, letter = r.randrange(len(stem)), r.choice("aeiqzé")
            near = r.choice([stem[:at] + letter + stem[at:], stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at + 1:]])
            counts[near] = r.choice([5, 6, 30, 140])
            counts[near[:3] + letter + near[3:]] = r.choice([5, 28])
    for _ in range(150):
        counts["".join(r.sample("abcdef", 6))] = r.choice([5, 50])
    return {w: n for w, n in counts.items() if len(w) >= 6}


def test_small_steps_through_the_trie_find_the_same_pairs(monkeypatch):
    words = sorted(made_up_words())
    letters, everyone = spelling.Letters(pa.array(words)), np.arange(len(words))
    monkeypatch.setattr(spelling, "STATES", 50)
    found = Counter((words[i], words[j]) for a, b in spelling.trie_pairs(letters, 0 * everyone, everyone, everyone)
                    for i, j in zip(a, b))
    assert found == Counter((a, b) for a in words for b in words if len(a) <= len(b) and one_edit(a, b))


@pytest.mark.parametrize("block_words", [50_000, 7])
def test_groups_match_brute_force(spark, block_words):
    counts = made_up_words()
    rare = [("particel",)] * 4 + [("short",)] * 9 + [(None,)] * 9
    rows = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, n int").selectExpr(
        "explode(array_repeat(word, n)) as word")
    pairs = {}
    got = spelling.group_variants(rows.union(spark.createDataFrame(rare, "word string")), block_words=block_words)
    for row in got.collect():
        assert row["word"] not in pairs
        pairs[row["word"]] = tuple(row)[1:]
    assert pairs == expected(counts)


def test_words_of_odd_texts(spark):
    texts = [None, "", "12 - ..", "ÄRMELkanal's ABCDEF×abcdeF", "x" * 300_000, "short wordß_wordss"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = spelling.words(docs)
    assert got.columns == ["doc_id", "word"]
    want = Counter((i, w.encode().lower().decode()) for i, t in enumerate(texts)
                   for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6)
    assert Counter(map(tuple, got.collect())) == want
    empty = spelling.group_variants(got.limit(0))
    assert empty.count() == 0 and empty.columns == ["word", "form", "root", "n", "n_near", "form_n"]
