"""Fingerprints on texts made up for the tests."""

import random

import numpy as np

from shelfcast.llm import fingerprints as P


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(words))


def edited(text: str, seed: int, edits: int) -> str:
    r, out = random.Random(seed), list(text)
    for _ in range(edits):
        out[r.randrange(len(out))] = r.choice(["", "x", "xy"])
    return "".join(out)


def test_likeness_follows_edits():
    texts = [prose(i, 400) for i in range(40)]
    few = [float(P.alike(P.digits(t), P.digits(edited(t, i, 5)))) for i, t in enumerate(texts)]
    many = [float(P.alike(P.digits(t), P.digits(edited(t, i, 80)))) for i, t in enumerate(texts)]
    other = [float(P.alike(P.digits(t), P.digits(texts[i - 1]))) for i, t in enumerate(texts)]
    half = [float(P.alike(P.digits(t), P.digits(t[:len(t) // 2] + texts[i - 1][len(t) // 2:])))
            for i, t in enumerate(texts)]
    assert np.median(few) > 0.85 and np.median(few) > np.median(many) + 0.1
    assert max(other) < 0.15 < min(half) and abs(np.mean(half) - 0.5) < 0.07


def test_odd_texts_and_clashing_columns(spark):
    texts = [None, "", "a", "É", "😀" * 9, "x" * 2_000_000, prose(1, 30), prose(1, 30)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, f string")
    got = P.add_likeness(P.add_fingerprints(docs, {"text": "fingerprint"}), {"same": ("fingerprint", "fingerprint")})
    rows = got.orderBy("doc_id").collect()
    prints = [r["fingerprint"] for r in rows]
    assert got.columns == ["doc_id", "f", "fingerprint", "same"] and {r["f"] for r in rows} == {"mine"}
    assert {len(p) for p in prints} == {128} and {r["same"] for r in rows} == {1.0}
    assert prints[0] == prints[1] and prints[6] == prints[7] and len(set(prints)) == 6
    assert P.add_fingerprints(docs.limit(0), {"text": "fingerprint"}).count() == 0


def test_groups_hold_near_copies_only(spark):
    texts = [prose(i, 300) for i in range(30)]
    copies = [edited(texts[i % 3], i, 4) for i in range(60)] + [texts[5]] * 50
    docs = spark.createDataFrame(list(enumerate(texts + copies + [None, ""])), "doc_id long, text string")
    prints = P.add_fingerprints(docs, {"text": "fingerprint"}).cache()
    found = {r["doc_id"]: np.frombuffer(r["fingerprint"].encode(), np.uint8) for r in prints.collect()}
    for block_rows in (2048, 9):
        got = dict(map(tuple, P.group_fingerprints(prints, 0.75, block_rows=block_rows).collect()))
        assert len(got) == len(found)
        assert [got[i] for i in range(30)] == list(range(30)) and {got[i] for i in range(90, 140)} == {5}
        assert got[140] == got[141] == 140
        near = [i for i in range(30, 90) if P.alike(found[i], found[i % 3]) >= 0.8]
        assert len(near) > 40 and sum(got[i] == i % 3 for i in near) >= len(near) - 1
    assert P.similar_texts(docs.limit(0)).count() == 0
