"""Operators on small rows made up for the tests, against brute force."""

import gzip
import os
import random
import re
import tempfile

import numpy as np
import pytest

from shelfcast.llm import (archives, language, licences, mixing, near_vectors, packing, quality, repeated_text,
                           vector_search)

DOCS = "doc_id long, text string, source string, copy_no int"


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 6))) for _ in range(words))


def odd_texts() -> list:
    return [None, "", " \n\t", "a", "É ü", "x" * 5000, "same same " * 300]


def frame(spark, texts, sources=None):
    rows = [(i, t, (sources or ["s"] * len(texts))[i], 9) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def brute_repeats(texts, length):
    raws = [(t or "").encode() for t in texts]
    seen = {}
    for r in raws:
        for i in range(len(r) - length + 1):
            seen[r[i:i + length]] = seen.get(r[i:i + length], 0) + 1
    out = []
    for r in raws:
        gone = np.zeros(len(r), bool)
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out.append((len(r), int(gone.sum()), runs, bytes(np.frombuffer(r, np.uint8)[~gone])))
    return out


@pytest.mark.parametrize("group_rows", [4096, 1])
def test_repeated_strings_match_brute_force(spark, group_rows, monkeypatch):
    passage = prose(1, 60)
    texts = odd_texts() + [prose(i, 80) + passage + prose(i + 50, 40) for i in range(6)] + [prose(3, 50)] * 3
    monkeypatch.setattr(repeated_text.repeated_spans, "__defaults__", (400, group_rows))
    got = repeated_text.remove_repeats(frame(spark, texts), 100).orderBy("doc_id").collect()
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got] == brute_repeats(texts, 100)
    assert repeated_text.remove_repeats(frame(spark, texts).limit(0), 100).count() == 0


def test_packing_gives_back_every_token(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = odd_texts() + [prose(i, n) + " it's 12  !?\r\n" for i, n in enumerate([5, 300, 3000, 40])]
    rows = packing.pack_documents(frame(spark, texts), path).collect()
    for i, t in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
    for s in {r["sequence_id"] for r in rows}:
        own = sorted((r for r in rows if r["sequence_id"] == s), key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == np.cumsum([0] + [r["length"] for r in own])[:-1].tolist()
        assert sum(r["length"] for r in own) <= own[0]["window"]


def test_mix_follows_weights_and_is_repeatable(spark):
    docs = frame(spark, ["text"] * 4000, ["a"] * 3000 + [None] * 1000)
    mixed = mixing.mix_sources(docs, {"a": 1, None: 1})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["a"] - 2000) < 250 and abs(counts[None] - 2000) < 250
    assert mixed.select("doc_id", "copy_no").exceptAll(
        mixing.mix_sources(docs.repartition(5), {"a": 1, None: 1}).select("doc_id", "copy_no")).count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    large = mixing.mix_sources(docs.limit(50), epochs=100.0).count()
    assert abs(large - 5000) < 400


def test_languages_and_rejection(spark):
    alphabets = {"x": "abcde", "y": "defgh"}
    rows = [(i, prose(i, 60, alphabets["xy"[i % 2]]), "xy"[i % 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs)
    asked = spark.createDataFrame([(i, t) for i, t in enumerate([*odd_texts()[:3], "12 !", prose(900, 50, "abcde"),
                                                                 prose(901, 50, "DEFGH"), "zq" * 400])],
                                  "doc_id long, text string")
    got = {r["doc_id"]: r for r in language.label_languages(asked, model).collect()}
    assert [got[i]["language"] for i in range(6)] == [None] * 4 + ["x", "y"]
    assert not got[4]["rejected"] and got[0]["rejected"] and got[6]["rejected"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert not language.train_language_model(docs.limit(0)).languages


def test_quality_separates_classes(spark):
    docs = frame(spark, odd_texts()[:3] + [prose(i, 60) if i % 2 else "$$ ".join(prose(i, 60).split()) for i in range(200)])
    labels = docs.where("doc_id > 2 and doc_id < 150").selectExpr("doc_id", "int(doc_id % 2 = 0) quality")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(
        docs, quality.train_quality_model(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(150, 203))
    assert quality.score_quality(docs, quality.train_quality_model(docs, labels.limit(0))).count() == docs.count()


def test_vectors_match_brute_force(spark):
    r = np.random.default_rng(2)
    x = r.normal(size=(300, 16))
    x[200:] = x[:100] + r.normal(size=(100, 16)) * 0.02
    x[100:140] = x[5]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16), (904, [1.0])]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    got = {g["vec_id"]: g for g in near_vectors.near_vectors(df).collect()}
    assert [got[i]["n_links"] for i in range(300)] == links.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)
    split = {g["vec_id"]: g for g in near_vectors.near_vectors(df, bucket_rows=40).collect()}
    assert split == got

    whole = np.floor(4 * x).astype(int)      # small numbers, so scores tie
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole)] + [(900, None), (901, [1])],
                               "vec_id long, embedding array<bigint>")
    found = vector_search.top_inner_products(df.where("vec_id < 20"), df, k=7, shard_rows=90, block_rows=9).collect()
    for q in range(20):
        scores = whole @ whole[q]
        others = np.array([i for i in range(300) if i != q])
        best = others[np.lexsort((others, -scores[others]))][:7]
        own = sorted((f for f in found if f["query_id"] == q), key=lambda f: f["rank"])
        assert [(f["vec_id"], f["score"]) for f in own] == [(int(i), int(scores[i])) for i in best]


def test_archives_round_trip(spark, tmp_root):
    html = [None, "", "<p>é</p>", "<p>é</p>", "long " * 50_000, ""]
    urls = ["http://b.example/x", None, "https://a.example:8080/?q=1", "http://[bad", "http://b.example/x", "http://B.example/x"]
    pages = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string")
    place, index = archives.archive_pages(pages, f"{tmp_root}/archives")
    got = {r["page_id"]: r for r in archives.read_archives(index, place).collect()}
    assert [got[i]["refers_to"] for i in range(6)] == [None, 0, None, 2, None, 0]
    assert [got[i]["payload_bytes"] for i in range(6)] == [len((h or "").encode()) for h in html]
    assert bytes(got[4]["payload"]) == html[4].encode()
    assert got[3]["payload_digest"] == archives.digest("<p>é</p>".encode())
    found = archives.find_captures(index, place, "http://b.example/x")
    assert [f["warc"]["warc-record-id"] for f in found] == ["<urn:page:0>", "<urn:page:4>", "<urn:page:5>"]
    assert archives.find_captures(index, place, "http://none.example/") == []


@pytest.mark.parametrize("written", [b"wrong page", b"whole"])
def test_archives_with_a_wrong_payload_are_refused(spark, tmp_root, written):
    # The record is damaged on purpose.
    folder = tempfile.mkdtemp(dir=tmp_root)
    raw = gzip.compress(archives._record(7, "http://a.example/", b"whole page", None, "1970-01-01T00:00:00Z").replace(
        b"whole page", written))
    with open(f"{folder}/one.warc.gz", "wb") as f:
        f.write(raw)
    captures = spark.createDataFrame([("example,a)/", 7, "one.warc.gz", 0, len(raw))], archives.CAPTURE)
    with pytest.raises(Exception, match="differs from its headers"):
        archives.read_archives(archives.build_index(captures, folder), folder).collect()


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under CC BY-NC 4.0."),
             ("a/x.py", prose(1, 20)), ("a/b/c/y.py", None), ("a/b/z.py", "code\nAll rights reserved.\nmore"), ("q.py", ""),
             (None, "text"), ("a/x.py", prose(1, 20))]
    got = [(r["path"], r["licence"], r["evidence"]) for r in licences.scan_licences(
        spark.createDataFrame(files, "path string, text string")).collect()]
    assert sorted(got, key=str) == sorted([
        ("a/LICENSE", "MIT", "file"), ("a/b/COPYING", "CC-BY-NC-4.0", "file"), ("a/x.py", "MIT", "directory"),
        ("a/x.py", "MIT", "directory"), ("a/b/c/y.py", "CC-BY-NC-4.0", "directory"),
        ("a/b/z.py", "LicenseRef-Proprietary", "header"), ("q.py", None, None), (None, None, None)], key=str)


def test_licence_notices_in_longer_lines_and_texts(spark):
    # The holders are made up; the wording is that of the licences.
    bsd = """Copyright (c) 2020 Foo Inc. All rights reserved.
        Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:
        1. Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution.
        """
    third = """3. Neither the name of Foo Inc. nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.
        """
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
    gnu = "GNU {}GENERAL PUBLIC LICENSE\n Version {}\n Everyone is permitted to copy this license document. " + prose(1, 300)
    cases = [
        ("// SPDX-License-Identifier: MIT", "MIT"), ("/* SPDX-License-Identifier: MIT OR Apache-2.0 */", "MIT OR Apache-2.0"),
        ("Copyright (c) 2020 Foo Inc. All rights reserved.", "LicenseRef-Proprietary"),
        ("Copyright 2021 Jane Doe. Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        ("This project is released under the MIT License, see the LICENSE file for details.", "MIT"),
        (prose(2, 90) + " All rights reserved.\n * Released under\n * the MIT License " + prose(3, 90), "MIT"),
        ("Released under the Foo License.", None), (bsd + end, "BSD-2-Clause"), (bsd + third + end, "BSD-3-Clause"),
        (gnu.format("", "2, June 1991"), "GPL-2.0"), (gnu.format("", "3, 29 June 2007"), "GPL-3.0"),
        (gnu.format("LESSER ", "2.1, February 1999") + " the GNU General Public License, version 2, instead", "LGPL-2.1")]
    files = spark.createDataFrame([(f"{i}/LICENSE", text) for i, (text, _) in enumerate(cases)], "path string, text string")
    got = {r["path"]: r["licence"] for r in licences.scan_licences(files).collect()}
    assert [got[f"{i}/LICENSE"] for i in range(len(cases))] == [licence for _, licence in cases]


def test_different_texts_with_one_id_are_kept(spark):
    import corpus_pipeline

    texts = [(1, prose(1, 80)), (1, prose(2, 80)), (2, prose(2, 80)), (3, prose(3, 80)), (3, prose(3, 80))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == sorted([texts[0], texts[1], texts[3]])


def test_pipeline_keeps_columns(spark):
    import corpus_pipeline

    rows = [(i, t, "x", "s", len(t or "")) for i, t in enumerate(odd_texts() + [prose(i % 30, 150) for i in range(40)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, "")
        if name != "pack":
            assert out.dtypes == docs.dtypes
            docs = spark.createDataFrame(out.collect(), docs.schema)
    assert out.count() > 0


def test_token_ids_are_the_tokenizers_own():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    encode, tokenizer, r = packing._encoder(vocabulary), Tokenizer.from_str(vocabulary), random.Random(8)
    parts = [" ", " ", "\n", "\t", " ", "\x1c", "'s", "a", "bc", "É", "12", "½", "!?", "<|endoftext|>", "<|end", "漢字", "_"]
    for _ in range(3000):
        text = "".join(r.choices(parts, k=r.randint(0, 9)))
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text), "<u4").tolist() == want, text
