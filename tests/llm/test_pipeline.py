"""The corpus pipeline's stages on rows made up for the tests."""

import pytest

import corpus_pipeline

from .test_operators import odd_texts, prose

CLASHING = ["_row", "n_bytes", "copy_no", "_draws", "score", "component_id", "column_0"]


def made_up(spark):
    passage = prose(1, 120)
    texts = [*odd_texts(), *[prose(i, 200) + passage for i in range(8)], prose(3, 200) + passage]
    rows = [(i, t, "en", "web" if i % 3 else None, len(t or ""), *[f"{c} {i}" for c in CLASHING])
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{c} string" for c in CLASHING))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_all_columns(spark, name, stage):
    docs = made_up(spark)
    got = stage(spark, docs, "")
    assert got.columns == docs.columns and got.count() > 0
    for row in got.collect():
        assert [row[c] for c in CLASHING] == [f"{c} {row['doc_id']}" for c in CLASHING]
    assert stage(spark, docs.limit(0), "").count() == 0


def test_last_stage_takes_odd_and_empty_tables(spark):
    docs = made_up(spark)
    pack = corpus_pipeline.STAGES[-1][1]
    assert {r["doc_id"] for r in pack(spark, docs, "").select("doc_id").collect()} == {
        r["doc_id"] for r in docs.collect()}
    assert pack(spark, docs.limit(0), "").count() == 0


def test_passages_of_over_50_words_are_cut_from_all_documents(spark):
    passage = prose(77, 55)
    assert len(passage.split()) > 50 and len(passage.encode()) < 400
    own = [(f"{prose(i, 90)} {i}", f"{i} {prose(i + 50, 90)}") for i in range(4)]
    rows = [(i, a + (passage if i else "") + b, "en", "web", 0) for i, (a, b) in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.remove_repeated_passages(spark, docs, "").collect()
    assert {r["doc_id"]: r["text"] for r in got} == {i: a + b for i, (a, b) in enumerate(own)}
