"""Stages of the training corpus on documents without an id or with one that others have too."""

import pytest

import corpus_pipeline
from tidewire.llm.near_copies import document_copy_groups

SAID = [" ".join(f"{word}{i}" for i in range(40)) for word in ("red", "green", "blue")]
#: One document without an id, one that stands twice, and another under the same id; the addresses are invented.
ROWS = [(None, f"{SAID[0]} a@b.example"), (5, SAID[1]), (5, SAID[1]), (5, f"{SAID[2]} c@d.example")]


@pytest.fixture
def docs(spark):
    rows = [(i, text, "en", "web", len(text)) for i, text in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def kept(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_language_keeps_every_row_once(spark, docs):
    assert kept(corpus_pipeline.known_language(spark, docs, "")) == sorted(ROWS, key=str)


def test_copies_under_one_id_are_dropped(spark, docs):
    assert kept(corpus_pipeline.one_of_each(spark, docs, "")) == sorted(set(ROWS), key=str)


def test_benchmark_passages_drop_their_own_row_only(spark, docs, tmp_path):
    items = spark.createDataFrame([(1, SAID[0]), (2, SAID[2])], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert kept(corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))) == ROWS[1:3]


def test_personal_data_is_masked_row_by_row(spark, docs):
    clean = [(None, f"{SAID[0]} <EMAIL>"), *ROWS[1:3], (5, f"{SAID[2]} <EMAIL>")]
    assert kept(corpus_pipeline.without_personal_data(spark, docs, "")) == sorted(clean, key=str)


def test_copy_groups_have_every_row(spark, docs, tmp_path):
    docs.unionByName(docs.limit(1).selectExpr("9L as doc_id", "text", "lang", "source", "n_chars")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    found = [(r.doc_id, r.component_id) for r in document_copy_groups(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == [(5, 5), (5, 5), (5, 5), (9, 9), (None, 9)]
