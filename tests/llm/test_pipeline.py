"""The corpus pipeline over a small table."""

from __future__ import annotations

import corpus_pipeline
import pytest

from hirelake.llm import queries


def test_stages_keep_the_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.schema == docs.schema
        assert 0.5 * docs.count() < kept.count() < docs.count()


def test_every_clean_document_is_encoded(spark, sf001):
    tokens = corpus_pipeline.run(spark, sf001)
    assert tokens.columns == ["doc_id", "token_ids", "decoded"]
    texts = spark.read.parquet(f"{sf001}/documents.parquet")
    hits = queries.benchmark_hits(spark, sf001).where("n_hit > 0").select("doc_id")
    assert tokens.join(texts, "doc_id").join(hits, "doc_id", "left_anti").where("decoded != cast(text AS binary)").count() == 0
    ids = {r.doc_id for r in tokens.select("doc_id").collect()}
    toxic = {r.doc_id for r in queries.toxicity_scores(spark, sf001).where("predicted = 1").collect()}
    first = {r.doc_id for r in queries.exact_copies(spark, sf001).where("kept").collect()}
    assert ids and not ids & toxic
    assert len(ids) > 0.8 * len(first - toxic)


@pytest.fixture(scope="module")
def sorted_out(spark, sf001):
    """A text that each filter rejects, by the name of the filter."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    toxic = queries.toxicity_scores(spark, sf001).where("predicted = 1").join(docs, "doc_id").first().text
    return {"drop_toxic": toxic, "drop_benchmark_text": spark.read.parquet(f"{sf001}/benchmark.parquet").first().text}


def _kept(spark, folder, stage, rows):
    left = getattr(corpus_pipeline, stage)(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder)
    return sorted(map(tuple, left.collect()), key=repr)


@pytest.mark.parametrize("stage", ["drop_toxic", "drop_benchmark_text"])
def test_filters_decide_by_row(spark, sf001, sorted_out, stage):
    bad = sorted_out[stage]
    assert _kept(spark, sf001, stage, [(None, bad), (1, bad), (1, "one"), (None, "two")]) == [(1, "one"), (None, "two")]


@pytest.mark.parametrize("stage", ["drop_copies", "drop_near_copies"])
def test_one_row_of_each_text_stays(spark, sf001, stage):
    a, b, c = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "abc")
    rows = [(None, a), (9, a), (7, a), (7, a), (7, b), (None, c), (None, c)]
    assert _kept(spark, sf001, stage, rows) == sorted([(7, a), (7, b), (None, c)], key=repr)


def test_near_copies_without_ids_leave_one_row(spark, sf001):
    words = [f"w{i}" for i in range(200)]
    rows = [(None, " ".join(words[i:])) for i in range(3)]
    assert len(_kept(spark, sf001, "drop_near_copies", rows)) == 1


def test_benchmark_items_leave_long_documents(spark, sf001, sorted_out):
    item, rest = sorted_out["drop_benchmark_text"], " ".join(f"w{i}" for i in range(5000))
    ((_, text),) = _kept(spark, sf001, "drop_benchmark_text", [(1, f"{rest} {item} {rest}")])
    assert text.startswith(rest) and text.endswith(rest) and len(text) < 2 * len(rest) + 10
