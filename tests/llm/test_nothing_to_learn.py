"""Empty tables, and labels that are missing or all the same."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratingflow.llm import language_id, quality, queries, secret_scan
from ratingflow.sources.tables import read_table
from tests.llm.test_copies import docs


@pytest.fixture(scope="module")
def empty_dir(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sf0001, name).limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize(
    "query",
    [queries.document_tokens, queries.benchmark_leaks, queries.document_languages, queries.repeated_passages]
    + [queries.document_quality, queries.document_licenses, queries.document_shards, corpus_pipeline.run],
)
def test_no_documents_give_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_findings_with_labels_of_one_kind(spark):
    # A made-up key.
    table = docs(spark, ["token = 0123456789abcdef0123456789abcdef", None]).withColumn("path", F.lit("a"))
    for is_secret, probabilities in ((True, [1.0]), (False, []), (None, [])):
        labelled = spark.createDataFrame([(0, 2, is_secret)], "doc_id long, word_no int, is_secret boolean")
        assert [r["probability"] for r in secret_scan.scan(table, labelled).collect()] == probabilities
    assert secret_scan.scan(table.limit(0), labelled.limit(0)).count() == 0


def test_quality_with_labels_of_one_kind(spark):
    table = docs(spark, ["one text", "another", None])
    for labels, near in (([(0, 1)], 1.0), ([(1, 0)], 0.0), ([], 0.5)):
        scored = quality.score_quality(table, spark.createDataFrame(labels, "doc_id long, quality int"), F.lit("a"), F.lit("b"))
        assert [r["quality"] for r in scored.collect()] == pytest.approx([near] * 3, abs=1e-4)


def test_languages_without_labels(spark):
    table = docs(spark, ["one text", "12"]).withColumn("lang", F.lit(None).cast("string"))
    predicted = language_id.predict(table, language_id.fit(table)).collect()
    assert {(r["lang_pred"], r["score"]) for r in predicted} == {("und", 0.0)}
