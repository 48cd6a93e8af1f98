"""Product jobs on small literal dumps written as tables."""

from __future__ import annotations

import os

import pytest

from ratingflow.plans import products
from tests.tables import META_DDL, MOVIES_DDL, REVIEW_DDL, write_tables

# Invented review and metadata lines for the tests.
REVIEWS = [
    '{"asin": "A1", "overall": 5, "reviewerID": "r1", "summary": "good", "reviewText": "Great  cable\\u00a0ok"}',
    '{"asin": "A1", "overall": "3", "reviewerID": "r2", "summary": "meh", "reviewText": "great cable"}',
    "{'asin': 'A2', 'overall': 4.0, 'summary': 'fine', 'reviewText': 'line\\nbreak'}",
    '{"asin": "A3", "overall": 1}',
    '{"asin": "A1", "overall": 5, "reviewerID": "r1", "summary": "good", "reviewText": "Great  cable\\u00a0ok"}',
    '{"asin": "A9"}',
    "",
    '{"asin": "A4", "overall": 2.5, "summary": ""}',
]
META = [
    '{"asin": "A1", "title": "USB Adapter, \\"fast\\""}',
    "{'asin': 'A1', 'title': ' usb adapter\\ttab '}",
    "{'asin': 'A2', 'title': None}",
    '{"asin": "A3", "title": "Old ADAPTER\\nmount"}',
    '{"asin": "A5", "title": "Unrated adapter"}',
    '{"asin": "A4", "title": ""}',
]
MOVIES = [(1, "Film (2001)", "Animation"), (2, None, "Drama")]


@pytest.fixture(scope="module")
def dump(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("dump"))
    return write_tables(
        spark,
        folder,
        {
            "review_lines": ([(i, f"f{i % 2}.json", line) for i, line in enumerate(REVIEWS)], REVIEW_DDL),
            "product_meta_lines": (list(enumerate(META)), META_DDL),
            "movies": (MOVIES, MOVIES_DDL),
        },
    )


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_average_and_counts(spark, dump):
    got = rows(products.product_avg_rating(spark, dump), "asin", "avg_rating", "review_count")
    assert got == [("A1", 13 / 3, 3), ("A2", 4.0, 1), ("A3", 1.0, 1), ("A4", 2.5, 1)]
    counts = rows(products.review_quality_counts(spark, dump), "status", "line_count")
    assert counts == [("CORRECT", 6), ("INVALID_JSON", 1), ("MISSING_VALUE", 1)]
    hist = rows(products.rating_histogram(spark, dump), "bucket", "review_count")
    assert hist == [(1, 1), (2, 0), (3, 2), (4, 1), (5, 2)]


def test_named_rating_and_search(spark, dump):
    named = rows(products.product_named_rating(spark, dump), "asin", "title")
    assert named == [("A1", " usb adapter\ttab "), ("A1", 'USB Adapter, "fast"'), ("A3", "Old ADAPTER\nmount"), ("A4", "")]
    like = rows(products.product_search(spark, dump), "asin", "title")
    assert like == [("A1", " usb adapter\ttab "), ("A1", 'USB Adapter, "fast"'), ("A3", "Old ADAPTER\nmount")]
    # The pattern is not lower-cased, so upper-case letters in it never match.
    assert products.product_search(spark, dump, pattern="%Adapter%").count() == 0
    exact = rows(products.product_search_case_sensitive(spark, dump, word="Adapter"), "asin")
    assert exact == [("A1",)]


def test_reconcile_and_sets(spark, dump):
    rec = rows(products.product_title_reconcile(spark, dump), "asin", "status", "title")
    assert rec == [
        ("A1", "MATCHED", " usb adapter\ttab "),
        ("A2", "NO_TITLE", None),
        ("A3", "MATCHED", "Old ADAPTER\nmount"),
        ("A4", "MATCHED", ""),
        ("A5", "NO_RATING", "Unrated adapter"),
    ]
    assert rows(products.rated_and_titled_products(spark, dump), "asin") == [("A1",), ("A3",), ("A4",)]
    assert rows(products.unrated_catalog_products(spark, dump), "asin") == [("A5",)]
    joined = rows(products.reviews_with_titles(spark, dump), "line_id", "title")
    assert len(joined) == 9 and (2, None) in joined


def test_state_merge_equals_one_pass(spark, dump):
    merged = rows(products.product_rating_state_merge(spark, dump), "asin", "rating_sum", "review_count")
    assert merged == [("A1", 13.0, 3), ("A2", 4.0, 1), ("A3", 1.0, 1), ("A4", 2.5, 1)]


def test_lists_concat_cogroup(spark, dump):
    assert rows(products.product_rating_lists(spark, dump), "asin", "ratings")[0] == ("A1", [3.0, 5.0, 5.0])
    concat = dict(rows(products.product_summary_concat(spark, dump, prefix="P:"), "asin", "summaries"))
    assert concat["A1"] == "P: good meh good" and concat["A4"] == "P: "
    co = {r["asin"]: (r["ratings"], r["titles"]) for r in products.product_review_cogroup(spark, dump).collect()}
    assert co["A5"] == ([], ["Unrated adapter"]) and co["A2"] == ([4.0], [])


def test_word_count_and_totals(spark, dump):
    words = dict(rows(products.review_word_count(spark, dump), "word", "word_count"))
    assert words["Great"] == 2 and words["great"] == 1 and words["cable"] == 3 and words["ok"] == 2
    assert words["line"] == 1 and words["break"] == 1
    totals = products.review_totals(spark, dump, start_sum=10.0, start_count=0).collect()[0]
    assert totals["rating_sum"] == 10.0 + 20.5 and totals["review_count"] == 6


def test_csv_round_trip_keeps_titles(spark, dump):
    back = rows(products.named_rating_csv_export(spark, dump), "asin", "title")
    assert ("A4", "") in back and ("A1", " usb adapter\ttab ") in back and ("A3", "Old ADAPTER\nmount") in back


def test_tsv_validation_splits_broken_titles(spark, dump):
    got = products.rating_tsv_validated(spark, dump).collect()
    by_status = sorted(r["status"] for r in got)
    # A1's tab title gives 4 fields; A3's newline title breaks into two short lines.
    assert by_status.count("CORRECT") == 2 and by_status.count("MISSING_VALUE") == 3


def test_text_lines_and_titles_union(spark, dump):
    texts = rows(products.review_text_lines(spark, dump), "value")
    assert ("line break",) in texts and len(texts) == 4
    union = rows(products.all_titles_union(spark, dump), "source", "title")
    assert ("film", "Film (2001)") in union and len(union) == 6


def test_top_and_distinct(spark, dump):
    top = rows(products.top_reviewed_products(spark, dump, k=2), "rank", "asin", "review_count")
    assert top == [(1, "A1", 3), (2, "A2", 1)]
    distinct = rows(products.distinct_review_lines(spark, dump), "first_line_id", "copies")
    assert (0, 2) in distinct and len(distinct) == 7


def test_outputs_are_written(spark, dump, tmp_dir):
    out = os.path.join(tmp_dir, "avg")
    products.product_avg_rating(spark, dump, output_dir=out)
    lines = sorted(r["value"] for r in spark.read.text(f"{out}/tsv").collect())
    assert lines[0] == "A1\t4.333333333333333"
    with pytest.raises(Exception):
        products.product_avg_rating(spark, dump, output_dir=out)
