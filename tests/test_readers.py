"""Line validation of the review and metadata dumps and of tagged messages."""

from __future__ import annotations
from ratingflow.sources.posts import parse_payloads
from ratingflow.sources.reviews import parse_review_lines, status_counts
from tests.conftest import lines_df


def statuses(df):
    return {r["line_id"]: r["status"] for r in df.collect()}


def test_review_line_statuses(spark):
    lines = [
        '{"asin":"A","overall":5}',
        "{'asin':'A','overall':4.0}",
        '{asin:"A",overall:1}',
        '{"asin":"A","overall":"4"}',
        '{"asin":"A"}',
        '{"asin":',
        '{"asin":"A","overall":"x"}',
        "[1]",
        "null",
        "",
        "   ",
        '{"overall": 3, "asin": null}',
    ]
    got = statuses(parse_review_lines(lines_df(spark, lines)))
    assert [got[i] for i in range(len(lines))] == (
        ["CORRECT"] * 4 + ["MISSING_VALUE"] + ["INVALID_JSON"] * 6 + ["MISSING_VALUE"]
    )


def test_only_one_plain_object_counts(spark):
    lines = [
        '{"asin":"A","overall":5} x',
        '{"asin":"A","overall":5} {"asin":"B","overall":1}',
        '{"asin":"A","overall":5}]',
        '{"asin":"A","overall":"5d"}',
        '{"asin":"A","overall":"NaN"}',
        '{"asin":"A","overall":5}, {"asin":"B","overall":1}',
        ' {"asin":"A","overall":5} ',
    ]
    got = statuses(parse_review_lines(lines_df(spark, lines)))
    assert [got[i] for i in range(len(lines))] == ["INVALID_JSON"] * 6 + ["CORRECT"]


def test_mistyped_post_field_is_null(spark):
    rows = [
        (1, '{"id_str": "1", "text": "kept", "coordinates": "here", "user": {"id_str": "7", "screen_name": "w"}}'),
        (2, "{'id_str': '2', 'text': 'not JSON'}"),
    ]
    got = {r["delivery_id"]: r for r in parse_payloads(spark.createDataFrame(rows, "delivery_id long, payload string")).collect()}
    assert got[1]["is_object"] and got[1]["p"]["text"] == "kept" and got[1]["p"]["user"]["id_str"] == "7"
    assert got[1]["p"]["coordinates"] is None
    assert not got[2]["is_object"]


def test_review_fields_and_counts(spark):
    lines = [
        '{"reviewerID": "R1", "asin": "A", "reviewText": "caf\\u00e9  ok", "overall": 5.0, "summary": " s ", "unixReviewTime": 86400}',
        '{"asin": "B", "reviewText": "x"}',
        "broken",
    ]
    rows = {r["line_id"]: r for r in parse_review_lines(lines_df(spark, lines)).collect()}
    first = rows[0]
    assert (first["asin"], first["reviewer_id"], first["overall"], first["summary"]) == ("A", "R1", 5.0, " s ")
    assert first["review_text"] == "café  ok"
    assert first["review_time"].year == 1970 and first["review_time"].day == 2
    assert rows[1]["status"] == "MISSING_VALUE" and rows[1]["overall"] is None and rows[1]["asin"] == "B"
    assert rows[2]["asin"] is None and rows[2]["review_text"] is None
    counts = {r["status"]: r["line_count"] for r in status_counts(parse_review_lines(lines_df(spark, lines))).collect()}
    assert counts == {"CORRECT": 1, "MISSING_VALUE": 1, "INVALID_JSON": 1}
