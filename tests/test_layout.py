"""Partition profiles, sorted archives and mergeable states on made-up reviews."""

from __future__ import annotations

import itertools
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ratingflow.plans import layout, sketches
from tests.tables import REVIEW_DDL


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """12,000 reviews in several files, most of them of one product."""
    rng = random.Random(5)
    rows = []
    for i in range(12_000):
        asin = "HOT" if rng.random() < 0.6 else f"P{rng.randrange(300)}"
        review = {"asin": asin, "overall": 4, "reviewerID": f"u{rng.randrange(6000)}", "reviewText": "x" * rng.randrange(500)}
        if i % 7:
            review["unixReviewTime"] = 1_700_000_000 + rng.randrange(1000)
        rows.append((i, f"file{i % 5}", json.dumps(review) if i % 50 else rng.choice(["", "{"])))
    path = str(tmp_path_factory.mktemp("reviews"))
    spark.createDataFrame(rows, REVIEW_DDL).repartition(6).write.parquet(f"{path}/review_lines.parquet")
    return path


@pytest.fixture()
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_partition_profile(spark, folder, small_splits):
    profile = layout.review_partition_profile(spark, folder, n=3).collect()
    rows, asins = defaultdict(list), defaultdict(list)
    for r in profile:
        rows[r["layout"]].append(r["row_count"])
        asins[r["layout"]].append(r["asin_count"])
    assert {sum(v) for v in rows.values()} == {12_000}
    assert sum(asins["by_asin"]) == 302 and len(rows["by_asin"]) <= 3
    assert len(rows["original"]) > 3 == len(rows["coalesced"])
    sums = {sum(some) for k in range(1, len(rows["original"])) for some in itertools.combinations(rows["original"], k)}
    assert set(rows["coalesced"]) <= sums


def test_merged_partitions_do_not_read_lines_again(spark, folder, small_splits):
    """Lines are read in the original partitions only, whatever the number of merged ones."""
    profile = layout.review_partition_profile(spark, folder, n=1)
    assert not profile.inputFiles()
    assert {(r["layout"], r["row_count"]) for r in profile.collect() if r["layout"] != "original"} == {("coalesced", 12_000), ("by_asin", 12_000)}


def test_sorted_archive(spark, folder, tmp_dir):
    archive = layout.review_sorted_archive(spark, folder, n=8, output_dir=tmp_dir)
    rows = archive.collect()
    keys = defaultdict(list)
    for r in rows:
        keys[r["file_no"]].append((r["asin"], r["review_time"] is not None, r["review_time"], r["line_id"]))
    assert sorted(keys) == list(range(len(keys))) and len(keys) <= 8
    ordered = sorted(keys)
    assert all(max(keys[a]) <= min(keys[b]) for a, b in zip(ordered, ordered[1:]))
    assert max(map(len, keys.values())) <= 2 * len(rows) / 8 and len(rows) == 12_000 - 240
    one = layout.archived_product(spark, tmp_dir, "P7")
    assert len(one.inputFiles()) <= 2
    assert one.count() == sum(r["asin"] == "P7" for r in rows) > 0
    assert layout.archived_product(spark, tmp_dir, "HOT").count() == sum(r["asin"] == "HOT" for r in rows)
    assert layout.archived_product(spark, tmp_dir, "zzz").count() == 0


def within_bounds(figures, reviews):
    """Whether all figures keep their stated error."""
    people, lengths = defaultdict(set), defaultdict(list)
    for r in reviews:
        people[r["asin"]].add(r["reviewer_id"])
        lengths[r["asin"]].append(len(r["review_text"]))
    assert {r["asin"] for r in figures} == set(people) and len(figures) == len(people)
    for r in figures:
        true, own, median = len(people[r["asin"]]), lengths[r["asin"]], r["median_length"]
        assert abs(r["reviewer_count"] - true) <= max(1, 0.1 * true)
        assert sum(x <= median for x in own) >= 0.45 * len(own) <= sum(x >= median for x in own)


def test_states_merge_in_any_order(spark, folder):
    reviews = layout.review_sorted_archive(spark, folder, n=2)
    within_bounds(sketches.product_review_sketch_merge(spark, folder).collect(), reviews.collect())
    states = sketches.review_states(reviews.withColumn("part", F.col("line_id") % 7), ["part", "asin"])
    first = sketches.merge_review_states(states.where("part < 3"))
    merged = sketches.merge_review_states(states.where("part >= 3").drop("part").unionByName(first))
    within_bounds(sketches.review_figures(merged).collect(), reviews.collect())


def test_states_without_texts_or_reviewers(spark):
    reviews = spark.createDataFrame([("a", None, None), ("b", "u", ""), ("b", "U", None)], "asin string, reviewer_id string, review_text string")
    got = sketches.review_figures(sketches.merge_review_states(sketches.review_states(reviews, ["asin"]))).collect()
    assert sorted(map(tuple, got)) == [("a", 0, None), ("b", 2, 0.0)]
