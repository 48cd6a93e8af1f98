"""Results of jobs that combine or rank others, recomputed in plain Python from the tables they use."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from ratingflow.plans import genres, ml, products, recommend


def test_leaderboards_are_the_four_boards(spark, sf0001):
    boards = {"most_rated": genres.genre_most_rated, "least_rated": genres.genre_least_rated, "best_rated": genres.genre_best_rated, "worst_rated": genres.genre_worst_rated}
    got = defaultdict(list)
    for r in genres.genre_leaderboards(spark, sf0001).collect():
        got[r["board"]].append((r["genre"], r["rank"], r["movie_id"]))
    want = {name: [(r["genre"], r["rank"], r["movie_id"]) for r in job(spark, sf0001).collect()] for name, job in boards.items()}
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items() if v}


def test_reviews_per_reviewer(spark, sf0001):
    valid = products.review_records(spark, sf0001).where("status = 'CORRECT' and reviewer_id is not null")
    want = Counter(r["reviewer_id"] for r in valid.select("reviewer_id").collect())
    got = {r["reviewer_id"]: r["review_count"] for r in products.reviews_per_reviewer(spark, sf0001).collect() if r["reviewer_id"] is not None}
    assert got == want


def test_baseline_predicts_the_mean_training_rating(spark, sf001):
    split = recommend.rec_warm_split(spark, sf001).collect()
    train = [r["rating"] for r in split if r["split"] == "train"]
    got = recommend.rec_mean_baseline(spark, sf001).collect()
    assert len(got) == len(split) - len(train)
    assert {round(r["prediction"], 9) for r in got} == {round(sum(train) / len(train), 9)}


def test_factorization_beats_the_mean(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = recommend.rec_als(spark, folder).where("split = 'test'")
    assert recommend.rmse(scored).first()[0] < recommend.rmse(recommend.rec_mean_baseline(spark, folder)).first()[0]
    assert scored.where("prediction < 0").isEmpty()


def test_tuning_picks_the_lowest_error(spark, sf001):
    grid = recommend.rec_als_tuning(spark, sf001, ranks=(2, 4), regs=(0.1, 10.0), folds=2).collect()
    assert {(r["rank"], r["reg_param"]) for r in grid} == {(2, 0.1), (2, 10.0), (4, 0.1), (4, 10.0)}
    best = min(grid, key=lambda r: (r["rmse"], r["rank"], r["reg_param"]))
    assert [r for r in grid if r["is_best"]] == [best]


def test_comparison_uses_the_shared_rows(spark, sf001):
    rows = recommend.rec_user_cf_predict(spark, sf001).collect()
    ratings = [r["rating"] for r in recommend.rec_interactions(spark, sf001).collect()]
    mean = sum(ratings) / len(ratings)
    got = {r["model"]: (r["predicted_rows"], r["rmse_shared"]) for r in recommend.rec_compare(spark, sf001).collect()}
    errors = {"user_cf": [r["rating"] - r["prediction"] for r in rows], "global_mean": [r["rating"] - mean for r in rows]}
    for model, own in errors.items():
        assert got[model][1] == pytest.approx((sum(e * e for e in own) / len(own)) ** 0.5)
    assert (got["user_cf"][0], got["global_mean"][0]) == (len(rows), len(ratings))


def test_presence_vectors_follow_the_tokens(spark, sf0001):
    tokens = {r["msg_id"]: set(r["tokens"]) for r in ml.sms_message_records(spark, sf0001).collect() if r["tokens"] is not None}
    seen = {}
    for row in ml.ml_hashing_tf(spark, sf0001).collect():
        own = tokens[row["msg_id"]]
        assert set(row["features"].values) <= {1.0} and len(row["features"].indices) <= len(own)
        if len(own) == 1:
            assert seen.setdefault(*own, row["features"]) == row["features"]


def test_areas_of_a_continuous_score(spark):
    rng = random.Random(4)
    rows = [(round(rng.gauss(label, 1.2), 2), label) for label in (rng.randint(0, 1) for _ in range(600))]
    got = ml.binary_metrics(spark.createDataFrame(rows, "score double, label int")).first()
    spam, ham = [s for s, label in rows if label], [s for s, label in rows if not label]
    wins = sum((a > b) + 0.5 * (a == b) for a in spam for b in ham)
    assert got["roc_area"] == pytest.approx(wins / len(spam) / len(ham))
    area, recall, precision = 0.0, 0.0, None
    for cut in sorted({s for s, _ in rows}, reverse=True):
        tp, fp = sum(s >= cut for s in spam), sum(s >= cut for s in ham)
        now = tp / (tp + fp)
        area += (tp / len(spam) - recall) * (now + (now if precision is None else precision)) / 2
        recall, precision = tp / len(spam), now
    assert got["pr_area"] == pytest.approx(area)
