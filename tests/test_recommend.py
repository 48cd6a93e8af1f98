"""Collaborative filtering on the worked 3 x 3 matrix, salting, splits and samples."""

from __future__ import annotations

import pytest

from ratingflow.operators.sampling import bernoulli_sample, exact_sample, poisson_sample, split_by_weights
from ratingflow.operators.skew import salted_self_pairs
from ratingflow.plans import recommend
from ratingflow.plans.recommend import cf_predict, top_neighbours, user_similarity, warm_split

MATRIX = [(1, 1, 5.0), (1, 2, 4.0), (1, 3, 2.0), (2, 1, 5.0), (2, 2, 5.0), (2, 3, 2.0), (3, 1, 2.0), (3, 2, 2.0), (3, 3, 5.0)]
DDL = "user_id long, movie_id long, rating double"


def test_similarity_matrix(spark):
    sim = {(r["u1"], r["u2"]): r["sim"] for r in user_similarity(spark.createDataFrame(MATRIX, DDL)).collect()}
    assert sim[(1, 2)] == pytest.approx(0.994015, abs=1e-6) and sim[(2, 1)] == sim[(1, 2)]
    assert sim[(1, 3)] == pytest.approx(0.726599, abs=1e-6)
    assert sim[(2, 3)] == pytest.approx(0.710669, abs=1e-6)
    assert (1, 1) not in sim and len(sim) == 6


def test_predictions_all_neighbours_and_top_one(spark):
    rows = spark.createDataFrame(MATRIX, DDL)
    sim = user_similarity(rows)
    everyone = top_neighbours(sim, 20)
    pred = {(r["user_id"], r["movie_id"]): r["prediction"] for r in cf_predict(rows, rows, everyone).collect()}
    expected = {
        (1, 1): 3.733128, (1, 2): 3.733128, (1, 3): 3.266872,
        (2, 1): 3.749324, (2, 2): 3.166216, (2, 3): 3.250676,
        (3, 1): 5.0, (3, 2): 4.494458, (3, 3): 2.0,
    }
    for key, value in expected.items():
        assert pred[key] == pytest.approx(value, abs=1e-6)
    one = {(r["user_id"], r["movie_id"]): r["prediction"] for r in cf_predict(rows, rows, top_neighbours(sim, 1)).collect()}
    assert one[(1, 1)] == 5.0 and one[(2, 3)] == 2.0 and one[(3, 3)] == 2.0


def test_norm_covers_all_items(spark):
    rows = spark.createDataFrame([(1, 1, 3.0), (1, 2, 4.0), (2, 1, 5.0)], DDL)
    sim = user_similarity(rows).collect()
    assert sim[0]["sim"] == pytest.approx(0.6)


def test_salted_pairs_equal_plain_pairs(spark):
    data = [(u, m, float((u * m) % 5 + 1)) for u in range(40) for m in range(3)]
    df = spark.createDataFrame(data, DDL)
    plain = sorted(tuple(r) for r in salted_self_pairs(df, "movie_id", "user_id", "rating", hot_rows=10_000).collect())
    salted = sorted(tuple(r) for r in salted_self_pairs(df, "movie_id", "user_id", "rating", hot_rows=7).collect())
    assert plain == salted and len(plain) == 3 * 40 * 39 // 2


def test_split_is_layout_independent(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = split_by_weights(df, [0.8, 0.2], 123, ["k"], ["train", "test"])
    b = split_by_weights(df.repartition(7), [0.8, 0.2], 123, ["k"], ["train", "test"])
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("split = 'train'").count() / 5000
    assert abs(share - 0.8) < 4 * (0.8 * 0.2 / 5000) ** 0.5


def test_warm_split_drops_cold_test_films(spark):
    rows = spark.createDataFrame([(u, m, 3.0) for u in range(50) for m in range(4)] + [(0, 99, 4.0)], DDL)
    out = warm_split(rows)
    train_films = {r["movie_id"] for r in out.where("split = 'train'").collect()}
    assert all(r["movie_id"] in train_films for r in out.where("split = 'test'").collect())


def test_samples(spark):
    df = spark.range(20000).withColumnRenamed("id", "line_id")
    small = {r["line_id"] for r in bernoulli_sample(df, 0.1, 7, ["line_id"]).collect()}
    large = {r["line_id"] for r in bernoulli_sample(df.repartition(5), 0.3, 7, ["line_id"]).collect()}
    assert small <= large
    assert abs(len(small) - 2000) < 4 * (20000 * 0.1 * 0.9) ** 0.5
    rep = poisson_sample(df, 0.5, 7, ["line_id"])
    total = rep.count()
    assert abs(total - 10000) < 4 * (20000 * 0.5) ** 0.5
    zero_share = 1 - rep.select("line_id").distinct().count() / 20000
    assert abs(zero_share - 0.6065306597) < 0.01
    copies = rep.groupBy("line_id").agg({"copy": "max", "*": "count"}).collect()
    assert all(r["max(copy)"] == r["count(1)"] for r in copies)
    exact = exact_sample(df, 1000, 3, ["line_id"])
    assert exact.count() == 1000 and exact.distinct().count() == 1000
    assert exact_sample(df.limit(10), 1000, 3, ["line_id"]).count() == 10


def test_cf_and_als_on_shared_rows(spark, tmp_dir):
    films = [(m, f"Film {m}", recommend.WANTED_GENRES[0]) for m in range(8)]
    spark.createDataFrame(films, "movie_id long, title string, genres string").write.parquet(f"{tmp_dir}/movies.parquet")
    ratings = [(u, m, float((u * 3 + m * m) % 5 + 1)) for u in range(25) for m in range(8) if (u + m) % 3]
    spark.createDataFrame(ratings, DDL).write.parquet(f"{tmp_dir}/movie_ratings.parquet")
    got = {r["model"]: r for r in recommend.rec_cf_als_compare(spark, tmp_dir, top_n=3, output_dir=f"{tmp_dir}/out").collect()}

    rows = spark.read.parquet(f"{tmp_dir}/out/split").collect()
    known: dict = {}
    for r in rows:
        if r["split"] == "train":
            known.setdefault(r["user_id"], {})[r["movie_id"]] = r["rating"]

    def cosine(a, b):
        norm = sum(v * v for v in known[a].values()) ** 0.5 * sum(v * v for v in known[b].values()) ** 0.5
        return sum(v * known[b].get(m, 0) for m, v in known[a].items()) / norm

    errors = []
    for r in (r for r in rows if r["split"] == "test" and r["user_id"] in known):
        others = [(cosine(r["user_id"], u), u) for u in known if u != r["user_id"] and known[u].keys() & known[r["user_id"]].keys()]
        near = [(s, u) for s, u in sorted(others, key=lambda x: (-round(x[0], 6), x[1]))[:3] if r["movie_id"] in known[u]]
        if near:
            errors.append(sum(s * known[u][r["movie_id"]] for s, u in near) / sum(s for s, _ in near) - r["rating"])
    assert errors and got["user_cf"]["shared_rows"] == got["als"]["shared_rows"] == len(errors)
    assert got["user_cf"]["rmse_shared"] == pytest.approx((sum(e * e for e in errors) / len(errors)) ** 0.5)
    assert got["als"]["predicted_rows"] >= len(errors) and got["als"]["rmse_shared"] > 0


def test_unrated_films_fill_up_the_candidates(spark, tmp_dir):
    spark.createDataFrame([(m, None, "Drama") for m in (1, 2, 3, 4)], "movie_id long, title string, genres string").write.parquet(
        f"{tmp_dir}/movies.parquet"
    )
    spark.sql("SELECT 9L AS user_id, 3L AS movie_id, 4.0D AS rating, current_timestamp() AS rated_at").write.parquet(
        f"{tmp_dir}/movie_ratings.parquet"
    )
    got = recommend.rec_unrated_candidates(spark, tmp_dir, k=3)
    assert sorted(map(tuple, got.collect())) == [(9, 1), (9, 2)]


def test_tuned_factors_stay_the_same_in_few_film_blocks(spark):
    rows = [(u, m, float((u * m) % 5 + 1)) for u in range(1, 31) for m in range(1, 25) if (u + m) % 3]
    train = recommend.als_input(spark.createDataFrame(rows, DDL)).cache()
    model, _ = recommend.tune_als(train, ranks=(2,), regs=(0.1,), folds=2)
    assert model.itemFactors.rdd.getNumPartitions() == recommend.FILM_BLOCKS == 2
    plain = recommend._als(rank=2, reg=0.1).fit(train)
    want = {r["id"]: r["features"] for r in plain.userFactors.collect()}
    got = {r["id"]: r["features"] for r in model.userFactors.collect()}
    assert got.keys() == want.keys()
    assert all(got[u] == pytest.approx(want[u], abs=1e-3) for u in want)
