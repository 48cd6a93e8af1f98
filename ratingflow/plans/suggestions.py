"""Films to suggest: what similar users liked, similar films, and how good the suggestions are.

A user's candidates are the films that their nearest neighbours rated and they did not.
Every neighbour's ratings are added up per user and film::

    prediction(u, i) = sum sim(u,v) r(v,i) / sum sim(u,v)   over neighbours v and their ratings of i
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators.materialize import write_table
from ratingflow.operators.topk import top_n_per_group
from ratingflow.plans.recommend import als_input, cf_predict, cosine_pairs, interactions, nearest_users, rmse, tune_als, warm_split
from ratingflow.session import scratch_path
from ratingflow.sources.tables import read_table

log = logging.getLogger(__name__)

NEIGHBOURS = 120


def candidate_scores(train: DataFrame, neighbours: DataFrame, rated: DataFrame) -> DataFrame:
    """``user_id, movie_id, prediction, neighbour_rows`` for every film that a neighbour rated and the user did not.

    ``rated`` lists the films (``user_id, movie_id``) that are no candidates. Films without
    a defined prediction are left out.
    """
    # Several ratings of a film by one neighbour weigh alike, so they are added up first.
    theirs = train.groupBy(F.col("user_id").alias("u2"), "movie_id").agg(F.sum("rating").alias("ratings"), F.count(F.lit(1)).alias("rows"))
    sums = (
        neighbours.select(F.col("u1").alias("user_id"), "u2", "sim")
        .join(theirs, "u2")
        .groupBy("user_id", "movie_id")
        .agg(
            F.try_divide(F.sum(F.col("sim") * F.col("ratings")), F.sum(F.col("sim") * F.col("rows"))).alias("prediction"),
            F.sum("rows").alias("neighbour_rows"),
        )
    )
    return sums.join(rated.select("user_id", "movie_id").distinct(), ["user_id", "movie_id"], "left_anti").where(F.col("prediction").isNotNull())


def _order() -> list:
    """Highest rounded prediction first, then more ratings behind it, then the smaller id."""
    return [F.round("prediction", 6).desc(), F.desc("neighbour_rows"), F.asc("movie_id")]


def _rated_films(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "movie_ratings")


def rec_film_recommendations(
    spark: SparkSession, data_dir: str, n: int = 10, top_n: int = NEIGHBOURS, output_dir: str | None = None
) -> DataFrame:
    """The ``n`` films that each user is likely to enjoy most among those they have not rated.

    Based on the ``top_n`` most similar users. A rating without a value also marks its film
    as known to the user. Users without candidates have no rows.
    """
    out = output_dir or scratch_path(spark, "rec_film_recommendations")
    movies, ratings = _rated_films(spark, data_dir)
    train = write_table(interactions(movies, ratings), f"{out}/interactions")
    neighbours = write_table(nearest_users(train, top_n), f"{out}/neighbours")
    best = top_n_per_group(candidate_scores(train, neighbours, ratings), ["user_id"], _order(), n)
    return best.join(movies.select("movie_id", "title"), "movie_id").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "prediction", "neighbour_rows"
    )


def latest_films(rows: DataFrame, ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id``: the film of ``rows`` that each user rated last (of several, the smallest id)."""
    dated = ratings.where(F.col("rating").isNotNull()).join(rows.select("movie_id").distinct(), "movie_id", "left_semi")
    last = F.max(F.struct("rated_at", (-F.col("movie_id")).alias("negative")))
    return dated.groupBy("user_id").agg(last.alias("last")).select("user_id", (-F.col("last.negative")).alias("movie_id"))


def rec_holdout_ranks(spark: SparkSession, data_dir: str, top_n: int = NEIGHBOURS, output_dir: str | None = None) -> DataFrame:
    """Where each user's latest film ranks among the suggestions made without it.

    One row per user: the hidden film, its ``rank`` among the user's ``candidates``, or null
    if no neighbour rated it. The share of users with a rank up to ten is written to
    ``hit_rate``.
    """
    out = output_dir or scratch_path(spark, "rec_holdout_ranks")
    movies, ratings = _rated_films(spark, data_dir)
    rows = write_table(interactions(movies, ratings), f"{out}/interactions")
    hidden = write_table(latest_films(rows, ratings), f"{out}/hidden")
    train = write_table(rows.join(hidden, ["user_id", "movie_id"], "left_anti"), f"{out}/train")
    neighbours = write_table(nearest_users(train, top_n), f"{out}/neighbours")
    rated = ratings.join(hidden, ["user_id", "movie_id"], "left_anti")
    scores = write_table(candidate_scores(train, neighbours, rated), f"{out}/scores")
    place = F.struct(-F.round("prediction", 6), -F.col("neighbour_rows"), F.col("movie_id"))
    own = scores.join(hidden, ["user_id", "movie_id"]).select("user_id", place.alias("own"))
    counted = (
        scores.select("user_id", place.alias("place"))
        .join(own, "user_id", "left")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("candidates"), F.when(F.count("own") > 0, F.count_if(F.col("place") <= F.col("own"))).alias("rank"))
    )
    ranks = write_table(
        hidden.join(counted, "user_id", "left").select(
            "user_id", "movie_id", F.col("rank").cast("int").alias("rank"), F.coalesce("candidates", F.lit(0)).alias("candidates")
        ),
        f"{out}/ranks",
    )
    write_table(ranks.agg(F.try_divide(F.count_if(F.col("rank") <= 10), F.count(F.lit(1))).alias("hit_rate")), f"{out}/hit_rate")
    return ranks


def rec_similar_films(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` films most similar to each film, by the ratings of users who rated both."""
    movies, ratings = _rated_films(spark, data_dir)
    pairs = cosine_pairs(interactions(movies, ratings), "movie_id", "user_id").where(F.col("sim").isNotNull())
    best = top_n_per_group(pairs, ["a"], [F.round("sim", 6).desc(), F.desc("common"), F.asc("b")], n)
    return best.join(movies.select(F.col("movie_id").alias("b"), "title"), "b").select(
        F.col("a").alias("movie_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("b").alias("similar_id"),
        F.col("title").alias("similar_title"),
        "sim",
        F.col("common").alias("common_users"),
    )


def rec_cf_vs_als(spark: SparkSession, data_dir: str, top_n: int = NEIGHBOURS, output_dir: str | None = None) -> DataFrame:
    """Both models' predictions for every test rating that both can predict, learnt from the training ratings.

    The factorization is the best of a cross-validated grid. ``summary`` holds the RMSE of
    each model over these rows, that of always answering the mean training rating, and how
    many test ratings each model predicts.
    """
    out = output_dir or scratch_path(spark, "rec_cf_vs_als")
    split = write_table(als_input(warm_split(interactions(*_rated_films(spark, data_dir)))), f"{out}/split")
    train, test = (split.where(F.col("split") == s) for s in ("train", "test"))
    neighbours = write_table(nearest_users(train, top_n), f"{out}/neighbours")
    by_cf = cf_predict(test, train, neighbours).where(F.col("prediction").isNotNull())
    by_cf = write_table(by_cf.select("user_id", "movie_id", "rating", F.col("prediction").alias("cf_prediction")), f"{out}/cf")
    model, _ = tune_als(train)
    by_als = write_table(model.transform(test).select("user_id", "movie_id", "rating", F.col("prediction").cast("double").alias("als_prediction")), f"{out}/als")
    both = write_table(by_cf.join(by_als, ["user_id", "movie_id", "rating"]), f"{out}/both")
    mean = train.agg(F.avg("rating")).first()[0]
    summary = {
        "test_rows": test.count(), "cf_rows": by_cf.count(), "als_rows": by_als.count(), "shared_rows": both.count(),
        "cf_rmse": rmse(both, prediction="cf_prediction").first()[0],
        "als_rmse": rmse(both, prediction="als_prediction").first()[0],
        "mean_rmse": rmse(both.withColumn("prediction", F.lit(mean))).first()[0],
    }
    log.info("predictions of both models: %s", summary)
    write_table(spark.createDataFrame([tuple(summary.values())], ", ".join(f"{k} {'long' if k.endswith('rows') else 'double'}" for k in summary)), f"{out}/summary")
    return both
