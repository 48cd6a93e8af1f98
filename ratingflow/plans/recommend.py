"""Recommenders on film ratings: global-mean baseline, user-based collaborative
filtering with cosine similarity, and non-negative matrix factorization (ALS).

Collaborative filtering::

    sim(u, v)  = sum over shared films of r(u,i) r(v,i) / (norm(u) norm(v))
    norm(u)    = sqrt(sum over all of u's ratings of r^2)
    pred(u, i) = sum sim(u,v) r(v,i) / sum sim(u,v)   over u's top neighbours v who rated i

Ratings are not mean-centred. Similarities are computed once per unordered
pair (``u1 < u2``) and mirrored.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.random import uniform
from ratingflow.operators.cosine import cosine_similar
from ratingflow.operators.materialize import stage, write_table
from ratingflow.operators.sampling import split_by_weights
from ratingflow.operators.skew import DEFAULT_HOT_ROWS, salted_self_pairs
from ratingflow.operators.topk import top_k, top_n_per_group
from ratingflow.plans.genres import WANTED_GENRES, wanted_films
from ratingflow.session import scratch_path
from ratingflow.sources.tables import read_table

log = logging.getLogger(__name__)

SPLIT_SEED = 123
RANK_GRID = (5, 10, 15)
REG_GRID = (0.001, 0.01, 0.1, 1.0, 10.0)
# A grid's fits deal films into this many blocks, or more if one would exceed FILM_BLOCK_ROWS ratings.
FILM_BLOCKS = 2
FILM_BLOCK_ROWS = 5_000_000


# ---------------------------------------------------------------- DataFrame level


def interactions(movies: DataFrame, ratings: DataFrame, wanted: Sequence[str] = WANTED_GENRES) -> DataFrame:
    """Distinct ``(user_id, movie_id, rating)`` for films in the wanted genres, non-null ratings."""
    films = wanted_films(movies, wanted).select("movie_id")
    return (
        ratings.where(F.col("rating").isNotNull())
        .join(films, "movie_id", "left_semi")
        .select("user_id", "movie_id", "rating")
        .distinct()
    )


def warm_split(rows: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = SPLIT_SEED) -> DataFrame:
    """Rows labelled ``train``/``test`` by a hash of their values; cold-film test rows dropped."""
    labelled = split_by_weights(rows, weights, seed, ["user_id", "movie_id", "rating"], ["train", "test"])
    train = labelled.where(F.col("split") == "train")
    test = labelled.where(F.col("split") == "test")
    warm_test = test.join(train.select("movie_id").distinct(), "movie_id", "left_semi")
    return train.unionByName(warm_test).select("user_id", "movie_id", "rating", "split")


def rmse(df: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: root mean squared error (null when there are no rows)."""
    return df.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmse"))


def cosine_pairs(rows: DataFrame, of: str, by: str, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``a, b, sim, common`` for every ordered pair of different ``of`` that share a ``by``.

    ``common`` counts what they share. Ratings are divided by their owner's norm before
    they are paired, so that the products of a pair add up to its similarity.
    """
    norms = rows.groupBy(of).agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"))
    # Several ratings of one film by one user pair with all others alike, so their sum does.
    sums = rows.groupBy(of, by).agg(F.sum("rating").alias("rating"))
    shares = sums.join(norms, of).select(of, by, F.try_divide("rating", "norm").alias("share"))
    half = (
        salted_self_pairs(shares, by, of, "share", hot_rows)
        .groupBy(F.col("left_id").alias("a"), F.col("right_id").alias("b"))
        .agg(F.sum(F.col("left_value") * F.col("right_value")).alias("sim"), F.count(F.lit(1)).alias("common"))
    )
    return half.unionByName(half.select(F.col("b").alias("a"), F.col("a").alias("b"), "sim", "common"))


def user_similarity(rows: DataFrame, top_n: int | None = None) -> DataFrame:
    """``u1, u2, sim`` for every ordered pair of different users sharing a film.

    With ``top_n``, pairs that cannot be among the ``top_n`` most similar of ``u1`` may be left out.
    """
    return cosine_similar(rows, "user_id", "movie_id", "rating", top_n).select(F.col("a").alias("u1"), F.col("b").alias("u2"), "sim")


def top_neighbours(sim: DataFrame, top_n: int | None = 20) -> DataFrame:
    """Per ``u1`` the ``top_n`` most similar users (rounded sim, ties by ``u2``); all if None."""
    if top_n is None:
        return sim.withColumn("rank", F.lit(None).cast("int")).select("u1", "rank", "u2", "sim")
    ranked = top_n_per_group(sim, ["u1"], [F.round("sim", 6).desc(), F.asc("u2")], top_n)
    return ranked.select("u1", F.col("rank").cast("int"), "u2", "sim")


def nearest_users(rows: DataFrame, top_n: int) -> DataFrame:
    """``u1, rank, u2, sim``: the ``top_n`` users most similar to each user."""
    return top_neighbours(user_similarity(rows, top_n), top_n)


def cf_predict(requests: DataFrame, model_rows: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Similarity-weighted mean of neighbours' ratings for each request ``(user_id, movie_id, ...)``.

    Requests meet their (at most ``top_n``) neighbours first, then the neighbours'
    ratings on the requested film, keyed by ``(neighbour, film)``.
    """
    wanted = requests.select("user_id", "movie_id").distinct()
    nb = neighbours.select(F.col("u1").alias("user_id"), F.col("u2").alias("nbr"), "sim")
    theirs = model_rows.select(F.col("user_id").alias("nbr"), "movie_id", F.col("rating").alias("nbr_rating"))
    scored = (
        wanted.join(nb, "user_id")
        .join(theirs, ["nbr", "movie_id"])
        .groupBy("user_id", "movie_id")
        .agg(F.try_divide(F.sum(F.col("sim") * F.col("nbr_rating")), F.sum("sim")).alias("prediction"))
    )
    return requests.join(scored, ["user_id", "movie_id"], "inner")


def _als(rank: int = 10, reg: float = 0.1, max_iter: int = 10, seed: int = SPLIT_SEED) -> ALS:
    return ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        nonnegative=True,
        implicitPrefs=False,
        coldStartStrategy="drop",
        seed=seed,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
    )


def _evaluator() -> RegressionEvaluator:
    return RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction")


def als_input(df: DataFrame) -> DataFrame:
    """ALS needs 32-bit ids; the ids here are promised to fit."""
    return df.withColumn("user", F.col("user_id").cast("int")).withColumn("item", F.col("movie_id").cast("int"))


# ---------------------------------------------------------------- jobs


def _interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "movie_ratings"))


def rec_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommenders' input: distinct user-film-rating triples of wanted-genre films."""
    return _interactions(spark, data_dir)


def rec_warm_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded 80/20 split; test rows of films unseen in train are dropped."""
    return warm_split(_interactions(spark, data_dir), seed=seed)


def rec_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept test row predicted by the mean training rating."""
    split = warm_split(_interactions(spark, data_dir))
    mean = split.where(F.col("split") == "train").agg(F.avg("rating")).scalar()
    return split.where(F.col("split") == "test").select(
        "user_id", "movie_id", "rating", mean.alias("prediction")
    )


def rec_user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of every two users who rated a common film."""
    return user_similarity(stage(_interactions(spark, data_dir), "rec_user_similarity"))


def rec_top_neighbours(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """The ``top_n`` most similar users of each user."""
    return nearest_users(stage(_interactions(spark, data_dir), "rec_top_neighbours"), top_n)


def _cf_predictions(spark: SparkSession, data_dir: str, top_n: int, out: str) -> DataFrame:
    rows = write_table(_interactions(spark, data_dir), f"{out}/interactions")
    neighbours = write_table(nearest_users(rows, top_n), f"{out}/neighbours")
    return cf_predict(rows, rows, neighbours)


def rec_user_cf_predict(spark: SparkSession, data_dir: str, top_n: int = 20, output_dir: str | None = None) -> DataFrame:
    """User-based CF prediction for every interaction a top neighbour can answer."""
    out = output_dir or scratch_path(spark, "rec_user_cf_predict")
    return _cf_predictions(spark, data_dir, top_n, out).select("user_id", "movie_id", "rating", "prediction")


def rec_cf_rmse(spark: SparkSession, data_dir: str, top_n: int = 20, output_dir: str | None = None) -> DataFrame:
    """RMSE of the CF predictions with their coverage."""
    out = output_dir or scratch_path(spark, "rec_cf_rmse")
    preds = _cf_predictions(spark, data_dir, top_n, out)
    requests = spark.read.parquet(f"{out}/interactions")
    return preds.agg(
        F.count(F.lit(1)).alias("predicted_rows"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
    ).select("predicted_rows", requests.select(F.count(F.lit(1))).scalar().alias("request_rows"), "rmse")


def rec_compare(spark: SparkSession, data_dir: str, top_n: int = 20, output_dir: str | None = None) -> DataFrame:
    """CF against the global mean, each scored on the rows both predict."""
    out = output_dir or scratch_path(spark, "rec_compare")
    preds = _cf_predictions(spark, data_dir, top_n, out)
    rows = spark.read.parquet(f"{out}/interactions")
    mean = rows.agg(F.avg("rating")).scalar()
    summary = preds.agg(
        F.count(F.lit(1)).alias("cf_rows"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("cf_rmse"),
        F.sqrt(F.avg(F.pow(F.col("rating") - mean, 2))).alias("mean_rmse"),
    )
    total = rows.select(F.count(F.lit(1))).scalar()
    return summary.select(
        F.explode(
            F.array(
                F.struct(F.lit("user_cf").alias("model"), F.col("cf_rows").alias("predicted_rows"), F.col("cf_rmse").alias("rmse_shared")),
                F.struct(F.lit("global_mean").alias("model"), total.alias("predicted_rows"), F.col("mean_rmse").alias("rmse_shared")),
            )
        ).alias("r")
    ).select("r.model", F.col("r.predicted_rows").cast("bigint").alias("predicted_rows"), "r.rmse_shared")


def rec_cf_als_compare(spark: SparkSession, data_dir: str, top_n: int = 20, output_dir: str | None = None) -> DataFrame:
    """User-based CF against ALS, both fitted on train and scored on the test rows that both predict.

    One row per model: ``model``, ``predicted_rows`` (test rows it predicts), ``shared_rows``
    and ``rmse_shared``. CF predicts only users and films seen in train, which ALS predicts too.
    """
    out = output_dir or scratch_path(spark, "rec_cf_als_compare")
    split = write_table(als_input(warm_split(_interactions(spark, data_dir))), f"{out}/split")
    train = split.where(F.col("split") == "train")
    neighbours = write_table(nearest_users(train, top_n), f"{out}/neighbours")
    als = write_table(
        _als().fit(train).transform(split.where(F.col("split") == "test")).select(
            "user_id", "movie_id", "rating", F.col("prediction").cast("double").alias("als_prediction")
        ),
        f"{out}/als",
    )
    shared = write_table(cf_predict(als, train, neighbours).where(F.col("prediction").isNotNull()), f"{out}/shared")
    rows = shared.select(F.count(F.lit(1))).scalar()
    als_rows = als.select(F.count(F.lit(1))).scalar()
    cf = rmse(shared).select(F.lit("user_cf").alias("model"), rows.alias("predicted_rows"), rows.alias("shared_rows"), F.col("rmse").alias("rmse_shared"))
    factors = rmse(shared, prediction="als_prediction").select(F.lit("als"), als_rows, rows, "rmse")
    return cf.union(factors)


def rec_als(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rank-10 non-negative ALS fitted on train, scored on train and test; the model is saved."""
    out = output_dir or scratch_path(spark, "rec_als")
    split = write_table(als_input(warm_split(_interactions(spark, data_dir))), f"{out}/split")
    model = _als().fit(split.where(F.col("split") == "train"))
    model.write().save(f"{out}/model")
    scored = write_table(
        model.transform(split).select("user_id", "movie_id", "rating", "split", F.col("prediction").cast("double")),
        f"{out}/scored",
    )
    # Rows whose user or film has no factors are dropped; record how many per split.
    split.groupBy("split").count().join(
        scored.groupBy("split").agg(F.count(F.lit(1)).alias("scored")), "split", "left"
    ).select("split", (F.col("count") - F.coalesce("scored", F.lit(0))).alias("excluded_rows")).write.parquet(
        f"{out}/excluded"
    )
    return scored


def tune_als(
    train: DataFrame, ranks: Sequence[int] = RANK_GRID, regs: Sequence[float] = REG_GRID, folds: int = 4, parallelism: int = 4
) -> tuple[ALSModel, list[tuple[int, float, float]]]:
    """The best model, refitted on all of ``train``, and ``(rank, reg_param, rmse)`` of every candidate.

    Folds come from a hash of each row, so they do not depend on data layout. Every iteration
    sends a user's factors to each block of films that holds one of theirs, so there are few
    blocks; fits that run at once keep the cores busy. Factors don't depend on these blocks.
    """
    train = train.withColumn("fold", F.floor(uniform(SPLIT_SEED + 1, "user_id", "movie_id", "rating") * folds).cast("int"))
    als = _als().setNumItemBlocks(max(FILM_BLOCKS, -(-train.count() // FILM_BLOCK_ROWS)))
    grid = ParamGridBuilder().addGrid(als.rank, list(ranks)).addGrid(als.regParam, list(regs)).build()
    cv = CrossValidator(
        estimator=als, estimatorParamMaps=grid, evaluator=_evaluator(), numFolds=folds, foldCol="fold",
        parallelism=parallelism, seed=SPLIT_SEED,
    )
    fitted = cv.fit(train)
    return fitted.bestModel, [(int(p[als.rank]), float(p[als.regParam]), float(m)) for p, m in zip(grid, fitted.avgMetrics)]


def rec_als_tuning(
    spark: SparkSession,
    data_dir: str,
    ranks: Sequence[int] = RANK_GRID,
    regs: Sequence[float] = REG_GRID,
    folds: int = 4,
    parallelism: int = 4,
    output_dir: str | None = None,
) -> DataFrame:
    """Cross-validated grid over rank and regularization on train only; refits the best.

    The best candidate (lowest mean RMSE; ties to smaller rank, then smaller
    penalty, which is the grid order) is refitted on all train rows and scored
    on test; that RMSE is written next to the grid.
    """
    out = output_dir or scratch_path(spark, "rec_als_tuning")
    split = write_table(als_input(warm_split(_interactions(spark, data_dir))), f"{out}/split")
    best_model, metrics = tune_als(split.where(F.col("split") == "train"), ranks, regs, folds, parallelism)
    best = min(metrics, key=lambda t: (t[2], t[0], t[1]))
    test_rmse = _evaluator().evaluate(best_model.transform(split.where(F.col("split") == "test")))
    log.info("best ALS rank=%s reg=%s cv_rmse=%s test_rmse=%s", best[0], best[1], best[2], test_rmse)
    best_model.write().save(f"{out}/best_model")
    rows = [(r, g, m, (r, g) == best[:2]) for r, g, m in metrics]
    result = spark.createDataFrame(rows, "rank int, reg_param double, rmse double, is_best boolean")
    spark.createDataFrame([(best[0], best[1], test_rmse)], "rank int, reg_param double, test_rmse double").write.parquet(
        f"{out}/best_test_rmse"
    )
    return result


def rec_unrated_candidates(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Every user with each of the ``k`` most-rated catalogue films they have not rated.

    The ``k`` film ids (bounded by ``k``) are gathered and attached to each user
    as a literal list; the user's own ratings of those films are removed with an
    anti join on ``(user_id, movie_id)``.
    """
    movies = read_table(spark, data_dir, "movies")
    ratings = read_table(spark, data_dir, "movie_ratings")
    rated = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    # Films without ratings count 0 and fill up the k.
    counts = movies.select("movie_id").distinct().join(rated, "movie_id", "left").fillna(0, "n")
    popular = [r["movie_id"] for r in top_k(counts, [F.desc("n"), F.asc("movie_id")], k).select("movie_id").collect()]
    if not popular:
        return ratings.select("user_id", "movie_id").limit(0)
    ids = F.array(*[F.lit(int(m)).cast("bigint") for m in popular])
    users = ratings.select("user_id").distinct()
    candidates = users.select("user_id", F.explode(ids).alias("movie_id"))
    seen = ratings.where(F.col("movie_id").isin(popular)).select("user_id", "movie_id")
    return candidates.join(seen, ["user_id", "movie_id"], "left_anti")


# ---------------------------------------------------------------- reference SQL (DuckDB)

INTERACTIONS_SQL = """
SELECT DISTINCT user_id, movie_id, rating
FROM movie_ratings
WHERE rating IS NOT NULL
  AND movie_id IN (SELECT movie_id FROM movies
                   WHERE list_has_any(string_split(genres, '|'), ['Animation', 'Romance', 'Documentary']))
"""

USER_SIMILARITY_SQL = f"""
WITH i AS ({INTERACTIONS_SQL}),
n AS (SELECT user_id, sqrt(sum(rating * rating)) AS norm FROM i GROUP BY user_id),
d AS (SELECT a.user_id AS u1, b.user_id AS u2, sum(a.rating * b.rating) AS dot
      FROM i a JOIN i b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
      GROUP BY 1, 2)
SELECT d.u1, d.u2, d.dot / (n1.norm * n2.norm) AS sim
FROM d JOIN n n1 ON n1.user_id = d.u1 JOIN n n2 ON n2.user_id = d.u2
"""

TOP_NEIGHBOURS_SQL = f"""
SELECT u1, CAST(rn AS INTEGER) AS "rank", u2, sim
FROM (SELECT *, row_number() OVER (PARTITION BY u1 ORDER BY round(sim, 6) DESC, u2) AS rn
      FROM ({USER_SIMILARITY_SQL}) s) t
WHERE rn <= 20
"""

CF_PREDICT_SQL = f"""
WITH i AS ({INTERACTIONS_SQL}),
nb AS ({TOP_NEIGHBOURS_SQL}),
p AS (SELECT q.user_id, q.movie_id, sum(nb.sim * o.rating) / sum(nb.sim) AS prediction
      FROM (SELECT DISTINCT user_id, movie_id FROM i) q
      JOIN nb ON nb.u1 = q.user_id
      JOIN i o ON o.user_id = nb.u2 AND o.movie_id = q.movie_id
      GROUP BY 1, 2)
SELECT i.user_id, i.movie_id, i.rating, p.prediction FROM i JOIN p USING (user_id, movie_id)
"""

CF_RMSE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS predicted_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM ({INTERACTIONS_SQL}) r) AS request_rows,
       sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse
FROM ({CF_PREDICT_SQL}) c
"""

UNRATED_CANDIDATES_SQL = """
WITH c AS (SELECT m.movie_id, count(r.movie_id) AS n
           FROM (SELECT DISTINCT movie_id FROM movies) m LEFT JOIN movie_ratings r USING (movie_id) GROUP BY 1),
p AS (SELECT movie_id FROM c ORDER BY n DESC, movie_id LIMIT 100),
u AS (SELECT DISTINCT user_id FROM movie_ratings)
SELECT u.user_id, p.movie_id
FROM u CROSS JOIN p
WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.user_id = u.user_id AND r.movie_id = p.movie_id)
"""
