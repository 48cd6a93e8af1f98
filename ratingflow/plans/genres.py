"""Genre analytics over the film catalogue and rating events.

Films are matched to the wanted genres by exact ``|``-separated pieces; ratings
are aggregated per film *before* they meet the genre fan-out, so a popular film
costs one aggregate row, not one row per rating and genre.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators.materialize import write_table
from ratingflow.operators.topk import top_n_per_group
from ratingflow.session import scratch_path
from ratingflow.sources.tables import read_table

# The three genres the genre report covers.
WANTED_GENRES = ("Animation", "Romance", "Documentary")

BOARDS = ("most_rated", "least_rated", "best_rated", "worst_rated")


def _wanted_array(wanted: Sequence[str]) -> Column:
    return F.array(*[F.lit(g) for g in wanted])


def genre_pieces(genres: Column | str) -> Column:
    col = F.col(genres) if isinstance(genres, str) else genres
    return F.split(col, r"\|", -1)


def wanted_films(movies: DataFrame, wanted: Sequence[str] = WANTED_GENRES) -> DataFrame:
    """Films listing at least one wanted genre (exact, case-sensitive piece match)."""
    return movies.where(F.arrays_overlap(genre_pieces("genres"), _wanted_array(wanted)))


def explode_genres(movies: DataFrame, wanted: Sequence[str] = WANTED_GENRES) -> DataFrame:
    """``movie_id, title, genre``: one row per film and distinct wanted genre it lists."""
    matched = F.array_intersect(genre_pieces("genres"), _wanted_array(wanted))
    return wanted_films(movies, wanted).select("movie_id", "title", F.explode(matched).alias("genre"))


def film_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per film: number of rating rows (all of them) and mean of non-null ratings."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating")
    )


def movie_stats(movies: DataFrame, ratings: DataFrame, wanted: Sequence[str] = WANTED_GENRES) -> DataFrame:
    """``movie_id, title, genre, avg_rating, rating_count`` for rated films in wanted genres."""
    return explode_genres(movies, wanted).join(film_rating_stats(ratings), "movie_id", "inner").select(
        "movie_id", "title", "genre", "avg_rating", "rating_count"
    )


def leaderboard(stats: DataFrame, board: str, n: int = 10, min_count: int = 10) -> DataFrame:
    """One of the four per-genre boards, ``rank`` 1..n within each genre, ties by film id."""
    rounded = F.round("avg_rating", 6)
    if board == "most_rated":
        rows, order = stats, [F.desc("rating_count"), F.asc("movie_id")]
    elif board == "least_rated":
        rows, order = stats.where(F.col("rating_count") >= min_count), [F.asc("rating_count"), F.asc("movie_id")]
    elif board == "best_rated":
        rows = stats.where((F.col("rating_count") >= min_count) & F.col("avg_rating").isNotNull())
        order = [rounded.desc(), F.asc("movie_id")]
    elif board == "worst_rated":
        rows = stats.where((F.col("rating_count") >= min_count) & F.col("avg_rating").isNotNull())
        order = [rounded.asc(), F.asc("movie_id")]
    else:
        raise ValueError(f"unknown board {board!r}")
    ranked = top_n_per_group(rows, ["genre"], order, n)
    return ranked.select("genre", F.col("rank").cast("int"), "movie_id", "title", "rating_count", "avg_rating")


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "movie_ratings")


def genre_explode(spark: SparkSession, data_dir: str, wanted: Sequence[str] = WANTED_GENRES) -> DataFrame:
    """One row per film and wanted genre."""
    return explode_genres(read_table(spark, data_dir, "movies"), wanted)


def genre_counts(spark: SparkSession, data_dir: str, wanted: Sequence[str] = WANTED_GENRES) -> DataFrame:
    """Films per wanted genre, rated or not."""
    return (
        explode_genres(read_table(spark, data_dir, "movies"), wanted)
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("film_count"))
    )


def genre_movie_stats(spark: SparkSession, data_dir: str, wanted: Sequence[str] = WANTED_GENRES) -> DataFrame:
    """Mean and number of ratings per film and wanted genre."""
    movies, ratings = _inputs(spark, data_dir)
    return movie_stats(movies, ratings, wanted)


def _board_job(spark: SparkSession, data_dir: str, board: str, n: int, min_count: int, with_avg: bool) -> DataFrame:
    movies, ratings = _inputs(spark, data_dir)
    out = leaderboard(movie_stats(movies, ratings), board, n, min_count)
    cols = ["genre", "rank", "movie_id", "title", "rating_count"] + (["avg_rating"] if with_avg else [])
    return out.select(*cols)


def genre_most_rated(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most-rated films per wanted genre."""
    return _board_job(spark, data_dir, "most_rated", n, 0, False)


def genre_least_rated(spark: SparkSession, data_dir: str, n: int = 10, min_count: int = 10) -> DataFrame:
    """The ``n`` least-rated films per genre among films with at least ``min_count`` ratings."""
    return _board_job(spark, data_dir, "least_rated", n, min_count, False)


def genre_best_rated(spark: SparkSession, data_dir: str, n: int = 10, min_count: int = 10) -> DataFrame:
    """The ``n`` highest mean-rated films per genre among films with at least ``min_count`` ratings."""
    return _board_job(spark, data_dir, "best_rated", n, min_count, True)


def genre_worst_rated(spark: SparkSession, data_dir: str, n: int = 10, min_count: int = 10) -> DataFrame:
    """The ``n`` lowest mean-rated films per genre among films with at least ``min_count`` ratings."""
    return _board_job(spark, data_dir, "worst_rated", n, min_count, True)


def genre_leaderboards(
    spark: SparkSession, data_dir: str, n: int = 10, min_count: int = 10, output_dir: str | None = None
) -> DataFrame:
    """The genre report: films per genre and all four boards, written and returned together.

    Film statistics are staged once and the four boards read the staged copy.
    """
    out = output_dir or scratch_path(spark, "genre_leaderboards")
    movies, ratings = _inputs(spark, data_dir)
    write_table(explode_genres(movies).groupBy("genre").agg(F.count(F.lit(1)).alias("film_count")), f"{out}/genre_counts")
    stats = write_table(movie_stats(movies, ratings), f"{out}/movie_stats")
    boards = None
    for board in BOARDS:
        rows = leaderboard(stats, board, n, 0 if board == "most_rated" else min_count)
        if board in ("most_rated", "least_rated"):
            rows = rows.withColumn("avg_rating", F.lit(None).cast("double"))
        rows = rows.select(F.lit(board).alias("board"), "genre", "rank", "movie_id", "title", "rating_count", "avg_rating")
        boards = rows if boards is None else boards.unionByName(rows)
    return write_table(boards, f"{out}/boards")


def user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating row with the number of rating rows of its user.

    Counted with a partial aggregate and joined back, so a very active user is
    pre-counted on every task instead of being gathered into one window partition.
    """
    ratings = read_table(spark, data_dir, "movie_ratings")
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("user_ratings"))
    return ratings.join(counts, "user_id", "inner").select(
        "user_id", "movie_id", "rating", F.col("rated_at").cast("timestamp").alias("rated_at"), "user_ratings"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Films and wanted genres, one row per film and distinct wanted genre.
GENRE_EXPLODE_SQL = """
SELECT DISTINCT movie_id, title, g AS genre
FROM (SELECT movie_id, title, unnest(string_split(genres, '|')) AS g FROM movies)
WHERE g IN ('Animation', 'Romance', 'Documentary')
"""

GENRE_COUNTS_SQL = f"""
SELECT genre, CAST(count(*) AS BIGINT) AS film_count
FROM ({GENRE_EXPLODE_SQL}) e
GROUP BY genre
"""

GENRE_MOVIE_STATS_SQL = f"""
SELECT e.movie_id, e.title, e.genre, s.avg_rating, s.rating_count
FROM ({GENRE_EXPLODE_SQL}) e
JOIN (SELECT movie_id, CAST(count(*) AS BIGINT) AS rating_count, avg(rating) AS avg_rating
      FROM movie_ratings GROUP BY movie_id) s USING (movie_id)
"""


def _board_sql(where: str, order: str, with_avg: bool) -> str:
    avg = ", avg_rating" if with_avg else ""
    return f"""
SELECT genre, CAST(rn AS INTEGER) AS "rank", movie_id, title, rating_count{avg}
FROM (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY {order}) AS rn
      FROM ({GENRE_MOVIE_STATS_SQL}) s WHERE {where}) t
WHERE rn <= 10
"""


GENRE_MOST_RATED_SQL = _board_sql("TRUE", "rating_count DESC, movie_id", False)
GENRE_LEAST_RATED_SQL = _board_sql("rating_count >= 10", "rating_count ASC, movie_id", False)
GENRE_BEST_RATED_SQL = _board_sql(
    "rating_count >= 10 AND avg_rating IS NOT NULL", "round(avg_rating, 6) DESC, movie_id", True
)
GENRE_WORST_RATED_SQL = _board_sql(
    "rating_count >= 10 AND avg_rating IS NOT NULL", "round(avg_rating, 6) ASC, movie_id", True
)

USER_RATING_COUNTS_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       CAST(count(*) OVER (PARTITION BY user_id) AS BIGINT) AS user_ratings
FROM movie_ratings
"""
