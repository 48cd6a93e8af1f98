"""Jobs give the same results on imported raw files as on ready tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ratingflow.plans import products
from ratingflow.sources.imports import import_lines, import_movie_ratings, import_movies
from ratingflow.sources.tables import read_table


def test_product_search_on_text_files(spark, sf0001, tmp_dir):
    for name in ("review_lines", "product_meta_lines"):
        table = read_table(spark, sf0001, name)
        table.repartition(3).select("line").write.text(f"{tmp_dir}/raw/{name}")
        lines = import_lines(spark, f"{tmp_dir}/raw/{name}", tmp_dir, name)
        assert lines.select("line_id").distinct().count() == lines.count() == table.count()
    expected = products.product_search(spark, sf0001).collect()
    assert expected and sorted(products.product_search(spark, tmp_dir).collect()) == sorted(expected)


def test_film_csv_files(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "movies.csv"), "w") as file:
        file.write('movieId,title,genres\n1,"Up, ""and"" away (1999)",Drama|War\n2,Plain,(no genres listed)\n')
    with open(os.path.join(tmp_dir, "ratings.csv"), "w") as file:
        file.write("userId,movieId,rating,timestamp\n7,1,4.5,0\n7,2,,86400\n")
    films = import_movies(spark, f"{tmp_dir}/movies.csv", tmp_dir)
    assert sorted(map(tuple, films.collect())) == [(1, 'Up, "and" away (1999)', "Drama|War"), (2, "Plain", "(no genres listed)")]
    ratings = import_movie_ratings(spark, f"{tmp_dir}/ratings.csv", tmp_dir)
    got = sorted(map(tuple, ratings.withColumn("rated_at", F.unix_timestamp("rated_at")).collect()))
    assert got == [(7, 1, 4.5, 0), (7, 2, None, 86400)]
