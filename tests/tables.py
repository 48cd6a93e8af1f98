"""Writing small literal tables into a data folder the jobs can read."""

from __future__ import annotations

import os


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write each ``name -> (rows, ddl)`` as ``folder/name.parquet`` and return ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


REVIEW_DDL = "line_id long, source_file string, line string"
META_DDL = "line_id long, line string"
MOVIES_DDL = "movie_id long, title string, genres string"
RATINGS_DDL = "user_id long, movie_id long, rating double, rated_at timestamp"
FEED_DDL = "delivery_id long, topic_partition int, offset long, received_at timestamp, payload string"
WATCH_DDL = "author_id string, screen_name string, added_at timestamp"
