"""Turning raw dump files and Kafka messages into the tables that the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingflow.operators.materialize import write_table
from ratingflow.sources.files import read_csv_by_header
from ratingflow.sources.tables import table_path

# Offsets take the lower 44 bits of a delivery's id, the partition number the ones above.
OFFSET_BITS = 44


def import_lines(spark: SparkSession, source: str, data_dir: str, name: str) -> DataFrame:
    """Write the lines of the text or JSON-lines files under ``source`` as table ``name``.

    Columns: ``line_id``, ``source_file`` and ``line``. Ids are unique and, as they are
    written once, never change; they have gaps. Fails if the table exists.
    """
    lines = spark.read.text(source).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("value").alias("line"),
    )
    return write_table(lines, table_path(data_dir, name))


def import_movies(spark: SparkSession, source: str, data_dir: str) -> DataFrame:
    """Write the film catalogue (CSV with ``movieId,title,genres``) as table ``movies``."""
    films = read_csv_by_header(spark, source, {"movieId": "long", "title": "string", "genres": "string"})
    return write_table(films.withColumnRenamed("movieId", "movie_id"), table_path(data_dir, "movies"))


def import_movie_ratings(spark: SparkSession, source: str, data_dir: str) -> DataFrame:
    """Write ratings (CSV with ``userId,movieId,rating,timestamp`` in epoch seconds) as table ``movie_ratings``."""
    columns = {"userId": "long", "movieId": "long", "rating": "double", "timestamp": "long"}
    ratings = read_csv_by_header(spark, source, columns).select(
        F.col("userId").alias("user_id"),
        F.col("movieId").alias("movie_id"),
        "rating",
        F.timestamp_seconds("timestamp").alias("rated_at"),
    )
    return write_table(ratings, table_path(data_dir, "movie_ratings"))


def kafka_feed(messages: DataFrame) -> DataFrame:
    """Messages of one Kafka topic (a table or a stream) with the columns of the post feed."""
    partition = F.col("partition").cast("long")
    return messages.select(
        (F.call_function("shiftleft", partition, F.lit(OFFSET_BITS)) + F.col("offset")).alias("delivery_id"),
        F.col("partition").alias("topic_partition"),
        "offset",
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def subscribe(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """The messages of a Kafka topic from its first one on, as a stream.

    ``servers`` lists addresses as ``host:port,...``. The Kafka connector must be on the class path.
    """
    settings = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "earliest", **options}
    return spark.readStream.format("kafka").options(**settings).load()


def socket_lines(spark: SparkSession, host: str, port: int = 9999) -> DataFrame:
    """The text lines that a socket sends, as a stream with the column ``value``."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def store_feed(messages: DataFrame, data_dir: str, checkpoint: str) -> StreamingQuery:
    """Append the Kafka messages available now to table ``post_stream``, which the stream jobs read file by file.

    ``messages`` is a stream such as ``subscribe`` returns. Started
    again with the same ``checkpoint``, it goes on after the last message stored.
    """
    return (
        kafka_feed(messages)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table_path(data_dir, "post_stream"))
    )
