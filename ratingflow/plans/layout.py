"""How review lines lie in partitions, and an archive of reviews in sorted files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators.materialize import write_table
from ratingflow.session import checkpoint_root, scratch_path
from ratingflow.sources.reviews import CORRECT, parse_review_lines
from ratingflow.sources.tables import read_table

ARCHIVE_COLUMNS = ("line_id", "asin", "reviewer_id", "overall", "review_text", "summary", "review_time")


def partition_profile(rows: DataFrame, key: str, layout: str) -> DataFrame:
    """``layout, partition, row_count`` and the number of different keys (null is one) for every partition with rows."""
    keys = F.count_distinct(key) + F.max(F.col(key).isNull().cast("int"))
    return (
        rows.select(key, F.spark_partition_id().alias("partition"))
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("row_count"), keys.alias(f"{key}_count"))
        .select(F.lit(layout).alias("layout"), "*")
    )


def review_partition_profile(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Review lines and products per partition: as read, merged into ``n`` partitions, and regrouped by product.

    Merging moves no rows but may leave partitions uneven. Regrouping puts each product into
    one partition, at the price of a shuffle, and a product with most reviews fills its own.

    Lines are read and parsed in their original partitions only. A checkpoint keeps these with
    the product ids alone, so that merged partitions needn't read whole lines in a few tasks.
    """
    checkpoint_root(spark)
    lines = parse_review_lines(read_table(spark, data_dir, "review_lines").select("line"), fields=()).select("asin").checkpoint()
    return (
        partition_profile(lines, "asin", "original")
        .unionByName(partition_profile(lines.coalesce(n), "asin", "coalesced"))
        .unionByName(partition_profile(lines.repartition(n, "asin"), "asin", "by_asin"))
    )


def write_sorted_archive(reviews: DataFrame, path: str, files: int) -> DataFrame:
    """Write reviews to at most ``files`` files, sorted by product, time and line within and across them.

    ``path/reviews`` holds the files and ``path/files`` the first and last key of each. A
    product with very many reviews spans several files, so all are about equally large.
    """
    order = [F.asc("asin"), F.asc_nulls_first("review_time"), F.asc("line_id")]
    dealt = reviews.repartitionByRange(files, *order).sortWithinPartitions(*order)
    # Partitions may be empty, so files get their numbers from the order of their first keys.
    archive = write_table(dealt.withColumn("part", F.spark_partition_id()), f"{path}/reviews")
    key = F.struct("asin", "review_time", "line_id")
    listed = archive.groupBy("part", F.col("_metadata.file_name").alias("file_name")).agg(
        F.min(key).alias("first"), F.max(key).alias("last"), F.count(F.lit(1)).alias("reviews")
    )
    return write_table(listed, f"{path}/files")


def read_sorted_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived reviews with the number of their file, from 0."""
    # One row for each file.
    parts = [r["part"] for r in spark.read.parquet(f"{path}/files").select("part").orderBy("part").collect()]
    number = F.array_position(F.array(*[F.lit(p) for p in parts]), F.col("part")) - 1 if parts else F.lit(0)
    return spark.read.parquet(f"{path}/reviews").withColumn("file_no", number.cast("int")).drop("part")


def archived_product(spark: SparkSession, path: str, asin: str) -> DataFrame:
    """One product's archived reviews, read only from the files whose range of keys includes it."""
    holds = (F.col("first.asin") <= asin) & (F.col("last.asin") >= asin)
    names = [r["file_name"] for r in spark.read.parquet(f"{path}/files").where(holds).collect()]
    reviews = spark.read.schema(spark.read.parquet(f"{path}/reviews").schema).parquet(*[f"{path}/reviews/{n}" for n in names]) if names else None
    if reviews is None:
        reviews = spark.read.parquet(f"{path}/reviews").limit(0)
    return reviews.where(F.col("asin") == asin).drop("part")


def review_sorted_archive(spark: SparkSession, data_dir: str, n: int = 32, output_dir: str | None = None) -> DataFrame:
    """All valid reviews, archived in at most ``n`` sorted files and read back with their file's number."""
    out = output_dir or scratch_path(spark, "review_sorted_archive")
    parsed = parse_review_lines(read_table(spark, data_dir, "review_lines").select("line_id", "line"))
    write_sorted_archive(parsed.where(F.col("status") == CORRECT).select(*ARCHIVE_COLUMNS), out, n)
    return read_sorted_archive(spark, out).select(ARCHIVE_COLUMNS[0], "file_no", *ARCHIVE_COLUMNS[1:])
