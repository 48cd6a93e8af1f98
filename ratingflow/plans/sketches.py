"""Approximate figures per product, kept as small states that can be merged.

A state holds a HyperLogLog sketch of the reviewers and a KLL sketch of the text lengths.
Its size is bounded however many reviews it covers, and states of the same product merge
in any order, so new dump files are added without reading old ones again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators.materialize import write_table
from ratingflow.session import scratch_path
from ratingflow.sources.reviews import CORRECT, parse_review_lines
from ratingflow.sources.tables import read_table

# 2^12 registers: the count of reviewers is within about 5% in 99.7% of all cases.
REVIEWER_BITS = 12


def review_states(reviews: DataFrame, keys: list[str]) -> DataFrame:
    """A state (``reviewers``, ``lengths``) for every combination of ``keys``."""
    length = F.char_length("review_text").cast("long")
    return reviews.groupBy(*keys).agg(
        F.hll_sketch_agg("reviewer_id", REVIEWER_BITS).alias("reviewers"), F.kll_sketch_agg_bigint(length).alias("lengths")
    )


def merge_review_states(states: DataFrame, key: str = "asin") -> DataFrame:
    """One state per product from any number of states."""
    return states.groupBy(key).agg(F.hll_union_agg("reviewers").alias("reviewers"), F.kll_merge_agg_bigint("lengths").alias("lengths"))


def review_figures(states: DataFrame, key: str = "asin") -> DataFrame:
    """``reviewer_count`` and ``median_length`` (null without any text) from each state."""
    median = F.when(F.kll_sketch_get_n_bigint("lengths") > 0, F.kll_sketch_get_quantile_bigint("lengths", F.lit(0.5)))
    return states.select(key, F.hll_sketch_estimate("reviewers").alias("reviewer_count"), median.cast("double").alias("median_length"))


def add_review_files(saved: DataFrame | None, reviews: DataFrame, path: str) -> DataFrame:
    """Add the reviews of new dump files to the ``saved`` states and write the result to ``path/merged``.

    The states of each new file are kept in ``path/files``.
    """
    new = write_table(review_states(reviews, ["source_file", "asin"]), f"{path}/files").drop("source_file")
    return write_table(merge_review_states(saved.unionByName(new) if saved else new), f"{path}/merged")


def product_review_sketch_merge(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Approximate number of reviewers and median review length of each product.

    One half of the dump files is summarised first, and the other half is then merged into
    the saved states, as a refresh with new files does.
    """
    out = output_dir or scratch_path(spark, "product_review_sketches")
    parsed = parse_review_lines(read_table(spark, data_dir, "review_lines"), fields=("reviewerID", "reviewText"))
    reviews = parsed.where(F.col("status") == CORRECT).select("source_file", "asin", "reviewer_id", "review_text")
    late = F.pmod(F.xxhash64("source_file"), F.lit(2)) == 1
    saved = add_review_files(None, reviews.where(~late), f"{out}/first")
    return review_figures(add_review_files(saved, reviews.where(late), f"{out}/second"))
