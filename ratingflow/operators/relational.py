"""Joins beyond the built-ins: cogroup and reconcile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cogroup(left: DataFrame, right: DataFrame, key: str, left_list: str, right_list: str) -> DataFrame:
    """One row per key on either side with both (already aggregated) lists; a missing side is empty."""
    joined = left.join(right, key, "full")
    return joined.select(
        key,
        F.coalesce(F.col(left_list), F.array().cast(left.schema[left_list].dataType)).alias(left_list),
        F.coalesce(F.col(right_list), F.array().cast(right.schema[right_list].dataType)).alias(right_list),
    )


def reconcile(
    left: DataFrame,
    right: DataFrame,
    key: str,
    both: str = "MATCHED",
    left_only: str = "NO_TITLE",
    right_only: str = "NO_RATING",
) -> DataFrame:
    """Full outer join of two one-row-per-key tables with a ``status`` column."""
    l = left.withColumn("_in_left", F.lit(True))
    r = right.withColumn("_in_right", F.lit(True))
    j = l.join(r, key, "full")
    status = (
        F.when(F.col("_in_left").isNotNull() & F.col("_in_right").isNotNull(), F.lit(both))
        .when(F.col("_in_left").isNotNull(), F.lit(left_only))
        .otherwise(F.lit(right_only))
    )
    return j.withColumn("status", status).drop("_in_left", "_in_right")
