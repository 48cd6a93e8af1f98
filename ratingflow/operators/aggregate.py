"""Keyed aggregations: mergeable mean states, sorted value lists, ordered concatenation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mean_state(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Partial state ``(rating_sum, review_count)`` per key: mergeable by addition."""
    return df.groupBy(*keys).agg(
        F.sum(value).alias("rating_sum"), F.count(F.col(value)).alias("review_count")
    )


def merge_states(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge any number of partial states per key and attach the mean."""
    return (
        states.groupBy(*keys)
        .agg(F.sum("rating_sum").alias("rating_sum"), F.sum("review_count").alias("review_count"))
        .withColumn("avg_rating", F.try_divide(F.col("rating_sum"), F.col("review_count")))
    )


def sorted_value_list(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """All values of ``value`` per key as one ascending list, repeats kept.

    Built from ``(key, value, copies)`` counts, so only distinct values per key are
    shuffled; a key with millions of rows but few distinct values costs little
    until the final list is expanded.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_copies"))
    pairs = F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_copies").alias("n"))))
    expanded = F.flatten(F.transform(pairs, lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))
    return counted.groupBy(*keys).agg(expanded.alias(out))


def ordered_concat(
    df: DataFrame, keys: Sequence[str], value: str, order: str, out: str, sep: str = " ", prefix: str = ""
) -> DataFrame:
    """Values per key joined by ``sep`` in ascending ``order``, after ``prefix`` once (if not empty)."""
    items = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    joined = F.array_join(F.transform(items, lambda x: x["v"]), sep)
    if prefix:
        joined = F.concat(F.lit(prefix + sep), joined)
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(joined.alias(out))


def fold_total(df: DataFrame, value: str, start_sum: float = 0.0, start_count: int = 0) -> DataFrame:
    """One row: ``start_sum + sum``, ``start_count + count`` and the plain mean.

    The start values are applied once, after the distributed reduction, so the
    result does not depend on how many partitions the data has.
    """
    return df.agg(
        (F.lit(float(start_sum)) + F.coalesce(F.sum(value), F.lit(0.0))).alias("rating_sum"),
        (F.lit(int(start_count)) + F.count(F.col(value))).cast("bigint").alias("review_count"),
        F.avg(value).alias("avg_rating"),
    )
