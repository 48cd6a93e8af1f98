"""Reproducible sampling and splitting keyed by row identity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.random import poisson_count, uniform


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, keys: Sequence[str | Column]) -> DataFrame:
    """Keep each row with probability ``fraction``; a larger fraction keeps a superset."""
    return df.where(uniform(seed, *keys) < F.lit(float(fraction)))


def poisson_sample(df: DataFrame, fraction: float, seed: int, keys: Sequence[str | Column], copy_col: str = "copy") -> DataFrame:
    """Repeat each row Poisson(``fraction``) times; ``copy_col`` numbers the copies 1..k."""
    k = poisson_count(uniform(seed, *keys), fraction)
    return (
        df.withColumn("_k", k)
        .where(F.col("_k") > 0)
        .withColumn(copy_col, F.explode(F.sequence(F.lit(1), F.col("_k"))))
        .drop("_k")
    )


def exact_sample(df: DataFrame, n: int, seed: int, keys: Sequence[str | Column]) -> DataFrame:
    """Exactly ``min(n, count)`` distinct rows, uniform without replacement.

    Orders by the row's hash draw (ties by key) and keeps the first ``n``: each task
    keeps its own best ``n``, so only ``n`` rows per task reach the final merge.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return df.orderBy(uniform(seed, *keys), *key_cols).limit(int(n))


def split_by_weights(
    df: DataFrame, weights: Sequence[float], seed: int, keys: Sequence[str | Column], names: Sequence[str], out: str = "split"
) -> DataFrame:
    """Label each row with one of ``names``; the share of each follows ``weights``."""
    total = float(sum(weights))
    u = uniform(seed, *keys)
    bounds = []
    acc = 0.0
    for w in weights:
        acc += w / total
        bounds.append(acc)
    label = F.lit(names[-1])
    for name, bound in reversed(list(zip(names[:-1], bounds[:-1]))):
        label = F.when(u < F.lit(bound), F.lit(name)).otherwise(label)
    return df.withColumn(out, label)
