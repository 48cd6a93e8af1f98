"""Top-n rows per group and overall.

Per-group limits are written as ``row_number() <= n`` so Spark inserts a partial
``WindowGroupLimit`` before the shuffle: each task forwards at most ``n`` rows per
group, so a huge group never travels whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group under ``order_cols`` (make them a total order)."""
    w = Window.partitionBy(*group_cols).orderBy(*_cols(order_cols))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))


def top_k(df: DataFrame, order_cols: Sequence[Column | str], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k (``TakeOrderedAndProject``, then k rows ranked)."""
    order = _cols(order_cols)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
