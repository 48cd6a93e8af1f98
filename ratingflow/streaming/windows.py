"""Sliding-window counts from panes.

A pane is as long as the slide, and every window consists of whole panes. Each row is
counted once, in its pane, and only the pane counts are then added up per window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seconds(interval: str) -> int:
    """The length of an interval such as ``"30 seconds"``."""
    number, unit = interval.split()
    if unit.rstrip("s") != "second":
        raise ValueError(f"an interval in seconds is needed, not {interval!r}")
    return int(number)


def windows_from_panes(panes: DataFrame, keys: Sequence[str], count_col: str, length: str, slide: str) -> DataFrame:
    """``window_start, window_end, *keys, count_col`` from counts per tumbling window of length ``slide``."""
    size, step = seconds(length), seconds(slide)
    if size % step:
        raise ValueError("the window's length must be a multiple of its slide")
    starts = F.transform(F.sequence(F.lit(0), F.lit(size - step), F.lit(step)), lambda s: F.col("window_start") - F.make_dt_interval(secs=s))
    start = F.col("window_start")
    return (
        panes.select(F.explode(starts).alias("window_start"), *keys, count_col)
        .groupBy("window_start", *keys)
        .agg(F.sum(count_col).alias(count_col))
        .select(start, (start + F.make_dt_interval(secs=F.lit(size))).alias("window_end"), *keys, count_col)
    )
