"""Numeric points from text files with comma-separated fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.json import plain_number


def point_lines(spark: SparkSession, source: str, fields: int, labelled: bool) -> DataFrame:
    """``features``, ``label`` and ``bad_line`` for every line that is not a header (one that starts with ``X``).

    A good line has exactly ``fields`` finite numbers; with ``labelled``, the last one is the
    label. Other lines come back as ``bad_line``, with the other two columns null.
    """
    lines = spark.read.text(source).where(~F.startswith("value", F.lit("X")))
    numbers = F.transform(F.split("value", ",", -1), plain_number)
    finite = F.forall("numbers", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    good = (F.size("numbers") == fields) & finite
    features = F.slice("numbers", 1, fields - 1) if labelled else F.col("numbers")
    label = F.get("numbers", F.lit(fields - 1)) if labelled else F.lit(None).cast("double")
    return lines.select("value", numbers.alias("numbers")).select(
        F.when(good, features).alias("features"), F.when(good, label).alias("label"), F.when(~good, F.col("value")).alias("bad_line")
    )
