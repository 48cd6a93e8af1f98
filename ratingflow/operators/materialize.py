"""Writing an intermediate result once and reading it back.

Used where a result feeds several outputs (a file sink plus the returned rows):
the plan runs once, and the read-back has no lineage to recompute after an
executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratingflow.session import scratch_path


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (which must not exist) and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint root and read it back."""
    return write_table(df, scratch_path(df.sparkSession, name))
