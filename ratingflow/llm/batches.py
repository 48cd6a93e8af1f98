"""Batch sizes for steps that send whole texts to Python, and words of long texts in parts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_BATCH = 500
SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
PART_BYTES = 1 << 22


def limit_text_batches(spark: SparkSession) -> None:
    """Lower the session's rows per Arrow batch to ``ROWS_PER_BATCH``, unless it is lower already.

    Spark's default of 10,000 rows suits numbers; with long texts, such batches take
    hundreds of megabytes in each task.
    """
    rows = int(spark.conf.get(SETTING))
    if rows <= 0 or rows > ROWS_PER_BATCH:
        spark.conf.set(SETTING, str(ROWS_PER_BATCH))


@contextmanager
def text_batches(spark: SparkSession) -> Iterator[None]:
    """Small Arrow batches for the jobs that run inside the ``with`` block, and the old setting after it."""
    before = spark.conf.get(SETTING)
    limit_text_batches(spark)
    try:
        yield
    finally:
        spark.conf.set(SETTING, before)


def words_in_parts(text: bytes, table: bytes, part_bytes: int = PART_BYTES) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, a few megabytes of it at a time.

    ``table`` maps every byte to what it counts as; a space separates words.
    """
    start = 0
    while start < len(text):
        part = text[start : start + part_bytes].translate(table)
        end = len(part) if start + part_bytes >= len(text) else part.rfind(b" ") + 1
        while not end:  # a word longer than the part
            more = text[start + len(part) : start + len(part) + part_bytes].translate(table)
            cut = more.find(b" ") + 1
            end = len(part) + cut if cut or not more else 0
            part += more
        yield part[:end].split()
        start += end
