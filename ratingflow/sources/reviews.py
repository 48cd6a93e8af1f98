"""Validated reading of the product-review dump (one JSON object per line).

Each line is classified ``CORRECT``, ``MISSING_VALUE`` or ``INVALID_JSON``:

* ``INVALID_JSON``: not one JSON object (blank, truncated, ``null``, an array), or
  ``overall`` present but not a number or a numeric string;
* ``MISSING_VALUE``: an object whose ``asin`` or ``overall`` is absent or null;
* ``CORRECT``: everything else. Only these lines carry a rating.

Quoting is lenient: single-quoted strings and bare field names are accepted.
All fields are read as strings first, so a number written as ``"4.0"`` still
counts, and the numeric value comes from ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ratingflow.functions.json import is_object, parse_once, plain_number

CORRECT = "CORRECT"
MISSING_VALUE = "MISSING_VALUE"
INVALID_JSON = "INVALID_JSON"
STATUSES = (CORRECT, MISSING_VALUE, INVALID_JSON)

REVIEW_FIELDS = StructType(
    [
        StructField("reviewerID", StringType()),
        StructField("asin", StringType()),
        StructField("reviewerName", StringType()),
        StructField("reviewText", StringType()),
        StructField("overall", StringType()),
        StructField("summary", StringType()),
        StructField("unixReviewTime", StringType()),
        StructField("reviewTime", StringType()),
    ]
)


# Fields every classification needs; the others are parsed only when asked for.
_STATUS_FIELDS = ("asin", "overall")


def _schema(fields: tuple[str, ...] | None) -> StructType:
    if fields is None:
        return REVIEW_FIELDS
    wanted = set(fields) | set(_STATUS_FIELDS)
    return StructType([f for f in REVIEW_FIELDS.fields if f.name in wanted])


def parse_review_lines(lines: DataFrame, line_col: str = "line", fields: tuple[str, ...] | None = None) -> DataFrame:
    """Classify every line and extract typed fields.

    Returns the input columns (minus the raw line) plus ``status, asin,
    reviewer_id, overall, review_text, summary, review_time, is_object``.
    ``is_object`` says whether the line parsed as an object whatever its status,
    which the text-only jobs need. ``fields`` limits the JSON fields parsed (the
    others come back null); ``asin`` and ``overall`` are always parsed.
    """
    schema = _schema(fields)
    obj = is_object(F.col("p"))
    rating = plain_number(F.col("p.overall"))
    status = (
        F.when(~obj, F.lit(INVALID_JSON))
        .when(F.col("p.asin").isNull() | F.col("p.overall").isNull(), F.lit(MISSING_VALUE))
        .when(rating.isNull(), F.lit(INVALID_JSON))
        .otherwise(F.lit(CORRECT))
    )
    keep = [c for c in lines.columns if c != line_col]
    valid = F.col("status") != F.lit(INVALID_JSON)
    names = set(schema.fieldNames())

    def field(name: str):
        return F.col(f"p.{name}") if name in names else F.lit(None).cast("string")

    seconds = field("unixReviewTime").try_cast("bigint")
    return (
        parse_once(lines, F.col(line_col), schema)
        .drop(line_col)
        .withColumn("is_object", obj)
        .withColumn("status", status)
        .select(
            *keep,
            "status",
            F.when(valid, field("asin")).alias("asin"),
            F.when(valid, field("reviewerID")).alias("reviewer_id"),
            F.when(F.col("status") == F.lit(CORRECT), rating).alias("overall"),
            F.when(valid, field("reviewText")).alias("review_text"),
            F.when(valid, field("summary")).alias("summary"),
            F.when(valid, F.timestamp_seconds(seconds)).alias("review_time"),
            F.when(F.col("is_object"), field("reviewText")).alias("object_text"),
            "is_object",
        )
    )


def correct_reviews(lines: DataFrame) -> DataFrame:
    """Only ``CORRECT`` lines: ``line_id, source_file, asin, reviewer_id, overall, summary``."""
    parsed = parse_review_lines(lines, fields=("reviewerID", "summary"))
    cols = [c for c in ("line_id", "source_file") if c in lines.columns]
    return parsed.where(F.col("status") == F.lit(CORRECT)).select(
        *cols, "asin", "reviewer_id", "overall", "summary"
    )


def review_texts(lines: DataFrame) -> DataFrame:
    """``line_id, review_text`` of every line that is a JSON object with a string ``reviewText``."""
    parsed = parse_review_lines(lines, fields=("reviewText",))
    return parsed.where(F.col("object_text").isNotNull()).select(
        "line_id", F.col("object_text").alias("review_text")
    )


def status_counts(parsed: DataFrame) -> DataFrame:
    """Lines per status, all three statuses present (0 when none)."""
    counts = parsed.groupBy("status").agg(F.count(F.lit(1)).alias("line_count"))
    spark = parsed.sparkSession
    all_statuses = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    return all_statuses.join(counts, "status", "left").select(
        "status", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count")
    )
