"""Reading raw post payloads (JSON) from the post feed with a fixed schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from ratingflow.functions.json import STRICT_OPTIONS, is_object, parse_once

# Scalars the jobs do not compute with are read as strings, so an unexpected
# number or string in them cannot turn a whole payload into a broken record.
_USER = StructType(
    [
        StructField("id", StringType()),
        StructField("id_str", StringType()),
        StructField("screen_name", StringType()),
        StructField("followers_count", StringType()),
    ]
)
_NESTED_POST = StructType(
    [
        StructField("id_str", StringType()),
        StructField("text", StringType()),
        StructField("user", StructType([StructField("id_str", StringType()), StructField("screen_name", StringType())])),
    ]
)
POST_SCHEMA = StructType(
    [
        StructField("created_at", StringType()),
        StructField("id_str", StringType()),
        StructField("text", StringType()),
        StructField("truncated", StringType()),
        StructField("user", _USER),
        StructField(
            "coordinates",
            StructType([StructField("type", StringType()), StructField("coordinates", ArrayType(DoubleType()))]),
        ),
        StructField("lang", StringType()),
        StructField("timestamp_ms", StringType()),
        StructField("extended_tweet", StructType([StructField("full_text", StringType())])),
        StructField("retweeted_status", _NESTED_POST),
        StructField("quoted_status", _NESTED_POST),
        StructField("in_reply_to_screen_name", StringType()),
        StructField("delete", StringType()),
        StructField("limit", StringType()),
    ]
)

# Post creation times look like "Mon Mar 02 10:00:00 +0000 2026"; the offset is honoured.
# Spark parses no day-of-week names, so the leading "Mon " is dropped first.
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def parse_created_at(text: Column) -> Column:
    """UTC timestamp of a post's ``created_at`` text; null when it does not parse."""
    return F.try_to_timestamp(F.regexp_replace(text, r"^[A-Za-z]{3} ", ""), F.lit(CREATED_AT_FORMAT))


def parse_payloads(feed: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Feed rows plus ``p`` (the parsed payload struct) and ``is_object``."""
    parsed = parse_once(feed, F.col(payload_col), POST_SCHEMA, options=STRICT_OPTIONS).drop(payload_col)
    return parsed.withColumn("is_object", is_object(F.col("p")))


def post_text(p: Column) -> Column:
    """The long text when present, else the short text (case and characters kept)."""
    return F.coalesce(p["extended_tweet"]["full_text"], p["text"])


def objects(feed: DataFrame) -> DataFrame:
    """Parsed payloads that are JSON objects, with the preferred ``text``."""
    return parse_payloads(feed).where(F.col("is_object")).withColumn("text", post_text(F.col("p")))


def reposts(feed: DataFrame, kind: str) -> DataFrame:
    """Retweets (``kind='retweet'``) or quotes (``'quote'``) with a tab-joined payload.

    ``original_id`` and ``original_author`` come from the nested post; ``text`` is
    the reposting post's own (long text preferred).
    """
    nested = {"retweet": "retweeted_status", "quote": "quoted_status"}[kind]
    rows = objects(feed).where(F.col(f"p.{nested}").isNotNull())
    oid = F.col(f"p.{nested}.id_str")
    author = F.col(f"p.{nested}.user.screen_name")
    return rows.select(
        "delivery_id",
        oid.alias("original_id"),
        author.alias("original_author"),
        F.col("text"),
        F.concat_ws("\t", F.coalesce(oid, F.lit("")), F.coalesce(author, F.lit("")), F.coalesce(F.col("text"), F.lit(""))).alias("payload"),
    )


def post_records(feed: DataFrame) -> DataFrame:
    """One row per delivered post (object with ``user`` and ``id_str``) in the posts-table shape."""
    rows = parse_payloads(feed).where(
        F.col("is_object") & F.col("p.user").isNotNull() & F.col("p.id_str").isNotNull()
    )
    p = F.col("p")
    kind = (
        F.when(p["retweeted_status"].isNotNull(), F.lit("retweet"))
        .when(p["quoted_status"].isNotNull(), F.lit("quote"))
        .otherwise(F.lit("post"))
    )
    coords = p["coordinates"]["coordinates"]
    return rows.select(
        "delivery_id",
        p["id_str"].alias("post_id"),
        p["user"]["id_str"].alias("author_id"),
        p["user"]["screen_name"].alias("screen_name"),
        parse_created_at(p["created_at"]).alias("created_at"),
        F.col("received_at").cast("timestamp").alias("received_at"),
        post_text(p).alias("full_text"),
        kind.alias("kind"),
        F.when(p["retweeted_status"].isNotNull(), p["retweeted_status"]["id_str"])
        .when(p["quoted_status"].isNotNull(), p["quoted_status"]["id_str"])
        .alias("original_id"),
        F.get(coords, 0).alias("lon"),
        F.get(coords, 1).alias("lat"),
    )
