"""Exact de-duplication with two passes over a Bloom filter.

The first pass marks in a Bloom filter every bit that at least two rows hit. In the
second pass a row whose bits are not all marked is certainly unique and passes
straight through; only the remaining rows, possible repeats, are shuffled by their
digest and compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.bloom import bloom_words, rows_with_ids, with_membership, words_for
from ratingflow.llm.columns import free_name
from ratingflow.operators.materialize import stage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

def normalised(text: Column) -> Column:
    """Text with A-Z lower-cased and nothing else changed; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    # In pure ASCII text, the faster lower() changes the same letters.
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Returns ``id_col``, ``keep_id`` (the largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalised text). Texts are equal when they are
    identical after lower-casing A-Z; a null text counts as empty. A null id stays only
    where the whole group has none. Rows that repeat both id and text are all marked as
    kept; ``drop_duplicates`` leaves one of them. An empty table gives an empty result.
    """
    digests = stage(
        docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(normalised(F.col(text_col)), 256)).alias("digest")),
        "text-digests",
    )
    words = words_for(digests.count())
    repeated = stage(bloom_words(digests, "digest", words, hits=2), "repeated-digests")
    probed = with_membership(digests, F.col("digest"), repeated, words, "maybe_repeated")

    unique = probed.filter(~F.col("maybe_repeated")).select(
        "id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    suspects = probed.filter("maybe_repeated").select("id", "digest")
    groups = suspects.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    # Read from a table, so that Spark can split the rows of a text that is very frequent.
    compared = suspects.join(stage(groups, "text-groups"), "digest").select("id", "digest", "keep_id", "group_size")
    return unique.unionByName(compared).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``duplicate_groups`` does not keep, and with one row of each
    that repeats both id and text.

    A filter over the ids of repeated texts lets all other rows pass without a shuffle.
    """
    repeats = stage(
        duplicate_groups(docs, id_col, text_col)
        .filter("group_size > 1")
        .select(F.col(id_col).alias("id"), "kept", F.unhex("text_sha256").alias("digest"))
        .distinct(),
        "repeated-texts",
    )
    suspects, rest = rows_with_ids(docs, id_col, repeats.select("id"))
    digest = free_name(docs, "text_digest")
    suspects = suspects.withColumn(digest, F.unhex(F.sha2(normalised(F.col(text_col)), 256)))
    dropped = repeats.filter(~F.col("kept"))
    left = suspects.join(
        dropped, suspects[id_col].eqNullSafe(dropped["id"]) & (suspects[digest] == dropped["digest"]), "left_anti"
    ).dropDuplicates([id_col, digest])
    return rest.unionByName(left.select(docs.columns))
