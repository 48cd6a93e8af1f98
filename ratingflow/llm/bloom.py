"""A Bloom filter as a table of 64-bit words.

A key's hash picks one word and three bits in it, so probing is a single join on the
word number. Four keys share a word on average, which lets about one key in a hundred
through that isn't in the filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.columns import free_name
from ratingflow.operators.materialize import stage

ROWS_PER_WORD = 4
BITS_PER_ROW = 3
# A filter of so many words (16 bytes each) may be broadcast; a larger one is joined by shuffle.
BROADCAST_WORDS = 4_000_000


def _bits(key: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(64)).cast("int") for i in range(BITS_PER_ROW)]


def _bit_value(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words))


def bloom_words(keys: DataFrame, key: str, words: int, hits: int) -> DataFrame:
    """Filter words (``word``, ``bits``) whose bits at least ``hits`` rows of ``keys`` hit."""
    return (
        keys.select(_word(F.col(key), words).alias("word"), F.explode(F.array_distinct(F.array(*_bits(F.col(key))))).alias("bit"))
        .groupBy("word", "bit")
        .count()
        .filter(F.col("count") >= hits)
        .groupBy("word")
        .agg(F.bit_or(_bit_value(F.col("bit"))).alias("bits"))
    )


def with_membership(df: DataFrame, key: Column, filter_words: DataFrame, words: int, name: str) -> DataFrame:
    """``df`` with a boolean column ``name``: false where ``key`` is certainly not in the filter."""
    word, own, bits = (free_name(df, c) for c in ("bloom_word", "bloom_own", "bloom_bits"))
    mask = _bit_value(_bits(key)[0])
    for bit in _bits(key)[1:]:
        mask = mask.bitwiseOR(_bit_value(bit))
    table = filter_words.select(F.col("word").alias(word), F.col("bits").alias(bits))
    if filter_words.count() <= BROADCAST_WORDS:
        table = F.broadcast(table)
    return (
        df.withColumns({word: _word(key, words), own: mask})
        .join(table, word, "left")
        .withColumn(name, F.coalesce(F.col(bits).bitwiseAND(F.col(own)) == F.col(own), F.lit(False)))
        .drop(word, own, bits)
    )


def words_for(rows: int) -> int:
    return max(64, rows // ROWS_PER_WORD)


def rows_with_ids(docs: DataFrame, id_col: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: rows that may have an id of ``ids`` (its only column), and rows that have none.

    Only the first part needs a join with ``ids``; the filter lets the rest pass without a shuffle.
    """
    keys = ids.select(F.col(ids.columns[0]).alias("id"))
    words = words_for(keys.count())
    flag = free_name(docs, "may_have_id")
    probed = with_membership(docs, F.col(id_col), stage(bloom_words(keys, "id", words, hits=1), "id-filter"), words, flag)
    return probed.filter(flag).select(docs.columns), probed.filter(~F.col(flag)).select(docs.columns)


def without_ids(docs: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in ``ids`` (its only column)."""
    suspects, rest = rows_with_ids(docs, id_col, ids)
    key = free_name(docs, "dropped_id")
    dropped = ids.select(F.col(ids.columns[0]).alias(key))
    return rest.unionByName(suspects.join(dropped, suspects[id_col].eqNullSafe(dropped[key]), "left_anti"))
