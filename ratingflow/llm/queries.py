"""The corpus operators applied to the ``documents`` table of a data folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm import bpe, decontaminate, exact_dedup, jaccard_join, language_id, lexical_search, license_scan, line_dedup, quality, sharding, simhash
from ratingflow.sources.tables import read_table

SHARDS = 16
RANKED_DOCUMENTS_SQL = Path(__file__).with_name("lexical_search.sql").read_text(encoding="utf-8")


def site_section() -> tuple[Column, Column]:
    """Host and path of a document: its source, and the part of the source in its language."""
    return F.col("source"), F.concat_ws("/", "source", "lang")


def default_tokenizer(spark: SparkSession) -> bpe.BpeCodec:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return bpe.BpeCodec(spark, bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    codec = default_tokenizer(spark)
    encoded = codec.encode(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    return encoded.withColumn("decoded", codec.decode(F.col("token_ids"))).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item that it contains."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.with_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, and its number of links."""
    return jaccard_join.similar_texts(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit(docs.filter(~held_out))
    return language_id.predict(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and sentences that occur earlier in the corpus, with their places."""
    return line_dedup.repeated_units(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document and whether it is accepted."""
    docs = read_table(spark, data_dir, "documents")
    host, path = site_section()
    scored = quality.score_quality(docs, read_table(spark, data_dir, "labels"), host, path)
    return scored.select("doc_id", "source", "lang", "site_share", "quality", (F.col("quality") >= 0.5).alias("accepted"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences named or quoted in each document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and its place there; the shards' row counts are at most one apart."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
    return sharding.assign_shards(docs, "doc_id", SHARDS)


def near_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group of documents with fingerprints close to it."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best-matching documents for every benchmark item."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
