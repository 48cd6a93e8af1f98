"""Cleaning a text corpus for training and turning it into tokens.

Each stage takes and returns documents; ``run`` applies them in order and keeps every
stage's result as a Parquet table, from which the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm import decontaminate, exact_dedup, jaccard_join, quality
from ratingflow.llm.queries import default_tokenizer, site_section
from ratingflow.operators.materialize import stage
from ratingflow.sources.tables import read_table


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than bad, by their text and their site."""
    host, path = site_section()
    scored = quality.score_quality(docs, read_table(spark, sf_dir, "labels"), host, path)
    return scored.filter("quality >= 0.5").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard_join.drop_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontaminate.with_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.filter(F.size("leaks") == 0).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return default_tokenizer(spark).encode(docs)


STAGES = [
    ("quality classifier", accept_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` of a data folder after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
