"""Product-rating jobs over the raw review and metadata dumps.

The chain is: validate review lines -> mean rating per product -> attach titles
-> search titles. Everything stays one lazy plan; files are written only where
a job exports a result, and then from a staged copy so the plan runs once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ratingflow.functions.text import one_line, tokens
from ratingflow.operators.aggregate import fold_total, mean_state, merge_states, ordered_concat, sorted_value_list
from ratingflow.operators.materialize import write_table
from ratingflow.operators.relational import cogroup, reconcile
from ratingflow.operators.sampling import bernoulli_sample, exact_sample, poisson_sample
from ratingflow.operators.topk import top_k
from ratingflow.session import scratch_path
from ratingflow.sources import files
from ratingflow.sources.meta import meta_records as _meta_records
from ratingflow.sources.meta import meta_titles, titled_products
from ratingflow.sources.reviews import (
    CORRECT,
    INVALID_JSON,
    MISSING_VALUE,
    correct_reviews,
    parse_review_lines,
    review_texts,
    status_counts,
)
from ratingflow.sources.tables import read_table

log = logging.getLogger(__name__)

NAMED_RATING_SCHEMA = StructType(
    [StructField("asin", StringType()), StructField("title", StringType()), StructField("avg_rating", DoubleType())]
)


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_lines")


def _meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_meta_lines")


def _status_observation(parsed: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Count lines per status while the data flows through another action."""
    obs = Observation(name)
    observed = parsed.observe(
        obs,
        *[F.count_if(F.col("status") == F.lit(s)).alias(s) for s in (CORRECT, MISSING_VALUE, INVALID_JSON)],
    )
    return observed, obs


# ---------------------------------------------------------------- DataFrame level


def average_ratings(correct: DataFrame) -> DataFrame:
    """``asin, avg_rating, review_count`` over CORRECT lines (partial + final aggregate)."""
    return correct.groupBy("asin").agg(
        F.avg("overall").alias("avg_rating"), F.count(F.lit(1)).alias("review_count")
    )


def named_ratings(correct: DataFrame, titled: DataFrame) -> DataFrame:
    """Each titled metadata line joined to its asin's mean rating (products on both sides only)."""
    return titled.join(average_ratings(correct), "asin", "inner").select(
        "asin", "title", "avg_rating", "review_count"
    )


def search_like(named: DataFrame, pattern: str) -> DataFrame:
    """Rows whose lower-cased title matches the SQL LIKE ``pattern`` (pattern not lower-cased)."""
    return named.where(F.lower(F.col("title")).like(pattern))


def search_products(correct: DataFrame, titled: DataFrame, pattern: str, path: str) -> DataFrame:
    """``asin, title, avg_rating`` of the rated products whose title matches ``pattern``.

    The matching titles are written to ``path`` first. They are few, so only their reviews
    are averaged, and all others are dropped as they are read.
    """
    found = write_table(search_like(titled, pattern), path)
    wanted = correct.join(found.select("asin").distinct(), "asin", "left_semi")
    return named_ratings(wanted, found).select("asin", "title", "avg_rating")


def search_contains(named: DataFrame, word: str) -> DataFrame:
    """Rows whose title contains ``word`` literally (case-sensitive), with a ``found`` flag."""
    return named.withColumn("found", F.col("title").contains(F.lit(word)))


def rating_buckets(correct: DataFrame) -> DataFrame:
    """Valid ratings in five buckets: <=1, (1,2], (2,3], (3,4], >4; all five present."""
    bucket = F.least(F.lit(5), F.greatest(F.lit(1), F.ceil(F.col("overall")))).cast("int")
    counts = correct.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("review_count"))
    all_buckets = correct.sparkSession.range(1, 6).select(F.col("id").cast("int").alias("bucket"))
    return all_buckets.join(counts, "bucket", "left").select(
        "bucket", F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count")
    )


# ---------------------------------------------------------------- jobs


def review_records(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every review line with its parse status and typed fields.

    The records are staged once; lines that are not CORRECT are quarantined
    with their line id and raw text from the same pass.
    """
    out = output_dir or scratch_path(spark, "review_records")
    lines = _reviews(spark, data_dir)
    parsed = parse_review_lines(lines.withColumn("raw", F.col("line")))
    staged = write_table(
        parsed.select(
            "line_id", "status", "asin", "reviewer_id", "overall", "review_text", "summary", "review_time",
            F.when(F.col("status") != F.lit(CORRECT), F.col("raw")).alias("raw"),
        ),
        f"{out}/records",
    )
    staged.where(F.col("raw").isNotNull()).select("line_id", "status", F.col("raw").alias("line")).write.parquet(
        f"{out}/quarantine"
    )
    return staged.drop("raw")


def review_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per parse status; the three counts add up to the table's row count."""
    return status_counts(parse_review_lines(_reviews(spark, data_dir)))


def product_avg_rating(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mean rating per product; writes ``asin<TAB>avg`` lines and the status counts.

    Status counts are observed during the same pass that computes the means.
    """
    out = output_dir or scratch_path(spark, "product_avg_rating")
    parsed, obs = _status_observation(parse_review_lines(_reviews(spark, data_dir)), "review_status")
    correct = parsed.where(F.col("status") == F.lit(CORRECT))
    result = write_table(average_ratings(correct), f"{out}/table")
    counts = obs.get
    log.info("review line status counts: %s", counts)
    spark.createDataFrame(sorted(counts.items()), "status string, line_count bigint").coalesce(1).write.parquet(
        f"{out}/status_counts"
    )
    files.write_tsv(result, f"{out}/tsv", "asin", ["asin", "avg_rating"])
    return result


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of valid ratings in each of the five rating intervals."""
    return rating_buckets(correct_reviews(_reviews(spark, data_dir)))


def meta_records(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every metadata line with status, asin, title and price; lines not CORRECT are quarantined."""
    out = output_dir or scratch_path(spark, "meta_records")
    staged = write_table(_meta_records(_meta(spark, data_dir)), f"{out}/records")
    lines = _meta(spark, data_dir).select("line_id", "line")
    staged.where(F.col("status") != F.lit(CORRECT)).select("line_id", "status").join(lines, "line_id").write.parquet(
        f"{out}/quarantine"
    )
    return staged


def product_named_rating(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Titled products with their mean rating; also written as CSV ``asin,title,avg_rating``."""
    out = output_dir or scratch_path(spark, "product_named_rating")
    named = named_ratings(correct_reviews(_reviews(spark, data_dir)), titled_products(_meta(spark, data_dir)))
    result = write_table(named, f"{out}/table")
    files.write_csv(result.select("asin", "title", "avg_rating"), f"{out}/csv")
    return result


def product_search(
    spark: SparkSession, data_dir: str, pattern: str = "%adapter%", output_dir: str | None = None
) -> DataFrame:
    """Rated, titled products whose lower-cased title matches ``pattern``; written as CSV."""
    out = output_dir or scratch_path(spark, "product_search")
    reviews, titles = correct_reviews(_reviews(spark, data_dir)), titled_products(_meta(spark, data_dir))
    found = write_table(search_products(reviews, titles, pattern, f"{out}/titles"), f"{out}/table")
    files.write_csv(found, f"{out}/csv")
    return found


def product_search_case_sensitive(
    spark: SparkSession, data_dir: str, word: str = "Adapter", output_dir: str | None = None
) -> DataFrame:
    """Rows whose title contains ``word`` exactly; counts FOUND and NOT_FOUND in the same pass."""
    out = output_dir or scratch_path(spark, "product_search_case_sensitive")
    named = named_ratings(correct_reviews(_reviews(spark, data_dir)), titled_products(_meta(spark, data_dir)))
    obs = Observation("search")
    flagged = search_contains(named, word).observe(
        obs, F.count_if(F.col("found")).alias("FOUND"), F.count_if(~F.col("found")).alias("NOT_FOUND")
    )
    found = write_table(flagged.where("found").select("asin", "title", "avg_rating"), f"{out}/table")
    log.info("search counts: %s", obs.get)
    files.write_tsv(found, f"{out}/tsv", "asin", ["asin", "title", "avg_rating"])
    return found


def title_reconcile(correct: DataFrame, titles: DataFrame) -> DataFrame:
    """One row per asin on either side, status MATCHED / NO_TITLE / NO_RATING."""
    ratings = correct.groupBy("asin").agg(F.avg("overall").alias("avg_rating"))
    smallest = titles.groupBy("asin").agg(F.min("title").alias("title"))
    return reconcile(ratings, smallest, "asin").select("asin", "status", "title", "avg_rating")


def product_title_reconcile(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Reduce-side join of means and titles; writes matched rows and counts per status."""
    out = output_dir or scratch_path(spark, "product_title_reconcile")
    rec = title_reconcile(correct_reviews(_reviews(spark, data_dir)), titled_products(_meta(spark, data_dir)))
    result = write_table(rec, f"{out}/table")
    result.groupBy("status").count().coalesce(1).write.parquet(f"{out}/status_counts")
    files.write_tsv(result.where(F.col("status") == "MATCHED"), f"{out}/tsv", "asin", ["asin", "title", "avg_rating"])
    return result


def product_rating_state_merge(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-file partial states merged into one state per product, as an incremental refresh.

    Writes the per-file state table, builds an "existing" merged state from one
    group of files, then merges the remaining files' states into it. Merging is
    addition, so the result equals one pass over all lines.
    """
    out = output_dir or scratch_path(spark, "product_rating_state_merge")
    correct = correct_reviews(_reviews(spark, data_dir))
    file_states = write_table(mean_state(correct, ["source_file", "asin"], "overall"), f"{out}/file_states")
    earlier = F.pmod(F.xxhash64("source_file"), F.lit(2)) == 0
    existing = write_table(
        merge_states(file_states.where(earlier), ["asin"]).drop("avg_rating"), f"{out}/state_v1"
    )
    new = file_states.where(~earlier).drop("source_file")
    merged = merge_states(existing.unionByName(new), ["asin"])
    return write_table(merged.select("asin", "rating_sum", "review_count", "avg_rating"), f"{out}/state_v2")


def named_rating_csv_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write titled ratings as CSV (new folder only) and return the file read back.

    The read-back is compared with what was written; any difference raises.
    """
    out = output_dir or scratch_path(spark, "named_rating_csv_export")
    named = named_ratings(correct_reviews(_reviews(spark, data_dir)), titled_products(_meta(spark, data_dir)))
    staged = write_table(named.select("asin", "title", "avg_rating"), f"{out}/table")
    files.write_csv(staged, f"{out}/csv")
    back = files.read_csv(spark, f"{out}/csv", NAMED_RATING_SCHEMA)
    diff = staged.exceptAll(back).limit(1).count() + back.exceptAll(staged).limit(1).count()
    if diff:
        raise ValueError("CSV round trip changed rows")
    return back


def rating_tsv_validated(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write named ratings as ``asin<TAB>title<TAB>avg`` lines, read them back and validate.

    Titles may hold tabs or line breaks, which then break a record across
    physical lines or fields; those lines come back MISSING_VALUE.
    """
    out = output_dir or scratch_path(spark, "rating_tsv_validated")
    named = named_ratings(correct_reviews(_reviews(spark, data_dir)), titled_products(_meta(spark, data_dir)))
    files.write_tsv(named, f"{out}/tsv", "asin", ["asin", "title", "avg_rating"])
    lines = files.read_lines(spark, f"{out}/tsv").withColumn("line_no", F.monotonically_increasing_id())
    checked = files.read_tsv_validated(lines, ["asin", "title", "avg_rating"], "avg_rating")
    result = write_table(checked.select("line_no", "status", "asin", "title", "avg_rating"), f"{out}/checked")
    result.groupBy("status").count().coalesce(1).write.parquet(f"{out}/status_counts")
    return result


def review_text_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every review text on one line of a text folder, read back."""
    out = output_dir or scratch_path(spark, "review_text_lines")
    texts = review_texts(_reviews(spark, data_dir)).select(one_line("review_text").alias("value"))
    files.write_lines(texts, f"{out}/text", "value")
    return files.read_lines(spark, f"{out}/text")


def all_titles_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of product and film titles with their source."""
    products = meta_titles(_meta(spark, data_dir)).select(F.lit("product").alias("source"), "title")
    films = (
        read_table(spark, data_dir, "movies")
        .where(F.col("title").isNotNull())
        .select(F.lit("film").alias("source"), "title")
    )
    return products.unionByName(films)


def review_totals(spark: SparkSession, data_dir: str, start_sum: float = 0.0, start_count: int = 0) -> DataFrame:
    """Sum, count and mean of valid ratings, with start values applied once."""
    return fold_total(correct_reviews(_reviews(spark, data_dir)), "overall", start_sum, start_count)


def reviews_per_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reviews per reviewer id (a null id is its own group)."""
    return (
        correct_reviews(_reviews(spark, data_dir))
        .groupBy("reviewer_id")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )


def product_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid ratings of each product as one ascending list."""
    return sorted_value_list(correct_reviews(_reviews(spark, data_dir)), ["asin"], "overall", "ratings")


def product_summary_concat(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Per product, review summaries in line order joined by single spaces after ``prefix``."""
    return ordered_concat(
        correct_reviews(_reviews(spark, data_dir)), ["asin"], "summary", "line_id", "summaries", " ", prefix
    )


def product_review_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings list and titles list side by side for every asin on either side."""
    ratings = sorted_value_list(correct_reviews(_reviews(spark, data_dir)), ["asin"], "overall", "ratings")
    titles = (
        meta_titles(_meta(spark, data_dir))
        .where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(F.array_sort(F.collect_list("title")).alias("titles"))
    )
    return cogroup(ratings, titles, "asin", "ratings", "titles")


def word_counts(texts: DataFrame, text_col: str) -> DataFrame:
    """``word, word_count`` of white-space tokens (case and punctuation kept)."""
    return (
        texts.select(F.explode(tokens(text_col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("word_count"))
    )


def review_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every white-space token across all review texts."""
    return word_counts(review_texts(_reviews(spark, data_dir)), "review_text")


def top_reviewed_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` asins with the most valid reviews (ties by asin)."""
    counts = correct_reviews(_reviews(spark, data_dir)).groupBy("asin").agg(F.count(F.lit(1)).alias("review_count"))
    ranked = top_k(counts, [F.desc("review_count"), F.asc("asin")], k)
    return ranked.select(F.col("rank").cast("int"), "asin", "review_count")


def distinct_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct line text with its first line id and number of copies."""
    return (
        _reviews(spark, data_dir)
        .groupBy("line")
        .agg(F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies"))
        .select("first_line_id", "line", "copies")
    )


def rated_and_titled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asins with both a valid review and a titled metadata line."""
    rated = correct_reviews(_reviews(spark, data_dir)).select("asin")
    titled = titled_products(_meta(spark, data_dir)).select("asin")
    return rated.intersect(titled)


def unrated_catalog_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled metadata lines whose asin has no valid review."""
    rated = correct_reviews(_reviews(spark, data_dir)).select("asin")
    return titled_products(_meta(spark, data_dir)).join(rated, "asin", "left_anti").select("line_id", "asin", "title")


def reviews_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid review with its product title when one exists (left join)."""
    reviews = correct_reviews(_reviews(spark, data_dir)).select("line_id", "asin", "overall")
    titled = titled_products(_meta(spark, data_dir)).select("asin", "title")
    return reviews.join(titled, "asin", "left").select("line_id", "asin", "overall", "title")


def sample_reviews(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample of review lines decided by ``seed`` and ``line_id`` alone."""
    return bernoulli_sample(_reviews(spark, data_dir), fraction, seed, ["line_id"]).select(
        "line_id", "source_file", "line"
    )


def sample_reviews_with_replacement(
    spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = 42
) -> DataFrame:
    """Each review line repeated Poisson(``fraction``) times; ``copy`` numbers the repeats."""
    return poisson_sample(_reviews(spark, data_dir), fraction, seed, ["line_id"]).select("line_id", "copy", "line")


def sample_reviews_exact(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` review lines chosen uniformly without replacement."""
    return exact_sample(_reviews(spark, data_dir).select("line_id", "line"), n, seed, ["line_id"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

DISTINCT_LINES_SQL = """
SELECT min(line_id) AS first_line_id, line, CAST(count(*) AS BIGINT) AS copies
FROM review_lines GROUP BY line
"""
