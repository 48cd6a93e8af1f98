"""Removal of lines, sentences and passages that repeat within or across documents.

Texts are cut into sentences at line breaks and sentence ends. A long sentence is a unit;
a short one is looked at with its neighbours, in runs that are just long enough, so that
repeated passages go whatever their sentences' length. A whole line is a unit as well, from
a smaller length on: short sentences recur by chance, while a repeated line is mostly a
notice or a menu. Every unit is normalised and
hashed, digests are grouped over the whole corpus, the earliest ranked occurrence stays
and every other one becomes a removal that keeps its place in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.llm.batches import limit_text_batches
from ratingflow.llm.columns import free_name
from ratingflow.operators.materialize import stage

SENTENCE = re.compile(r"[^\n]+?(?:[.!?](?=\s)|[。！？]|(?=\n)|\Z)")
# Letters of scripts written without blanks: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
UNITS_PER_BATCH = 50_000


def _size(words: list[str]) -> int:
    """The number of words; two letters without blanks, or 16 other characters, count as one at least."""
    joined = "".join(words)
    unspaced = 0 if joined.isascii() else len(UNSPACED.findall(joined))
    return max(len(words), (len(joined) + 7 * unspaced) // 16)


def _units(text: str, min_words: int, min_line_words: int) -> Iterator[tuple[int, int, bytes]]:
    """(start, length, digest) of each unit of ``min_words`` or more, and of each line of ``min_line_words``.

    Case and white space don't count. For a short sentence, these are the shortest runs that
    begin and that end with it. They cover every sentence of any passage that is long enough.
    """
    sentences, runs = [], {}
    first = size = 0
    for match in SENTENCE.finditer(text):
        if words := match.group().lower().split():
            sentences.append((match.start(), match.end(), words, _size(words)))
            size += sentences[-1][3]
        if text[match.end() : match.end() + 1] in ("\n", ""):
            if size >= min_line_words:
                runs[first, len(sentences) - 1] = None
            first, size = len(sentences), 0
    for i, (_, _, _, size) in enumerate(sentences):
        for step in (1, -1) if size < min_words else (1,):
            end, total = i, size
            while total < min_words and 0 <= end + step < len(sentences):
                end += step
                total += sentences[end][3]
            if total >= min_words:
                runs[min(i, end), max(i, end)] = None
    for first, last in runs:
        start, words = sentences[first][0], [w for s in sentences[first : last + 1] for w in s[2]]
        yield start, sentences[last][1] - start, xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass"))


def unit_digests(docs: DataFrame, id_col: str, text_col: str, min_words: int, min_line_words: int) -> DataFrame:
    """``id``, ``start`` and ``length`` in characters, and ``digest`` of every unit."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    limit_text_batches(docs.sparkSession)
    schema = f"id {dict(source.dtypes)['id']}, start long, length long, digest binary"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, rows = batch.schema.field("id").type, []
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                for unit in _units(text.as_py() or "", min_words, min_line_words):
                    rows.append((key, *unit))
                    if len(rows) == UNITS_PER_BATCH:
                        yield _batch(rows, kind)
                        rows = []
            if rows:
                yield _batch(rows, kind)

    return source.mapInArrow(digest, schema)


def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = (kind, pa.int64(), pa.int64(), pa.binary())
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "digest"])


def repeated_units(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20, min_line_words: int = 15
) -> DataFrame:
    """One row per unit to remove: ``id_col``, ``start``, ``length``, and the occurrence that stays
    (``kept_id``, ``kept_start``), which is the one with the smallest id, then offset.

    Passages of fewer than ``min_words`` words are only removed where they are whole lines of
    ``min_line_words`` or more; text without blanks is measured by its characters. With
    smaller values, texts that merely share a common sentence lose it. Units with short sentences may overlap others, also where
    they occur first; every removed word has an equal one earlier that stays. Null and empty texts have
    no units; rows that repeat both id and text have equal units at equal places, which
    all count as the one that stays. A null id ranks first.
    """
    units = stage(unit_digests(docs, id_col, text_col, min_words, min_line_words), "text-units")
    repeated = (
        units.groupBy("digest")
        .agg(F.count("*").alias("n"), F.min(F.struct("id", "start")).alias("kept"))
        .filter("n > 1")
        .select("digest", "kept")
    )
    return (
        # Read from a table, so that Spark can split the rows of a digest that is very frequent.
        units.join(stage(repeated, "repeated-digests"), "digest")
        .filter(~F.struct("id", "start").eqNullSafe(F.col("kept")))
        .select(
            F.col("id").alias(id_col),
            "start",
            "length",
            F.col("kept.id").alias("kept_id"),
            F.col("kept.start").alias("kept_start"),
        )
    )


def without_units(docs: DataFrame, removals: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the units in ``removals`` cut out of their texts; all else stays as it is."""
    kept, last, key = free_name(docs, "kept_spans"), free_name(docs, "last_end"), free_name(docs, "removed_id")
    # Each piece that stays runs from the furthest end of the spans before to the start of the next.
    before = Window.partitionBy(key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = removals.select(
        F.col(id_col).alias(key), F.col("start").cast("int").alias("start"), (F.col("start") + F.col("length")).cast("int").alias("end")
    ).withColumn("from", F.coalesce(F.max("end").over(before), F.lit(0)))
    piece = F.when(F.col("start") > F.col("from"), F.struct("from", "start"))
    per_doc = spans.groupBy(key).agg(F.array_sort(F.collect_list(piece)).alias(kept), F.max("end").alias(last))
    text = F.col(text_col)
    pieces = F.transform(kept, lambda s: F.substring(text, s["from"] + 1, s["start"] - s["from"]))
    rest = F.substring(text, F.col(last) + 1, F.char_length(text))
    return (
        docs.join(per_doc, docs[id_col].eqNullSafe(F.col(key)), "left")
        .withColumn(text_col, F.when(F.col(last).isNull(), text).otherwise(F.concat(F.array_join(pieces, ""), rest)))
        .select(docs.columns)
    )
