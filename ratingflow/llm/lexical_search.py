"""Ranked lexical search over an index in strata of equal length class.

A document's share of a term's weight depends only on how often it holds the term (tf)
and on its normaliser m, which grows with its length. Documents with the same m form a
stratum, and within it a term's postings are grouped by tf, so that each share is
computed once for a whole group. The largest tf of every term bounds what an item can
score in the stratum. Strata are visited in the order of these bounds, and an item leaves
out those that can't reach its best documents so far.

    m = 100 - 25 + (25 * n * N) div L
    share = w * ((1000000000 * tf) div (1000 * tf + 12 * m))
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import text_batches, words_in_parts
from ratingflow.operators.materialize import stage
from ratingflow.operators.topk import top_n_per_group

# Items are sent to the executors in parts of about so many bytes of text.
PART_BYTES = 16 << 20
ITEMS_AT_ONCE = 256
DOCUMENTS_AT_ONCE = 1024
#: Lower-cases A-Z; ASCII signs other than letters and digits count as blanks, all other bytes stay.
TERM_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _count_terms(vocabulary: dict[bytes, int]):
    """For each document: its number of terms, and the numbers and counts of those in the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            sizes, offsets, terms, counts = [], [0], [], []
            for text in batch.column("text"):
                n, found = 0, Counter()
                for words in words_in_parts(text.as_py(), TERM_TABLE):
                    n += len(words)
                    found.update(map(known.get, words))
                found.pop(None, None)
                sizes.append(n)
                terms.extend(found.keys())
                counts.extend(found.values())
                offsets.append(len(terms))
            columns = [
                batch.column("id"),
                pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(terms, pa.int32())),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(counts, pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "counts"])

    return count


def _expand(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges given by start and size: each range's number repeated, and the places it covers."""
    number = np.repeat(np.arange(len(size)), size)
    return number, np.arange(len(number)) + np.repeat(first - np.cumsum(size) + size, size)


class ItemBlock:
    """Some items, looked up by term, with the best documents found for each."""

    def __init__(self, numbers: np.ndarray, items: list[dict[int, int]], terms: int, limit: int):
        self.numbers, self.limit = numbers, limit
        term = np.array([t for item in items for t in item], dtype=np.int64)
        item = np.repeat(np.arange(len(items)), [len(i) for i in items])
        order = np.argsort(term, kind="stable")
        self.item = item[order]
        self.repeats = np.array([c for i in items for c in i.values()], dtype=np.int64)[order]
        self.size = np.bincount(term, minlength=terms)
        self.first = np.cumsum(self.size) - self.size
        self.least = np.ones(len(items))
        self.best = pd.DataFrame({"item": [], "score": [], "id": []})

    def add_up(self, term: np.ndarray, place: np.ndarray, share: np.ndarray, places: int, wanted: np.ndarray | None = None) -> np.ndarray:
        """Each item's sum of shares in each place; only where ``wanted`` holds, if given."""
        posting, at = _expand(self.first[term], self.size[term])
        cell = self.item[at] * places + place[posting]
        if wanted is not None:
            keep = wanted.ravel()[cell]
            posting, at, cell = posting[keep], at[keep], cell[keep]
        sums = np.bincount(cell, self.repeats[at] * share[posting], minlength=len(self.numbers) * places)
        return sums.reshape(len(self.numbers), places)

    def visit(self, scores: np.ndarray, ids: pd.Series) -> None:
        """Takes up the documents (columns of ``scores``) that are among an item's best."""
        if scores.shape[1] > self.limit:
            self.least = np.maximum(self.least, np.partition(scores, -self.limit, axis=1)[:, -self.limit])
        item, place = np.nonzero(scores >= self.least[:, None])
        if not len(item):
            return
        found = pd.DataFrame({"item": item, "score": scores[item, place].astype(np.int64), "id": ids.iloc[place].to_numpy()})
        best = pd.concat([self.best, found]) if len(self.best) else found
        best = best.sort_values(["item", "score", "id"], ascending=[True, False, True])
        self.best = best[best.groupby("item").cumcount() < self.limit]
        full = self.best[self.best.groupby("item").cumcount() == self.limit - 1]
        self.least[full["item"].to_numpy(dtype=np.int64)] = full["score"]


def _rank(items, weights, limit: int):
    """The best documents of each item among those of a task, whose rows are sorted by m."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = weights.value
        asked = items.value
        blocks = [
            ItemBlock(np.array([n for n, _ in some]), [i for _, i in some], len(weight), limit)
            for some in (asked[start : start + ITEMS_AT_ONCE] for start in range(0, len(asked), ITEMS_AT_ONCE))
        ]
        kind = None
        for batch in batches:
            ids = batch.column("id")
            kind = ids.type
            _visit_strata(blocks, weight, batch, ids.to_pandas(integer_object_nulls=True))
        for block in blocks:
            if len(block.best):
                number = pa.array(block.numbers[block.best["item"].to_numpy(dtype=np.int64)], pa.int64())
                columns = [number, pa.array(block.best["id"].tolist(), kind, from_pandas=True), pa.array(block.best["score"], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["item", "id", "score"])

    return rank


def _visit_strata(blocks: list[ItemBlock], weight: np.ndarray, batch: pa.RecordBatch, ids: pd.Series) -> None:
    terms, counts = batch.column("terms"), batch.column("counts")
    document = np.repeat(np.arange(len(batch)), np.diff(terms.offsets.to_numpy()))
    term, tf = terms.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy()
    keep = weight[term] > 0
    document, term, tf = document[keep], term[keep], tf[keep]
    if not len(term):
        return
    m, stratum_of = np.unique(batch.column("m").to_numpy(), return_inverse=True)
    stratum = stratum_of[document]
    # Postings by tf within a stratum: one share for each stratum, term and tf.
    order = np.lexsort((tf, term, stratum))
    document, stratum, term, tf = document[order], stratum[order], term[order], tf[order]
    new_term = np.concatenate([[True], (stratum[1:] != stratum[:-1]) | (term[1:] != term[:-1])])
    group = np.nonzero(new_term | np.concatenate([[True], tf[1:] != tf[:-1]]))[0]
    shares = weight[term[group]] * ((1_000_000_000 * tf[group]) // (1000 * tf[group] + 12 * m[stratum[group]]))
    share = np.repeat(shares, np.diff(np.append(group, len(term))))
    highest = np.append(np.nonzero(new_term)[0][1:], len(term)) - 1
    start = np.searchsorted(stratum, np.arange(len(m) + 1))
    place = np.empty(len(batch), dtype=np.int64)
    for block in blocks:
        bounds = block.add_up(term[highest], stratum[highest], share[highest], len(m))
        visits = np.argsort(-bounds.max(axis=0), kind="stable")
        held = np.cumsum(np.bincount(stratum_of, minlength=len(m))[visits])
        for visit in np.split(visits, np.nonzero(np.diff(held // DOCUMENTS_AT_ONCE))[0] + 1):
            wanted = bounds[:, visit] >= block.least[:, None]
            visit, wanted = visit[wanted.any(axis=0)], wanted[:, wanted.any(axis=0)]
            if not len(visit):
                continue
            number, posting = _expand(start[visit], start[visit + 1] - start[visit])
            found = np.unique(document[posting])
            place[found] = np.arange(len(found))
            own = np.empty(len(found), dtype=np.int64)
            own[place[document[posting]]] = number
            scores = block.add_up(term[posting], place[document[posting]], share[posting], len(found), wanted[:, own])
            block.visit(scores, ids.iloc[found])


def search(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    query_col: str = "text",
    limit: int = 20,
) -> DataFrame:
    """The ``limit`` best documents for each item: ``item_col``, ``rank`` (from 1), ``id_col`` and ``score``.

    Terms are runs of letters, digits and non-ASCII signs, with only A-Z lower-cased. All
    documents are ranked by their whole texts; equal scores go by ascending id, null ids
    last. Only scores above 0 count, so an item may have fewer documents, or none if it
    has no term or its text is null. Every row of ``items`` is an item of its own, also
    where it repeats an id, and repeated documents are found each. Empty tables give an
    empty result. Items are handled in parts of about ``PART_BYTES``, whatever their number.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    asked = stage(
        items.select(F.monotonically_increasing_id().alias("item"), F.col(item_col).alias("name"), F.coalesce(F.col(query_col).cast("binary"), F.lit(b"")).alias("text")),
        "search-items",
    )
    kind = dict(texts.dtypes)["id"]
    parts = max(1, -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES))
    found = None
    for part in range(parts):
        own = asked.filter(F.pmod(F.xxhash64("item"), F.lit(parts)) == part) if parts > 1 else asked
        ranked = _search_part(spark, texts, kind, own.select("item", "text").collect(), limit)
        found = ranked if found is None else found.union(ranked)
    return (
        found.join(asked.select("item", "name"), "item")
        .select(F.col("name").alias(item_col), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")
    )


def _search_part(spark, texts: DataFrame, kind: str, rows: list, limit: int) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    items = [
        (row["item"], Counter(vocabulary.setdefault(w, len(vocabulary)) for words in words_in_parts(bytes(row["text"]), TERM_TABLE) for w in words))
        for row in rows
    ]
    send = spark.sparkContext.broadcast
    with text_batches(spark):
        index = stage(
            texts.mapInArrow(_count_terms(send(vocabulary)), f"id {kind}, n long, terms array<int>, counts array<long>").filter("n > 0"),
            "term-counts",
        )
    documents, length = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(max(1, len(vocabulary)), dtype=np.int64)
    for term, held in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))
    strata = (
        index.withColumn("m", F.expr(f"75 + (25 * n * {documents}L) div {max(1, length)}L"))
        .repartitionByRange("m", F.xxhash64("id"))
        .sortWithinPartitions("m")
        .select("id", "m", "terms", "counts")
    )
    best = strata.mapInArrow(_rank(send(items), send(weights), limit), f"item long, id {kind}, score long")
    return top_n_per_group(stage(best, "task-ranks"), ["item"], [F.desc("score"), F.asc_nulls_last("id")], limit)
