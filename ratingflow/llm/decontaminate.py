"""Finding benchmark items in training texts with a BM25 index and block-max WAND.

The benchmark items are indexed. Every passage of every text is a query, and the items
that score at least a given share of their own best score are retrieved. An upper bound
from the highest score of each word, then of each word in each block of items, rules out
nearly all items before any is scored. What is retrieved counts only if the item's
question, and its answer where there is one, overlap with the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ratingflow.llm.batches import limit_text_batches

ODD_GAP = re.compile(r"[^\w\x00-\x7F]+")
GAPS = bytes(c if c > 127 or re.match(r"\w", chr(c)) else 32 for c in range(256))
SHINGLE = 5
BLOCK_ITEMS = 4
ITEMS_PER_INDEX = 50_000
BATCH_WORDS = 50_000
# Terms of a passage that can't reach this share of the threshold together are left out of the blocks' bounds.
WEAK_SHARE = 0.25
# Keys are flagged or summed up in an array over all possible keys if it takes no more memory than this.
BYTES_PER_KEY = 64
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words_of(text: str | None) -> list[str]:
    """Runs of letters, digits and underscores, in lower case."""
    text = (text or "").lower()
    if not text.isascii():
        text = ODD_GAP.sub(" ", text)
    return text.encode().translate(GAPS).decode().split()


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; of a shorter text, all its words."""
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def overlap(part: list[str], passage: list[str]) -> float:
    own = shingles(part)
    size = min(SHINGLE, len(part))
    there = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)}
    return len(own & there) / len(own) if own else 1.0


def different(keys: np.ndarray, size: int) -> np.ndarray:
    """The different keys, sorted. All are below ``size``."""
    if size > BYTES_PER_KEY * len(keys):
        return np.unique(keys)
    seen = np.zeros(size, dtype=bool)
    seen[keys] = True
    return np.flatnonzero(seen)


def sums_by(keys: np.ndarray, values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different keys (below ``size``), sorted, and the sum of each one's values, which are positive."""
    if 8 * size > BYTES_PER_KEY * len(keys):
        found, at = np.unique(keys, return_inverse=True)
        return found, np.bincount(at, values, minlength=len(found))
    sums = np.bincount(keys, values)
    found = np.flatnonzero(sums)
    return found, sums[found]


@dataclass
class Postings:
    """For each term, the places it occurs in (sorted) and its score there."""

    starts: np.ndarray
    places: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, places: np.ndarray, scores: np.ndarray, count: int) -> Postings:
        order = np.lexsort((places, terms))
        return cls(np.searchsorted(terms[order], np.arange(count + 1)), places[order], scores[order])

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of every given term: its own index in ``terms``, a place, and its score there."""
        lengths = self.starts[terms + 1] - self.starts[terms]
        index = np.repeat(np.arange(len(terms)), lengths)
        at = np.arange(len(index)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + self.starts[terms][index]
        return index, self.places[at], self.scores[at]


class BenchmarkIndex:
    """BM25 scores of every term in every item, as shares of the item's own best score."""

    def __init__(self, items: list[tuple]):
        self.items = [(key, words_of(question), words_of(answer)) for key, question, answer in items]
        self.vocabulary: dict[str, int] = {}
        documents = [[self.vocabulary.setdefault(w, len(self.vocabulary)) for w in q + a] for _, q, a in self.items]
        lengths = np.array([len(d) for d in documents], dtype=np.float64)
        terms, places, counts = [], [], []
        for item, document in enumerate(documents):
            for term, count in zip(*np.unique(np.array(document, dtype=np.int64), return_counts=True), strict=True):
                terms.append(term)
                places.append(item)
                counts.append(count)
        term, place, count = np.array(terms, dtype=np.int64), np.array(places, dtype=np.int64), np.array(counts, dtype=np.float64)
        size = len(self.vocabulary)
        found_in = np.bincount(term, minlength=size)
        rarity = np.log1p((len(documents) - found_in + 0.5) / (found_in + 0.5))
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths / max(1.0, lengths.mean() if len(lengths) else 1.0))
        score = rarity[term] * count * (SATURATION + 1) / (count + norm[place])
        score = score / np.bincount(place, score, minlength=len(documents))[place] if len(score) else score
        # Terms are numbered by their highest score, so that a passage's sorted terms start with its weakest.
        highest = np.zeros(size)
        np.maximum.at(highest, term, score)
        order = np.argsort(highest, kind="stable")
        self.highest = highest[order]
        number = np.empty(size, dtype=np.int64)
        number[order] = np.arange(size)
        self.vocabulary = dict(zip(self.vocabulary, number.tolist(), strict=True))
        term = number[term]
        self.postings = Postings.of(term, place, score, size)
        blocks = -(-len(documents) // BLOCK_ITEMS)
        pair, pair_of = np.unique(term * max(1, blocks) + place // BLOCK_ITEMS, return_inverse=True)
        best = np.zeros(len(pair))
        np.maximum.at(best, pair_of, score)
        self.blocks = Postings.of(pair // max(1, blocks), pair % max(1, blocks), best, size)
        self.block_count = max(1, blocks)
        self.stride = int(lengths.max()) if len(lengths) else 1

    def retrieve(self, passage: np.ndarray, term: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(passage, item, score) of all items that score at least ``least``.

        ``passage`` and ``term`` list each passage's different terms, both sorted.
        """
        highest = self.highest[term]
        total = np.cumsum(highest)
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        lengths = np.diff(starts, append=len(passage))
        running = total - np.repeat(total[starts] - highest[starts], lengths)
        possible = np.repeat(running[starts + lengths - 1] >= least - 1e-9, lengths)
        # A passage's weakest terms count in full for every block. The few they add leave room for close bounds.
        needed = possible & (running >= least * WEAK_SHARE - 1e-9)
        count = int(passage[-1]) + 1
        weak = np.bincount(passage[~needed], highest[~needed], minlength=count)
        index, block, best = self.blocks.look_up(term[needed])
        key, bound = sums_by(passage[needed][index] * self.block_count + block, best, count * self.block_count)
        key = key[bound + weak[key // self.block_count] >= least - 1e-9]
        # Only items of the blocks left are scored.
        left = np.zeros(count, dtype=bool)
        left[key // self.block_count] = True
        keep = left[passage]
        passage, term = passage[keep], term[keep]
        index, item, score = self.postings.look_up(term)
        keep = np.isin(passage[index] * self.block_count + item // BLOCK_ITEMS, key)
        pair, score = sums_by(passage[index][keep] * len(self.items) + item[keep], score[keep], count * len(self.items))
        keep = score >= least
        return pair[keep] // len(self.items), pair[keep] % len(self.items), score[keep]

    def search(self, texts: list[list[str]], least_score: float, least_overlap: float) -> list[list[dict]]:
        """The items found in each text (given as words), each once, with their best overlap."""
        found: list[dict] = [{} for _ in texts]
        if not texts or not self.vocabulary:
            return [[] for _ in texts]
        known = [np.fromiter(map(self.vocabulary.get, words, repeat(-1)), dtype=np.int64, count=len(words)) for words in texts]
        # Passages are twice as long as the longest item and start half a passage apart, so one of them holds any item whole.
        counts = [len(words) // self.stride + 1 for words in texts]
        offsets = np.concatenate([[0], np.cumsum(counts)])
        term = np.concatenate(known)
        half = np.concatenate([offsets[i] + np.arange(len(k)) // self.stride for i, k in enumerate(known)])
        first = np.concatenate([np.arange(len(k)) < self.stride for k in known])
        seen = term >= 0
        both = np.concatenate([half[seen] * len(self.vocabulary) + term[seen], (half[seen & ~first] - 1) * len(self.vocabulary) + term[seen & ~first]])
        pairs = different(both, int(offsets[-1]) * len(self.vocabulary))
        if not len(pairs):
            return [[] for _ in texts]
        passages, items, scores = self.retrieve(pairs // len(self.vocabulary), pairs % len(self.vocabulary), least_score)
        for passage, item, score in zip(passages.tolist(), items.tolist(), scores.tolist(), strict=True):
            row = int(np.searchsorted(offsets, passage, side="right")) - 1
            start = (passage - int(offsets[row])) * self.stride
            words = texts[row][start : start + 2 * self.stride]
            key, question, answer = self.items[item]
            q, a = overlap(question, words), overlap(answer, words)
            best = found[row].get(item)
            if min(q, a) >= least_overlap and (not best or (q, a) > (best["question_overlap"], best["answer_overlap"])):
                found[row][item] = {"item_id": key, "first_word": start, "score": score, "question_overlap": q, "answer_overlap": a}
        return [list(f.values()) for f in found]


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    question_col: str = "text",
    answer_col: str | None = None,
    least_score: float = 0.6,
    least_overlap: float = 0.8,
    name: str = "leaks",
) -> DataFrame:
    """``docs`` with the benchmark items that each whole text contains, in column ``name`` (replaced if present).

    Every leak has the item's id, the passage's first word, the score as a share of the
    item's best score, and the overlaps: the share of runs of five words of the question
    (and of the answer) that the passage holds. Case and punctuation don't count. Texts
    and items without words match nothing; items with equal texts are all found. An empty
    benchmark finds nothing. Each index that is sent to the executors holds at most
    ``ITEMS_PER_INDEX`` items; a larger benchmark gets several indexes, and every text is
    matched with all of them.
    """
    kind = dict(benchmark.dtypes)[item_col]
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    items = benchmark.select(F.col(item_col), F.col(question_col), answer)
    parts = -(-items.count() // ITEMS_PER_INDEX)
    found = [F.array().cast(f"array<{leak_type(kind)}>")]
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64(*items.columns[:2]), F.lit(parts)) == part) if parts > 1 else items
        index = BenchmarkIndex(sorted((tuple(r) for r in own.collect()), key=str))
        found.append(_search(docs, index, kind, least_score, least_overlap)(F.coalesce(F.col(text_col), F.lit(""))))
    return docs.drop(name).withColumn(name, reduce(F.concat, found))


def leak_type(item_kind: str) -> str:
    return f"struct<item_id:{item_kind},first_word:int,score:double,question_overlap:double,answer_overlap:double>"


def _search(docs: DataFrame, index: BenchmarkIndex, kind: str, least_score: float, least_overlap: float):
    limit_text_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(index)

    result = to_arrow_type(DataType.fromDDL(f"array<{leak_type(kind)}>"))

    @F.arrow_udf(f"array<{leak_type(kind)}>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found: list[list[dict]] = []
            group: list[list[str]] = []
            size = 0
            for text in texts:
                group.append(words_of(text.as_py()))
                size += len(group[-1])
                if size >= BATCH_WORDS:
                    found += sent.value.search(group, least_score, least_overlap)
                    group, size = [], 0
            yield pa.array(found + sent.value.search(group, least_score, least_overlap), result)

    return search
