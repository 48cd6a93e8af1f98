"""Language identification with a string kernel.

Two texts are as similar as the share of character n-grams (one to ``MAX_GRAM``
characters) that both contain: a blended-spectrum presence kernel. Nyström landmarks
turn the kernel into a short vector per text, and one-versus-rest kernel ridge
regression learns a weight vector per language. Both together come to one weight per
n-gram of the landmarks and language, so scoring a text is looking up its n-grams and
adding their weights. N-grams are told apart exactly, however many a long text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import limit_text_batches
from ratingflow.llm.columns import free_name

MAX_GRAM = 3
SLICE_CHARS = 1 << 18
CHAR_BITS = np.uint64(21)
UNDETERMINED = "und"


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def grams(text: str) -> np.ndarray:
    """The different n-grams of a text in lower case, as sorted numbers that hold their characters.

    Long texts are read slice by slice, so memory grows only with the number of different n-grams.
    """
    found = np.zeros(0, dtype=np.uint64)
    for start in range(0, len(text), SLICE_CHARS):
        part = text[start : start + SLICE_CHARS + MAX_GRAM - 1].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
        gram, parts = codes, [codes]
        for length in range(1, min(MAX_GRAM, len(codes))):
            gram = (gram[:-1] << CHAR_BITS) | codes[length:]
            parts.append(gram)
        new = distinct(np.concatenate(parts))
        found = distinct(np.concatenate([found, new])) if len(found) else new
    return found


def weight_sums(texts: list[str], vocabulary: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For every text, the sum of its n-grams' rows in ``weights``, over the root of its number of n-grams."""
    sums = np.zeros((len(texts), weights.shape[1]))
    for row, text in enumerate(texts):
        own = grams(text)
        place = np.minimum(np.searchsorted(vocabulary, own), len(vocabulary) - 1)
        known = place[vocabulary[place] == own]
        sums[row] = weights[known].sum(axis=0, dtype=np.float64) / np.sqrt(max(len(own), 1))
    return sums


@dataclass
class LanguageModel:
    """The landmarks' n-grams, sorted, and a weight for each n-gram and language."""

    languages: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        return weight_sums(texts, self.vocabulary, self.weights)


#: Gives every text the undetermined language and the score 0.
NO_MODEL = LanguageModel([UNDETERMINED], np.zeros(1, dtype=np.uint64), np.zeros((1, 1), dtype=np.float32))


def fit(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    per_language: int = 500,
    landmarks: int = 192,
    ridge: float = 1e-2,
) -> LanguageModel:
    """A model learnt from about ``per_language`` texts of each language.

    The texts are picked by a hash of their ids, so repeated runs pick the same. Rows
    without a label or a letter are left out. Texts never reach the Spark driver, only the
    n-grams of about ``landmarks`` of them, and a number for each picked text and landmark.
    Without any text to learn from, the model answers ``und`` to all.
    """
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text")
    ).filter("label is not null")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return NO_MODEL
    wanted = F.lit(0.0)
    for label, count in counts.items():
        wanted = F.when(F.col("label") == label, min(1.0, per_language / count)).otherwise(wanted)
    limit_text_batches(labelled.sparkSession)
    picked = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < wanted * 1_000_000).filter(has_letter(F.col("text")))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"grams": [grams(text).tobytes() for text in batch["text"]]})

    share = landmarks / sum(min(per_language, count) for count in counts.values())
    points = picked.filter(F.pmod(F.xxhash64("id", F.lit("landmark")), F.lit(1_000_000)) < share * 1_000_000)
    chosen = sorted(bytes(r["grams"]) for r in points.select("text").mapInPandas(pack, "grams binary").collect())
    if not chosen:
        return NO_MODEL
    sets = [np.frombuffer(packed, dtype=np.uint64) for packed in chosen]
    vocabulary = distinct(np.concatenate(sets))
    presence = np.zeros((len(vocabulary), len(sets)), dtype=np.uint8)
    for column, own in enumerate(sets):
        presence[np.searchsorted(vocabulary, own), column] = 1
    roots = np.sqrt([len(own) for own in sets])
    sent = labelled.sparkSession.sparkContext.broadcast((vocabulary, presence))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shared = weight_sums(batch["text"].tolist(), *sent.value)
            yield pd.DataFrame({"label": batch["label"].to_numpy(), "shared": [row.tobytes() for row in shared]})

    compared = picked.select("label", "text").mapInPandas(compare, "label string, shared binary").collect()
    sample = sorted((r["label"], bytes(r["shared"])) for r in compared)
    languages = sorted({label for label, _ in sample})
    targets = np.array([[label == language for language in languages] for label, _ in sample], dtype=np.float64)

    # The kernel: shared n-grams over the geometric mean of both texts' own counts.
    kernel = np.array([np.frombuffer(shared) for _, shared in sample]) / roots
    dense = presence.astype(np.float32)
    # Nyström: vectors whose inner products are the kernel as the landmarks see it.
    values, vectors = np.linalg.eigh((dense.T @ dense).astype(np.float64) / np.outer(roots, roots))
    kept = values > 1e-6 * values.max()
    to_vector = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ to_vector
    gram = features.T @ features + ridge * len(sample) / len(languages) * np.eye(features.shape[1])
    weights = to_vector @ np.linalg.solve(gram, features.T @ targets)
    return LanguageModel(languages, vocabulary, dense @ (weights / roots[:, None]).astype(np.float32))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1: the winning language's regression value).

    Whole texts are read. A text that is null or has no letter gets ``und`` and 0; equal
    texts get equal results; the first language in the alphabet wins a tie. Columns of
    ``docs`` with these two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    limit_text_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = sent.value
        for texts in batches:
            values = known.scores(texts.tolist())
            names = [known.languages[i] for i in values.argmax(axis=1)]
            yield pd.DataFrame({"lang_pred": names, "score": np.clip(values.max(axis=1), 0, 1)})

    result, letters = free_name(docs, "language_result"), has_letter(F.col(text_col))
    return docs.withColumn(result, classify(F.coalesce(F.col(text_col), F.lit("")))).select(
        *docs.columns,
        F.when(letters, F.col(result)["lang_pred"]).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(letters, F.col(result)["score"]).otherwise(0.0).alias("score"),
    )
