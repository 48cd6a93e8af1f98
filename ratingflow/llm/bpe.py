"""Byte-level BPE encoding and decoding, with long texts encoded in parallel.

A long text is cut into pieces that separate tasks encode. Cuts lie where the tokenizer
splits the text anyway. Where it doesn't for a long way (text without blanks), the
unsplit part is halved until the halves are short enough, and the encoded halves are
joined again as a tree: a window of tokens around each join is encoded anew, and grows
until its first and last tokens agree with both sides. From there on all neighbouring
tokens are as in an encoding of the whole, so the result is the same.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratingflow.llm.batches import limit_text_batches
from ratingflow.llm.columns import free_name
from ratingflow.operators.materialize import stage

PIECE_CHARS = 1 << 16
BATCH_CHARS = 1 << 18
WINDOW_TOKENS = 4
# The tokenizer always splits between a letter, digit or underscore and a blank or line break.
SPLIT = re.compile(r"(?<=\w)(?=[ \n])")
# White space as tokenizers see it; the four separator signs are none.
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
# A word with the white space before it, or white space at the end.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
# Words are forgotten when they have more characters than this.
KNOWN_CHARS = 2 << 20


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON, checked to be of the kind whose texts can be cut.

    The file is read on the Spark driver only and sent to the executors.
    """
    with open(path, encoding="utf-8") as file:
        source = file.read()
    parts = json.loads(source)
    pre = parts.get("pre_tokenizer") or {}
    if parts["model"]["type"] != "BPE" or parts.get("normalizer") or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space"):
        raise ValueError("only byte-level BPE tokenizers without normalizer and prefix space are supported")
    if any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]):
        raise ValueError("special tokens with white space or position rules are not supported")
    return source


@lru_cache(maxsize=2)
def load_tokenizer(source: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task on each core already
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def token_bytes(source: str) -> pa.Array:
    """The bytes that each token id stands for, and an empty entry at the end for unknown ids.

    A vocabulary writes every byte as one visible sign: printable Latin-1 signs stand for
    themselves, and the other bytes, in order, for the signs from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    sign = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = load_tokenizer(source).get_vocab(with_added_tokens=True)
    table = [b""] * (max(vocabulary.values(), default=-1) + 2)
    for token, number in vocabulary.items():
        table[number] = bytes(sign[s] for s in token) if all(s in sign for s in token) else token.encode()
    return pa.array(table, pa.binary())


def _text(tokenizer: Tokenizer, joined: bytes, ids: pa.ListScalar) -> str:
    try:
        return joined.decode()
    except UnicodeDecodeError:
        return tokenizer.decode(ids.as_py(), skip_special_tokens=False)


class WordEncoder:
    """Encodes texts word by word and remembers the words, most of which come again and again.

    A tokenizer always splits a text where white space follows something else, so a word with
    the white space before it has the same tokens wherever it stands.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known: dict[str, bytes] = {}
        self._chars = 0

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of each text, encoded in batches of bounded size."""
        ids: list[np.ndarray] = []
        batch: list[list[str]] = []
        size = 0
        for text in texts:
            if batch and size + len(text) > BATCH_CHARS:
                ids += self._encode(batch)
                batch, size = [], 0
            batch.append(WORD.findall(text))
            size += len(text)
        return ids + self._encode(batch)

    def _encode(self, texts: list[list[str]]) -> list[np.ndarray]:
        if self._chars > KNOWN_CHARS:
            self._known, self._chars = {}, 0
        new = list(set().union(*texts).difference(self._known))
        for word, encoded in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self._known[word] = np.array(encoded.ids, dtype=np.int32).tobytes()
            self._chars += len(word)
        return [np.frombuffer(b"".join(map(self._known.__getitem__, words)), dtype=np.int32) for words in texts]


@lru_cache(maxsize=2)
def word_encoder(source: str) -> WordEncoder:
    return WordEncoder(load_tokenizer(source))


def cut(tokenizer: Tokenizer, text: str, limit: int = PIECE_CHARS) -> list[tuple[str, bool]]:
    """Pieces of at most about ``limit`` characters that make up ``text``, each with whether it goes on
    inside what the tokenizer leaves unsplit (so that its join with the piece before must be encoded anew)."""
    pieces: list[tuple[str, bool]] = []
    start = 0
    while len(text) - start > limit:
        near = SPLIT.search(text, start + limit // 2, start + limit + 1)
        if near:
            pieces.append((text[start : near.start()], False))
            start = near.start()
            continue
        far = SPLIT.search(text, start + limit)
        end = far.start() if far else len(text)
        pieces += _cut_unsplit(tokenizer, text[start:end], limit)
        start = end
    return [*pieces, (text[start:], False)] if start < len(text) else pieces


def _cut_unsplit(tokenizer: Tokenizer, text: str, limit: int) -> list[tuple[str, bool]]:
    special = "|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values())
    pieces: list[tuple[str, bool]] = []
    for part in re.split(f"({special})", text) if special else [text]:
        if special and re.fullmatch(special, part):
            pieces.append((part, False))
            continue
        first = last = 0
        for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(part):
            if end - first > limit:
                # White space before a word is split in two; apart from that word, it must stay so.
                at = max(first, last) if WHITE_SPACE.fullmatch(part, last, start) else start
                pieces += [(p, False) for p in (part[first:at], part[at:start]) if p]
                first = start
                if end - start > limit:
                    pieces += [(half, i > 0) for i, half in enumerate(_halves(part[start:end], limit))]
                    first = end
            last = start
        if first < len(part):
            pieces.append((part[first:], False))
    return pieces


def _halves(text: str, limit: int) -> list[str]:
    if len(text) <= limit:
        return [text]
    middle = len(text) // 2
    return _halves(text[:middle], limit) + _halves(text[middle:], limit)


def join_halves(tokenizer: Tokenizer, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The encoding of two neighbouring parts of unsplit text from the encodings of each."""
    size = WINDOW_TOKENS
    while True:
        window = [*left[-size:].tolist(), *right[:size].tolist()]
        tokens = tokenizer.model.tokenize("".join(tokenizer.id_to_token(i) for i in window))
        joined = np.array([t.id for t in tokens], dtype=np.int32)
        left_agrees = size >= len(left) or joined[0] == left[-size]
        right_agrees = size >= len(right) or joined[-1] == right[size - 1]
        if left_agrees and right_agrees:
            return np.concatenate([left[:-size], joined, right[size:]])
        size *= 2


def join_pieces(tokenizer: Tokenizer, pieces: list[tuple[np.ndarray, bool]]) -> np.ndarray:
    """The encoding of a text from those of its pieces in order; neighbours are joined level by level."""
    parts: list[list[np.ndarray]] = []
    for ids, goes_on in pieces:
        if goes_on:
            parts[-1].append(ids)
        else:
            parts.append([ids])
    whole = []
    for halves in parts:
        while len(halves) > 1:
            pairs = [join_halves(tokenizer, *halves[i : i + 2]) for i in range(0, len(halves) - 1, 2)]
            halves = pairs + halves[len(pairs) * 2 :]
        whole += halves
    return np.concatenate(whole) if whole else np.array([], dtype=np.int32)


class BpeCodec:
    """Encodes and decodes columns with one tokenizer (given as ``read_tokenizer`` returns it)."""

    def __init__(self, spark: SparkSession, source: str, piece_chars: int = PIECE_CHARS):
        limit_text_batches(spark)
        self._source = spark.sparkContext.broadcast(source)
        self._limit = piece_chars

    def _encode(self, text: Column) -> Column:
        source = self._source

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = word_encoder(source.value)
            for texts in batches:
                ids = encoder.encode(text.as_py() for text in texts)
                offsets = np.cumsum([0, *map(len, ids)])
                values = np.concatenate(ids) if ids else np.array([], dtype=np.int32)
                yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))

        return encode(F.coalesce(text, F.lit("")))

    def encode(self, docs: DataFrame, text_col: str = "text", name: str = "token_ids") -> DataFrame:
        """``docs`` with the token ids of each whole text in column ``name`` (replaced if present).

        Special tokens' strings in a text become those tokens; none are added. Null and
        empty texts have no tokens. Repeated rows stay repeated.
        """
        docs = docs.drop(name)
        long_text = F.coalesce(F.char_length(text_col) > self._limit, F.lit(False))
        short = docs.filter(~long_text).withColumn(name, self._encode(F.col(text_col)))
        return short.unionByName(self._encode_long(docs.filter(long_text), text_col, name))

    def _encode_long(self, docs: DataFrame, text_col: str, name: str) -> DataFrame:
        source, limit = self._source, self._limit

        @F.pandas_udf("array<struct<piece:string,goes_on:boolean>>")
        def pieces(texts: pd.Series) -> pd.Series:
            tokenizer = load_tokenizer(source.value)
            return pd.Series([[{"piece": p, "goes_on": g} for p, g in cut(tokenizer, text, limit)] for text in texts])

        @F.pandas_udf("array<int>")
        def join(parts: pd.Series) -> pd.Series:
            tokenizer = load_tokenizer(source.value)
            return pd.Series([join_pieces(tokenizer, [(np.asarray(p["ids"], dtype=np.int32), p["goes_on"]) for p in row]) for row in parts])

        row, part = free_name(docs, "text_row"), free_name(docs, "text_parts")
        # Written once, so that the row numbers stay the same if a task runs again.
        numbered = stage(docs.withColumn(row, F.monotonically_increasing_id()), "long-texts")
        encoded = (
            numbered.select(row, F.posexplode(pieces(F.col(text_col))).alias("no", "p"))
            .select(row, "no", "p.piece", "p.goes_on")
            .repartition(row, "no")
            .select(row, "no", "goes_on", self._encode(F.col("piece")).alias("ids"))
            .groupBy(row)
            .agg(F.array_sort(F.collect_list(F.struct("no", "goes_on", "ids"))).alias(part))
            .withColumn(name, join(F.col(part)))
            .drop(part)
        )
        return numbered.join(encoded, row).select(*docs.columns, name)

    def decode(self, ids: Column) -> Column:
        """The text of an array of token ids, special tokens included; bytes that aren't UTF-8 become U+FFFD.

        Ids that the tokenizer doesn't know are left out.
        """
        source = self._source

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = load_tokenizer(source.value)
            table = token_bytes(source.value)
            for rows in batches:
                ids = rows.flatten().to_numpy()
                known = np.where((ids >= 0) & (ids < len(table) - 1), ids, len(table) - 1)
                offsets = np.concatenate([[0], np.cumsum(rows.value_lengths().to_numpy())])
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), table.take(pa.array(known))), b"")
                try:
                    yield texts.cast(pa.string())
                except pa.ArrowInvalid:
                    yield pa.array((_text(tokenizer, text.as_py(), row) for text, row in zip(texts, rows, strict=True)), pa.string())

        return decode(F.coalesce(ids, F.array().cast("array<int>")))
