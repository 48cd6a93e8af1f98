"""Near-duplicate texts by a chosen-path similarity join.

A text is the set of its runs of five words, and two texts are linked when the Jaccard
similarity of their sets is high enough. Texts with equal sets are handled as one.

The join works on MinHash sketches. Every run deals the texts into buckets by randomly
chosen tokens of their sketches: similar texts share about one chosen token, others
hardly ever. Buckets that are still large are dealt again by further tokens; small ones
are compared all with all. Enough runs are made to find nearly every similar pair. Only
rows whose signatures agree become candidates, so that pages of one template don't end up
together. The candidates form groups, and within each group the texts themselves are
compared exactly, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import limit_text_batches
from ratingflow.llm.bloom import rows_with_ids, without_ids
from ratingflow.llm.components import connected_components
from ratingflow.operators.materialize import stage

SHINGLE = 5
SKETCH = 64
BINS = 256
SMALL_BUCKET = 16
LEVELS = 4
BLOCK = 1024
COLUMNS = 2048
SLICE = 1 << 14

_random = np.random.default_rng(20)
ORDER = _random.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)
HASHES = _random.integers(1, 1 << 63, SKETCH, dtype=np.uint64) | np.uint64(1)
PLACES = _random.integers(1, 1 << 63, SKETCH, dtype=np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_set(text: str) -> np.ndarray:
    """Sorted hashes of the different runs of five words, in lower case; of a shorter text, one for all its words."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    if not words:
        return hashes
    runs = np.zeros(max(1, len(words) - SHINGLE + 1), dtype=np.uint64)
    for i, factor in enumerate(ORDER[: len(words)]):
        runs += hashes[i : i + len(runs)] * factor
    return np.unique(_mix(runs))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH`` hash functions, the smallest value over the set."""
    smallest = np.full(SKETCH, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), SLICE):
        values = shingles[start : start + SLICE, None] * HASHES
        smallest = np.minimum(smallest, values.min(axis=0))
    return (smallest >> np.uint64(32)).astype(np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each of ``BINS`` equal ranges of hashes, one byte of the smallest hash of the sorted set in it; 0 if there is none."""
    found = np.zeros(BINS, dtype=np.uint8)
    bins, first = np.unique(shingles // np.uint64((1 << 64) // BINS), return_index=True)
    found[bins.astype(np.int64)] = _mix(shingles[first]) % np.uint64(255) + np.uint64(1)
    return found


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sets by their signatures: the share of equal bins among those in use."""
    used = (a | b) > 0
    return ((a == b) & used).sum(axis=-1) / np.maximum(used.sum(axis=-1), 1)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, sketches, signatures = [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            sketches.append(sketch(shingles).tobytes())
            signatures.append(signature(shingles).tobytes())
        columns = [batch.column("id"), *(pa.array(values, pa.binary()) for values in (digests, sketches, signatures))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "sketch", "signature"])


def _matrix(values: pd.Series, kind: type = np.uint32) -> np.ndarray:
    return np.frombuffer(b"".join(values), dtype=kind).reshape(len(values), -1)


def _least_estimate(least: float) -> float:
    """An estimate that hardly any pair of similarity ``least`` falls below."""
    return least - 3 * math.sqrt(least * (1 - least) / BINS)


def _deal(least: float):
    """Deals each row into the buckets of the tokens that its path's hash function chooses, 1 / least on average."""
    limit = np.uint64(int((1 << 64) / (least * SKETCH)) - 1)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            path = batch["bucket"].to_numpy().astype(np.uint64)
            tokens = _mix(_matrix(batch["sketch"]).astype(np.uint64) * PLACES + PLACES) ^ _mix(path)[:, None]
            chosen = _mix(tokens)
            row, place = np.nonzero(chosen < limit)
            bucket = _mix(tokens[row, place] + np.uint64(1)).astype(np.int64)
            yield pd.DataFrame({"bucket": bucket, "id": batch["id"].to_numpy()[row]})

    return deal


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Batches sorted by ``keys``, cut anew so that no group is split."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        start = int(last.argmax())
        if start:
            yield batch.iloc[:start]
        rest = batch.iloc[start:]
    if rest is not None and len(rest):
        yield rest


def _similar_in_bucket(least: float):
    """Pairs within each small bucket that are similar by their signatures."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_groups(batches, ["bucket"]):
            bucket, ids, values = batch["bucket"].to_numpy(), batch["id"].to_numpy(), _matrix(batch["signature"], np.uint8)
            for step in range(1, SMALL_BUCKET):
                pairs = np.nonzero(bucket[:-step] == bucket[step:])[0]
                if not len(pairs):
                    break
                pairs = pairs[similarity(values[pairs], values[pairs + step]) >= _least_estimate(least)]
                yield pd.DataFrame({"a": ids[pairs], "b": ids[pairs + step]})

    return compare


def _tie_to_first(least: float):
    """Tells for each row of a large bucket whether it is similar to the bucket's first one."""

    def tie(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = similarity(_matrix(batch["signature"], np.uint8), _matrix(batch["first_signature"], np.uint8))
            yield batch.drop(columns="first_signature").assign(tied=near >= _least_estimate(least))

    return tie


def _search_blocks(least: float):
    """Pairs that connect a block of sought rows with the similar ones in a part of their bucket, at most one for each row."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = ["bucket", "block", "part"]
        for batch in whole_groups(batches, keys):
            for _, group in batch.groupby(keys, sort=False):
                sought, rows = group[group["sought"]], group[~group["sought"]]
                if sought.empty or rows.empty:
                    continue
                values = _matrix(rows["signature"], np.uint8)
                near = np.stack([similarity(v, values) for v in _matrix(sought["signature"], np.uint8)]) >= _least_estimate(least)
                label, none = np.arange(len(rows)), len(rows)
                while True:  # the smallest place reachable over similar rows
                    lowest = np.where(near, label, none).min(axis=1)
                    lower = np.minimum(label, np.where(near, lowest[:, None], none).min(axis=0))
                    if (lower == label).all():
                        break
                    label = lower
                ids, found = rows["id"].to_numpy(), lowest < none
                yield pd.DataFrame({"a": sought["id"].to_numpy()[found], "b": ids[lowest[found]]})
                yield pd.DataFrame({"a": ids, "b": ids[label]}).query("a != b")

    return search


def _connect_large(large: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs ``a``, ``b`` that connect the similar rows of ``large`` buckets (``bucket``, ``id``, ``size``, ``first``).

    Rows similar to their bucket's first one are tied to it and need no comparison with one
    another. Only the others are sought in the whole bucket, block by block.
    """
    kind = dict(sets.dtypes)["id"]
    signatures = sets.select("id", "signature")
    firsts = signatures.toDF("first", "first_signature")
    rows = stage(
        large.join(signatures, "id")
        .join(firsts, "first")
        .select("bucket", "id", "first", "size", "signature", "first_signature")
        .mapInPandas(_tie_to_first(least), f"bucket long, id {kind}, first {kind}, size long, signature binary, tied boolean"),
        "large-buckets",
    )
    ties = rows.filter("tied and id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    loose = stage(rows.filter("not tied").groupBy("bucket").agg(F.count("*").alias("loose")), "loose-rows")
    last_part, last_block = (F.ceil(F.col(c) / BLOCK) - 1 for c in ("size", "loose"))
    zero, place = F.lit(0).cast("long"), F.xxhash64("id")
    rows = rows.join(loose, "bucket")
    sought = rows.filter("not tied").select(
        "bucket",
        F.pmod(place, last_block + 1).alias("block"),
        F.explode(F.sequence(zero, last_part)).alias("part"),
        F.lit(True).alias("sought"),
        "id",
        "signature",
    )
    searched = rows.select(
        "bucket",
        F.explode(F.sequence(zero, last_block)).alias("block"),
        F.pmod(place, last_part + 1).alias("part"),
        F.lit(False).alias("sought"),
        "id",
        "signature",
    )
    blocks = sought.union(searched).repartition("bucket", "block", "part").sortWithinPartitions("bucket", "block", "part")
    return ties.union(blocks.mapInPandas(_search_blocks(least), f"a {kind}, b {kind}"))


def runs_needed(least: float, recall: float) -> int:
    """How many runs find a pair of similarity ``least`` with a chance of ``recall``, if it is settled at the last level.

    Such a pair has to share a chosen token at every level. The chance depends on how many
    places of the two sketches agree, which is the same in all runs.
    """
    agree = np.arange(SKETCH + 1)
    weight = np.array([math.comb(SKETCH, int(k)) * least**k * (1 - least) ** (SKETCH - k) for k in agree])
    found = np.ones(SKETCH + 1)
    for _ in range(LEVELS):
        found = 1 - (1 - found / (least * SKETCH)) ** agree
    runs = 1
    while weight @ (1 - found) ** runs > 1 - recall:
        runs += 1
    return runs


def candidate_pairs(sets: DataFrame, least: float, recall: float) -> DataFrame:
    """Pairs ``a``, ``b`` that connect nearly all similar ``sets`` (``id``, ``sketch``, ``signature``).

    A bucket that stays large after all levels holds many near copies, or pages of one
    template. Its near copies are paired with its first row instead of with each other.
    """
    runs = runs_needed(least, recall)
    kind = dict(sets.dtypes)["id"]
    schema = f"bucket long, id {kind}"
    start = sets.withColumn("bucket", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs).cast("long"))))
    pairs = []
    for level in range(1, LEVELS + 1):
        dealt = stage(start.select("bucket", "id", "sketch").mapInPandas(_deal(least), schema), "buckets")
        sizes = dealt.groupBy("bucket").agg(F.count("*").alias("size"), F.min("id").alias("first")).filter("size > 1")
        shared = stage(dealt.join(sizes, "bucket"), "shared-buckets")
        small = shared.filter(F.col("size") <= SMALL_BUCKET).select("bucket", "id").join(sets.select("id", "signature"), "id")
        compared = small.select("bucket", "id", "signature").repartition("bucket").sortWithinPartitions("bucket")
        pairs.append(compared.mapInPandas(_similar_in_bucket(least), f"a {kind}, b {kind}"))
        large = shared.filter(F.col("size") > SMALL_BUCKET)
        if large.isEmpty():
            break
        if level == LEVELS:
            pairs.append(_connect_large(large, sets, least))
        start = large.select("bucket", "id").join(sets, "id")
    found = pairs[0]
    for more in pairs[1:]:
        found = found.union(more)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _links(sets: list[np.ndarray], least: float) -> np.ndarray:
    """Which of the sets are similar: a matrix of booleans."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, found_in = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = found_in > 1  # what only one set has is in no intersection
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(shared.sum()), COLUMNS):
        here = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        part = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        part[row[here], column[here] - start] = 1
        common += part @ part.T
    linked = common >= least * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(linked, False)
    return linked


def _compare_group(least: float):
    """For each text of a group's pair of blocks: how many texts it is linked to, and a chain to one of them."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_groups(batches, ["component", "low", "high"]):
            out = []
            for (_, low, high), group in batch.groupby(["component", "low", "high"], sort=False):
                linked = _links([shingle_set(t) for t in group["text"]], least)
                block, ids = group["block"].to_numpy(), group["id"].to_numpy()
                if low != high:
                    linked &= block[:, None] != block
                root = np.arange(len(ids))
                while True:  # the smallest place reachable over links
                    lower = np.minimum(root, np.where(linked, root, len(ids)).min(axis=1))
                    if (lower == root).all():
                        break
                    root = lower
                out.append(pd.DataFrame({"id": ids, "links": linked @ group["copies"].to_numpy(), "root": ids[root]}))
            yield pd.concat(out)

    return compare


def similar_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8, recall: float = 0.99
) -> DataFrame:
    """One row per document: ``id_col``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose similarity is ``least`` or more, and
    ``class_id`` is the smallest id among all that are linked directly or through others.
    Case and white space don't count. Null texts and texts without words are linked to
    nothing. Rows with equal texts are linked with one another, also where they repeat an
    id. Ids must not be null. An empty table gives an empty result.
    """
    limit_text_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = dict(texts.dtypes)["id"]
    sketches = stage(texts.mapInArrow(_sketches, f"id {kind}, digest binary, sketch binary, signature binary"), "sketches")
    sets = stage(
        sketches.filter("digest is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.max("sketch").alias("sketch"), F.max("signature").alias("signature")),
        "text-sets",
    )
    groups = connected_components(candidate_pairs(sets.select("id", "sketch", "signature"), least, recall))
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    members = stage(
        groups.withColumnRenamed("node", "id").join(sizes, "component").join(sets.select("id", "copies"), "id"), "group-members"
    )
    blocks = F.ceil(F.col("size") / BLOCK)
    block, other = F.col("block"), F.col("other")
    rows = (
        rows_with_ids(texts, "id", members.select("id"))[0]
        .join(members, "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumns({"low": F.least(block, other), "high": F.greatest(block, other)})
        .repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high")
    )
    compared = stage(
        rows.select("component", "low", "high", "block", "id", "copies", "text").mapInPandas(
            _compare_group(least), f"id {kind}, links long, root {kind}"
        ),
        "compared-texts",
    )
    classes = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    result = (
        sets.select("digest", "id", "copies")
        .join(links, "id", "left")
        .join(classes.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "digest",
            F.coalesce("component", "id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return sketches.select("id", "digest").join(result, "digest", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id."""
    dropped = similar_texts(docs, id_col, text_col, least).filter(F.col(id_col) != F.col("class_id")).select(id_col)
    return without_ids(docs, id_col, stage(dropped, "similar-ids"))
