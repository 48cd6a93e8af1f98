"""Near-duplicates by SimHash fingerprints, found with BK-trees.

A text's fingerprint has 64 bits, each decided by the majority of its runs of three
words. Two fingerprints that differ in at most ``RADIUS`` bits agree in at least one of
``RADIUS + 1`` bands of bits, so fingerprints are dealt into shards by each of their
bands, and every shard has a BK-tree: a node's children are keyed by their distance to
it, and a search follows only the edges whose distance is within the radius of its own.
The tree of a large shard is cut into blocks, each of which is sent to all tasks that
hold fingerprints to look up in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import text_batches, words_in_parts
from ratingflow.llm.components import connected_components
from ratingflow.llm.jaccard_join import whole_groups
from ratingflow.operators.materialize import stage

BITS = 64
RUN = 3
SEED = 42
RADIUS = 2
HASHES_AT_ONCE = 1 << 16
# A larger shard is cut into blocks of about so many fingerprints.
BLOCK = 20_000
SEARCHES_AT_ONCE = 4096
#: Lower-cases A-Z and turns ASCII white space into blanks; all other bytes stay.
WORD_TABLE = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes) -> int:
    """The fingerprint of a UTF-8 text; 0 if it has no word. A text of one or two words is a single run."""
    ones, runs, tail = np.zeros(BITS, dtype=np.int64), 0, []
    for part in words_in_parts(text, WORD_TABLE):
        words = tail + part
        for start in range(0, len(words) - RUN + 1, HASHES_AT_ONCE):
            some = words[start : start + HASHES_AT_ONCE + RUN - 1]
            ones += _ones(map(b" ".join, zip(*(some[i:] for i in range(RUN)), strict=False)))
        runs += max(0, len(words) - RUN + 1)
        tail = words[1 - RUN :]
    if not runs and tail:
        ones, runs = _ones([b" ".join(tail)]), 1
    return int(np.packbits(2 * ones > runs, bitorder="little").view(np.uint64)[0])


def _ones(runs: Iterator[bytes]) -> np.ndarray:
    """How many of the runs' hashes have each bit set."""
    hashes = np.array([xxhash.xxh64_intdigest(run, SEED) for run in runs], dtype=np.uint64)
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text.as_py()) for text in batch.column("text")], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"])


class BkForest:
    """BK-trees over different fingerprints, one for each value of ``tree``. Nodes are places in ``prints``."""

    def __init__(self, tree: np.ndarray, prints: np.ndarray):
        self.prints = prints
        self.trees, self.roots, own = np.unique(tree, return_index=True, return_inverse=True)
        at, left = self.roots[own], np.arange(len(prints))
        left = left[at != left]
        keys, children = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        while len(left):
            # Of those that reach a node at the same distance, the first becomes its child and the others go on there.
            key, first, place = np.unique(at[left] * (BITS + 1) + self._distance(left, at[left]), return_index=True, return_inverse=True)
            child = left[first]
            keys.append(key)
            children.append(child)
            at[left] = child[place]
            left = left[at[left] != left]
        order = np.argsort(np.concatenate(keys))
        self.keys, self.children = np.concatenate(keys)[order], np.concatenate(children)[order]

    def _distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.prints[a] ^ self.prints[b]).astype(np.int64)

    def search(self, tree: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``prints``, node) of the fingerprints within ``radius`` in the tree of each."""
        place = np.minimum(np.searchsorted(self.trees, tree), len(self.trees) - 1)
        query = np.nonzero(self.trees[place] == tree)[0]
        node, found = self.roots[place[query]], []
        while len(query):
            distance = np.bitwise_count(prints[query] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            found.append((query[near], node[near]))
            low = np.searchsorted(self.keys, node * (BITS + 1) + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.keys, node * (BITS + 1) + np.minimum(distance + radius, BITS), side="right")
            edges = high - low
            query = np.repeat(query, edges)
            node = self.children[np.arange(len(query)) + np.repeat(low - np.cumsum(edges) + edges, edges)]
        return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (query, node)


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives linked places the same root, the smallest of their group."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def _link(radius: int):
    """Each fingerprint with the one that stands for all it is linked to within its shard's pair of blocks."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = ["shard", "low", "high"]
        for batch in whole_groups(batches, keys):
            prints = batch["fingerprint"].to_numpy().astype(np.uint64)
            values = batch[keys].to_numpy()
            group = np.cumsum(np.concatenate([[0], (values[1:] != values[:-1]).any(axis=1)]))
            block = batch["block"].to_numpy()
            grown, asked = np.nonzero(block == values[:, 1])[0], np.nonzero(block == values[:, 2])[0]
            root = np.arange(len(batch))
            if len(grown):
                forest = BkForest(group[grown], prints[grown])
                for start in range(0, len(asked), SEARCHES_AT_ONCE):
                    some = asked[start : start + SEARCHES_AT_ONCE]
                    query, node = forest.search(group[some], prints[some], radius)
                    _unite(root, some[query], grown[node])
            linked = np.nonzero(root != np.arange(len(batch)))[0]
            signed = prints.view(np.int64)
            yield pd.DataFrame({"a": signed[linked], "b": signed[root[linked]]})

    return link


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, block_rows: int = BLOCK) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all of the different ``fingerprint`` values within ``radius`` bits of each other."""
    bands = radius + 1
    edges = [BITS * i // bands for i in range(bands + 1)]
    shards = F.array(
        *[
            F.xxhash64(F.lit(i), F.shiftrightunsigned(F.shiftleft("fingerprint", BITS - high), BITS - high + low))
            for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
        ]
    )
    dealt = stage(prints.select("fingerprint", F.explode(shards).alias("shard")), "fingerprint-shards")
    sizes = dealt.groupBy("shard").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / block_rows)
    block, other = F.col("block"), F.col("other")
    rows = (
        dealt.join(stage(sizes, "shard-sizes"), "shard")
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("shard", F.least(block, other).alias("low"), F.greatest(block, other).alias("high"), "block", "fingerprint")
        .repartition("shard", "low", "high")
        .sortWithinPartitions("shard", "low", "high")
    )
    return rows.mapInPandas(_link(radius), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = RADIUS) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the smallest id among all that are reachable over links. Only A-Z
    are lower-cased, and only ASCII white space separates words. Null texts and texts
    without words have the fingerprint zero and are linked like any other. A null id keeps
    its row and names no component, unless no row of the component has an id. Repeated
    rows stay repeated, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    with text_batches(docs.sparkSession):
        prints = stage(texts.mapInArrow(_fingerprints, f"id {dict(texts.dtypes)['id']}, fingerprint long"), "fingerprints")
    firsts = stage(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "first-fingerprints")
    groups = connected_components(fingerprint_links(firsts, radius)).withColumnRenamed("node", "fingerprint")
    members = stage(groups.join(firsts, "fingerprint"), "linked-fingerprints")
    names = stage(members.groupBy("component").agg(F.min("first_id").alias("component_id")), "component-names")
    named = members.join(names, "component").select("fingerprint", "component_id")
    labels = firsts.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(stage(labels, "fingerprint-labels"), "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
