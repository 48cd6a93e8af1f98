"""SimHash fingerprints and BK-trees against plain comparisons, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from ratingflow.llm import batches, simhash

DOCS = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reachable(prints, radius):
    """For each place, the smallest place that is linked to it directly or through others."""
    smallest = {}
    for start in range(len(prints)):
        if start not in smallest:
            new = {start}
            while new:
                smallest |= dict.fromkeys(new, start)
                new = {j for i in new for j, p in enumerate(prints) if j not in smallest and (prints[i] ^ p).bit_count() <= radius}
    return smallest


@pytest.mark.parametrize("part_bytes", [7, 64, 1 << 22])
def test_fingerprint_of_odd_texts(monkeypatch, part_bytes):
    monkeypatch.setattr(batches.words_in_parts, "__defaults__", (part_bytes,))
    for text in ["", " \t", "One", "one TWO", "É é x y \x0bz\x1cw", "a b c", "a  b\nc D e f a b c" * 9, "long" * 40 + " word"]:
        assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_trees_find_all_within_the_radius():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 4)).astype(np.uint64)
    prints = np.unique(centres[rng.integers(0, 6, 400)] ^ np.bitwise_xor.reduce(flips, axis=1))
    tree = rng.integers(0, 3, len(prints))
    query, node = simhash.BkForest(tree, prints).search(tree, prints, 3)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    assert sorted(zip(query.tolist(), node.tolist())) == list(map(tuple, np.argwhere(near & (tree[:, None] == tree)).tolist()))


@pytest.mark.parametrize("block_rows", [20_000, 7])
def test_links_connect_the_same_fingerprints_as_all_pairs(spark, block_rows):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) & ~(1 << 63) for _ in range(20)}
    prints |= {p ^ 1 << rng.randrange(60) ^ 1 << rng.randrange(60) for p in list(prints)[:5] for _ in range(40)}
    prints = sorted(prints)
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = {(r["a"], r["b"]) for r in simhash.fingerprint_links(rows, block_rows=block_rows).collect()}
    assert all((a ^ b) for a, b in links)
    groups = {p: {p} for p in prints}
    for a, b in links:
        both = groups[a] | groups[b]
        groups |= dict.fromkeys(both, both)
    want = reachable(prints, 2)
    assert {p: min(groups[p]) for p in prints} == {p: prints[want[i]] for i, p in enumerate(prints)}


def test_near_duplicates(spark):
    rng = random.Random(2)
    base = [f"w{rng.randrange(999)}" for _ in range(2000)]
    edited = [*base[:500], "other", *base[501:]]
    texts = [None, " ".join(base), "", "one", " ".join(edited), "ONE", " \n ", " ".join(base).upper()]
    prints = [plain_fingerprint(t) for t in texts]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    assert {i: r["component_id"] for i, r in got.items()} == reachable(prints, 2)


def test_null_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c", ""), (7, "a b c", ""), (7, "a b c", ""), (None, "x y z", "")], DOCS)
    got = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == [(7, 7), (7, 7), (None, 7), (None, None)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
