"""Similar texts whose passages occur in many others."""

from __future__ import annotations

import numpy as np

from ratingflow.llm import jaccard_join
from ratingflow.llm.components import connected_components


def as_table(spark, sets):
    sets = [np.unique(s) for s in sets]
    rows = [(i, jaccard_join.sketch(s).tobytes(), jaccard_join.signature(s).tobytes()) for i, s in enumerate(sets)]
    return spark.createDataFrame(rows, "id long, sketch binary, signature binary")


def test_pairs_made_of_widely_shared_passages_are_found(spark):
    rng = np.random.default_rng(3)
    passages = rng.integers(1, 1 << 64, (24, 40), dtype=np.uint64)
    sets, pairs = [], 400
    for _ in range(pairs):
        shared = passages[rng.permutation(24)[:8]].ravel()
        sets += [np.concatenate([shared, rng.integers(1, 1 << 64, 36, dtype=np.uint64)]) for _ in range(2)]
    found = {(r["a"], r["b"]) for r in jaccard_join.candidate_pairs(as_table(spark, sets), 0.8, 0.99).collect()}
    assert sum((2 * i, 2 * i + 1) in found for i in range(pairs)) >= 0.985 * pairs


def test_pages_of_one_template_form_no_group_but_their_copies_do(spark):
    rng = np.random.default_rng(4)
    template = rng.integers(1, 1 << 64, 200, dtype=np.uint64)
    sets = [np.concatenate([template, rng.integers(1, 1 << 64, 100, dtype=np.uint64)]) for _ in range(2000)]
    copies = {len(sets) + n: i for n, i in enumerate(range(0, 2000, 50))}
    sets += [np.concatenate([sets[i][:-10], rng.integers(1, 1 << 64, 10, dtype=np.uint64)]) for i in copies.values()]
    groups = connected_components(jaccard_join.candidate_pairs(as_table(spark, sets), 0.8, 0.99)).collect()
    assert {r["node"]: r["component"] for r in groups if r["node"] != r["component"]} == copies


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(5)
    for size in (1, 40, 300, 5000):
        values = rng.integers(1, 1 << 64, 3 * size, dtype=np.uint64)
        a, b = (jaccard_join.signature(np.unique(v)) for v in (values[: 2 * size], values[size:]))
        assert jaccard_join.similarity(a, a) == 1
        assert abs(jaccard_join.similarity(a, b) - 1 / 3) < 0.12 or size == 1
