"""Nearest vectors in blocks against brute force on made-up vectors with many copies."""

from __future__ import annotations

import numpy as np
import pytest

from ratingflow.plans import vectors


@pytest.mark.parametrize("block_rows", [65_536, 60])
def test_copies_zero_and_close_vectors(spark, block_rows):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(700, 8)).astype(np.float32)
    data[100:400] = data[0]
    data[400:450] = data[1] + rng.normal(scale=1e-5, size=(50, 8))
    data[7] = 0
    rows = [(i, v) for i, v in enumerate(data.tolist())] + [(700, None)]
    got = vectors.nearest_neighbours(spark.createDataFrame(rows, "id long, v array<float>"), "id", "v", n=5, block_rows=block_rows).collect()
    found = {(r["vec_id"], r["rank"]): (r["neighbour_id"], r["similarity"]) for r in got}
    wide = data.astype(np.float64)
    norms = np.sqrt((wide * wide).sum(axis=1))
    assert len(got) == len(found) == 699 * 5 and {a for a, _ in found} == set(range(700)) - {7}
    for i in set(range(700)) - {7}:
        sims = np.array([(wide[i] * v).sum() / norms[i] / m if m else -2 for v, m in zip(wide, norms)])
        sims[i] = -2
        assert [found[i, k][1] for k in range(1, 6)] == pytest.approx(np.sort(sims)[:-6:-1], abs=1e-12)
        assert all(found[i, k][1] == pytest.approx(sims[found[i, k][0]], abs=1e-12) for k in range(1, 6))
    assert [found[0, k][0] for k in range(1, 6)] == [100, 101, 102, 103, 104]
    assert [found[399, k][0] for k in range(1, 6)] == [0, 100, 101, 102, 103]


def test_vectors_travel_once_for_each_block(spark):
    """A few thousand vectors in small blocks: each is copied once per block, not twice."""
    data = spark.range(2000).selectExpr("id", "array(cast(id % 97 as float), 1f, cast(id % 13 as float)) AS v")
    plan = vectors.nearest_neighbours(data, "id", "v", block_rows=100)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1
