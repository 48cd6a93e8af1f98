"""Bounds of the search for benchmark items, on made-up texts of few different words."""

from __future__ import annotations

import numpy as np

from ratingflow.llm import decontaminate


def test_few_passages_without_an_item_are_scored(monkeypatch):
    rng = np.random.default_rng(8)
    words = np.array([f"w{i}" for i in range(2000)])

    def prose(n):
        return words[(2000 * rng.random(n) ** 3).astype(int)].tolist()

    items = [(i, " ".join(prose(40)), None) for i in range(200)]
    texts = [prose(400) for _ in range(100)]
    texts[7][100:140] = items[5][1].split()
    index = decontaminate.BenchmarkIndex(items)
    scored = []
    look_up = decontaminate.Postings.look_up

    def counted(postings, terms):
        if postings is index.postings:
            scored.append(len(terms))
        return look_up(postings, terms)

    monkeypatch.setattr(decontaminate.Postings, "look_up", counted)
    found = index.search(texts, 0.6, 0.8)
    assert [(n, leak["item_id"]) for n, leaks in enumerate(found) for leak in leaks] == [(7, 5)]
    assert sum(scored) < 0.1 * sum(len(set(t)) for t in texts)


def test_sparse_keys_give_the_same_sums():
    keys, values = np.array([5, 2, 5, 9]), np.array([1.0, 2.0, 3.0, 4.0])
    for size in (10, 10**15):
        found, sums = decontaminate.sums_by(keys, values, size)
        assert found.tolist() == decontaminate.different(keys, size).tolist() == [2, 5, 9] and sums.tolist() == [2, 4, 4]
