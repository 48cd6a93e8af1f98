"""Ranked search against SQL over the same tables, and on small made-up ones."""

from __future__ import annotations

import os
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from ratingflow.llm import lexical_search, queries
from tests.compare import assert_same_rows
from tests.tables import write_tables

DOCS = "doc_id long, text string, rank int, score int"
ITEMS = "item_id long, text string, doc_id int"


def test_ranks_equal_sql(spark, sf001):
    assert_same_rows(queries.ranked_documents(spark, sf001), sf001, queries.RANKED_DOCUMENTS_SQL)


@pytest.mark.parametrize("part_bytes", [1 << 24, 8])
def test_odd_texts_equal_sql(spark, tmp_dir, monkeypatch, part_bytes):
    monkeypatch.setattr(lexical_search, "PART_BYTES", part_bytes)
    texts = [None, "", "...", "Red fish", "red FISH, blue fish", "É é fish2", "blue " * 5000 + "red", " wide space", "one fish"]
    texts += ["red fish"] * 30 + [f"fish {'x ' * i}" for i in range(40)]
    items = [(1, "red fish"), (2, "blue blue fish"), (3, None), (4, "?"), (5, "unknown"), (6, "É wide"), (7, "x fish wide")]
    folder = os.path.join(tmp_dir, "tables")
    plain = os.path.join(tmp_dir, "plain")
    tables = {"documents": ([(i, t, 0, 0) for i, t in enumerate(texts)], DOCS), "benchmark": ([(i, t, 0) for i, t in items], ITEMS)}
    write_tables(spark, folder, tables)
    os.makedirs(plain)
    for name in tables:
        part = next(f for f in os.listdir(f"{folder}/{name}.parquet") if f.endswith(".parquet"))
        os.link(f"{folder}/{name}.parquet/{part}", f"{plain}/{name}.parquet")
    assert_same_rows(queries.ranked_documents(spark, folder), plain, queries.RANKED_DOCUMENTS_SQL)


def test_leaving_out_strata_changes_nothing(monkeypatch):
    rng = np.random.default_rng(8)
    terms = [rng.choice(50, rng.integers(1, 30), replace=False) for _ in range(600)]
    columns = {
        "id": pa.array(rng.permutation(600)),
        "m": pa.array(rng.integers(76, 140, 600)),
        "terms": pa.array(terms, pa.list_(pa.int32())),
        "counts": pa.array([rng.integers(1, 9, len(t)) for t in terms], pa.list_(pa.int64())),
    }
    batch = pa.RecordBatch.from_pydict(columns)
    items = [(n, Counter(rng.integers(0, 50, 4).tolist())) for n in range(20)]
    weights = rng.integers(0, 9000, 50)

    def best(batches):
        found = lexical_search._rank(SimpleNamespace(value=items), SimpleNamespace(value=weights), 5)(iter(batches))
        return sorted(row for part in found for row in zip(*part.to_pydict().values()))

    want = []
    for number, item in items:
        scores = [
            (-sum(item[t] * int(weights[t]) * (10**9 * c // (1000 * c + 12 * m)) for t, c in zip(held, count)), i)
            for i, m, held, count in zip(*batch.to_pydict().values())
        ]
        want += [(number, i, -score) for score, i in sorted(scores)[:5] if score]
    monkeypatch.setattr(lexical_search, "DOCUMENTS_AT_ONCE", 7)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 3)
    assert best([batch]) == best([batch[:100], batch[100:]]) == sorted(want)


def test_null_ids_repeated_items_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 0, 0), (2, "a b", 0, 0), (3, "c", 0, 0), (2, "a b", 0, 0)], DOCS)
    items = spark.createDataFrame([(1, "a", 0), (1, "a", 0), (None, "c", 0)], ITEMS)
    got = [(r["item_id"], r["rank"], r["doc_id"]) for r in lexical_search.search(docs, items).collect()]
    assert sorted(got, key=str) == sorted(2 * [(1, 1, 2), (1, 2, 2), (1, 3, None)] + [(None, 1, 3)], key=str)
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
