"""Exact and near copies, repeated lines and shards, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratingflow.llm import exact_dedup, jaccard_join, line_dedup, sharding
from ratingflow.llm.bloom import without_ids
from ratingflow.llm.components import connected_components

DOCS = "doc_id long, text string, word string, size long"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], DOCS)


def invented(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(words))


def test_equal_texts_keep_the_largest_id(spark):
    rows = docs(spark, ["Ab", "aB", "É", "é", None, "", "ab", invented(1), "\0"])
    got = {r["doc_id"]: r for r in exact_dedup.duplicate_groups(rows).collect()}
    assert {i: r["keep_id"] for i, r in got.items()} == {0: 6, 1: 6, 2: 2, 3: 3, 4: 5, 5: 5, 6: 6, 7: 7, 8: 8}
    assert [i for i in sorted(got) if got[i]["kept"]] == [2, 3, 5, 6, 7, 8]
    assert [got[i]["group_size"] for i in range(9)] == [3, 3, 1, 1, 2, 2, 3, 1, 1]
    assert got[4]["text_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_drop_duplicates_keeps_other_columns_and_one_of_repeated_rows(spark):
    rows = docs(spark, ["a", "A", "b"]).union(docs(spark, ["x", "A"]).filter("doc_id = 1"))
    left = exact_dedup.drop_duplicates(rows)
    assert left.columns == rows.columns
    assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == [(1, "A"), (2, "b")]
    assert exact_dedup.drop_duplicates(rows.limit(0)).count() == 0


def test_without_ids(spark):
    rows = docs(spark, ["a"] * 50)
    left = without_ids(rows, "doc_id", spark.range(0, 50, 2))
    assert sorted(r["doc_id"] for r in left.collect()) == list(range(1, 50, 2))


def test_components(spark):
    edges = [(1, 2), (2, 3), (5, 4), (9, 9), (3, 7), (7, 8), (4, 5)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert dict(map(tuple, got)) == {1: 1, 2: 1, 3: 1, 7: 1, 8: 1, 4: 4, 5: 4}


def test_similar_texts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)
    texts = [None, "", " . ", "one two", "One  TWO", "one two three"]
    rng = random.Random(5)
    for seed in range(12):
        base = invented(seed, 80).split()
        for _ in range(30 if seed == 0 else 3):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.randrange(1000))
            texts.append(" ".join(copy))
    sets = [frozenset(jaccard_join.shingle_set(t or "").tolist()) for t in texts]
    linked = {
        i: [j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b) - 1e-9] for i, a in enumerate(sets)
    }
    got = {r["doc_id"]: r for r in jaccard_join.similar_texts(docs(spark, texts)).collect()}
    assert {i: r["n_links"] for i, r in got.items()} == {i: len(links) for i, links in linked.items()}
    for i in linked:
        reached, new = {i}, {i}
        while new:
            new = {k for j in new for k in linked[j]} - reached
            reached |= new
        assert got[i]["class_id"] == min(reached)
    left = jaccard_join.drop_similar(docs(spark, texts))
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({r["class_id"] for r in got.values()})
    assert jaccard_join.similar_texts(docs(spark, ["a"]).limit(0)).count() == 0


def test_repeated_lines_keep_the_first_and_their_offsets(spark):
    line = "this line has more than six words in it."
    texts = [f"First one here.\n{line} End", f"Start. {line.upper()}\nRest of it", None, "", f"{line}\n{line}"]
    rows = docs(spark, texts)
    removals = line_dedup.repeated_units(rows, min_words=6, min_line_words=6)
    got = sorted((r["doc_id"], r["start"], r["length"], r["kept_id"], r["kept_start"]) for r in removals.collect())
    assert [(g[0], g[3], g[4]) for g in got] == [(1, 0, 16), (4, 0, 16), (4, 0, 16)]
    assert all(texts[g[0]][g[1] : g[1] + g[2]].strip().lower() == line for g in got)
    left = {r["doc_id"]: r["text"] for r in line_dedup.without_units(rows, removals).collect()}
    assert left[0] == texts[0] and left[2] is None and left[3] == "" and left[4] == "\n"
    assert left[1].split() == ["Start.", "Rest", "of", "it"]


@pytest.mark.parametrize("shards", [1, 7])
def test_shards_are_full_and_gapless(spark, shards):
    rows = docs(spark, ["t"] * 200).withColumn("slot", F.lit("old")).union(docs(spark, ["t"] * 3).withColumn("slot", F.lit("old")))
    got = sharding.assign_shards(rows.withColumn("doc_id", F.expr("nullif(doc_id, 5)")), "doc_id", shards).collect()
    sizes = Counter(r["shard"] for r in got)
    assert len(got) == 203 and max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == shards
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(size))
    assert sharding.assign_shards(rows.limit(0), "doc_id", shards).count() == 0


def test_few_rows_move_when_a_shard_is_added(spark):
    rows = spark.range(4000).withColumnRenamed("id", "doc_id")
    before, after = (
        {r["doc_id"]: r["shard"] for r in sharding.assign_shards(rows, "doc_id", n, slack=0.25).collect()} for n in (8, 9)
    )
    assert sum(before[i] != after[i] for i in before) < 0.3 * len(before)
