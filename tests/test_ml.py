"""Models: quality bars on the shared tables, exact metrics, and exact nearest neighbours."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingflow.plans import ml, products, vectors
from ratingflow.sources.tables import read_table


def test_binary_metrics_of_hard_predictions(spark):
    # 2 true positives, 1 false positive, 1 false negative, 4 true negatives.
    rows = [(1, 1), (1, 1), (1, 0), (0, 1), (0, 0), (0, 0), (0, 0), (0, 0)]
    got = ml.binary_metrics(spark.createDataFrame(rows, "score int, label int")).collect()[0]
    assert got["roc_area"] == pytest.approx(0.733333, abs=1e-6)
    assert got["pr_area"] == pytest.approx(0.618056, abs=1e-6)


def test_binary_metrics_match_pair_counting(spark, sf001):
    got = ml.ml_binary_metrics(spark, sf001).collect()[0]
    pdf = ml.labelled_messages(read_table(spark, sf001, "sms_messages")).select(
        F.length("text").alias("s"), "label"
    ).toPandas()
    pos, neg = pdf[pdf.label == 1].s.to_numpy(), pdf[pdf.label == 0].s.to_numpy()
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert got["roc_area"] == pytest.approx(wins / (len(pos) * len(neg)))


def test_regression_quality(spark, sf001, tmp_dir):
    line = ml.ml_regression_mse(spark, sf001).collect()[0]["mse"]
    tree = ml.ml_tree_regression(spark, sf001)
    t = tree.agg(F.avg(F.pow(F.col("y") - F.col("prediction"), 2)).alias("mse"), F.countDistinct("leaf").alias("leaves")).collect()[0]
    assert t["leaves"] <= 4 and t["mse"] <= line
    leaf_means = tree.groupBy("leaf").agg(F.avg("y").alias("m"), F.min("prediction").alias("p"), F.max("prediction").alias("q"))
    for r in leaf_means.collect():
        assert r["p"] == r["q"] == pytest.approx(r["m"])
    ridge = ml.ml_polynomial_ridge(spark, sf001, output_dir=tmp_dir)
    assert ridge.count() > 0
    mse = spark.read.parquet(f"{tmp_dir}/test_mse").collect()[0]
    assert mse["ridge_mse"] <= 0.6 * mse["line_mse"]


def test_standard_scale_uses_sample_deviation(spark, sf001):
    scaled = ml.ml_standard_scale(spark, sf001).select(F.get("scaled", 0).alias("z"))
    stats = scaled.agg(F.avg("z").alias("m"), F.stddev_samp("z").alias("s")).collect()[0]
    assert stats["m"] == pytest.approx(0.0, abs=1e-9) and stats["s"] == pytest.approx(1.0)


def test_classifiers(spark, data_root, sf001):
    # The 30% hold-out at sf0.01 has about 60 rows, too few for the accuracy bar; use sf0.1.
    lr = ml.ml_logistic_regression(spark, f"{data_root}/sf0.1")
    acc = lr.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).collect()[0][0]
    majority = lr.agg(F.avg("label")).collect()[0][0]
    assert acc >= 0.85 and acc > max(majority, 1 - majority)
    nb = ml.spam_filter_naive_bayes(spark, sf001)
    nb_acc = nb.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).collect()[0][0]
    ham = nb.agg(F.avg((F.col("label") == 0).cast("double"))).collect()[0][0]
    assert nb_acc >= 0.95 and nb_acc > ham


def test_kmeans_nearest_centre_and_roundtrip(spark, sf001):
    rows = ml.ml_kmeans(spark, sf001).collect()
    centres = {r["cluster"]: np.array(r["centre"]) for r in rows}
    assert len(centres) == 3
    pts = {r["point_id"]: np.array(r["features"]) for r in read_table(spark, sf001, "cluster_points").collect() if r["features"] is not None and len(r["features"]) == 3}
    for r in rows:
        d = [np.linalg.norm(pts[r["point_id"]] - centres[c]) for c in sorted(centres)]
        assert int(np.argmin(d)) == r["cluster"]
    trip = {r["model"]: r for r in ml.ml_model_roundtrip(spark, sf001).collect()}
    assert trip["logistic"]["mismatches"] == 0 and trip["kmeans"]["mismatches"] == 0


def test_word_vectors_and_synonyms(spark, sf001):
    vecs = ml.ml_word2vec(spark, sf001)
    assert all(len(r["vector"]) == 100 for r in vecs.limit(5).collect())
    syn = ml.nearest_words(vecs, "cable", 5).collect()
    sims = [r["similarity"] for r in syn]
    assert [r["rank"] for r in syn] == [1, 2, 3, 4, 5] and sims == sorted(sims, reverse=True)
    assert "cable" not in [r["word"] for r in syn]


def test_nearest_neighbours_match_brute_force(spark, sf0001):
    emb = read_table(spark, sf0001, "embeddings")
    got = vectors.nearest_neighbours(emb, "vec_id", "embedding", n=5, block_rows=64).collect()
    data = emb.toPandas().sort_values("vec_id")
    ids = data.vec_id.to_numpy()
    m = np.vstack(data.embedding.to_numpy()).astype(np.float64)
    norms = np.linalg.norm(m, axis=1)
    unit = m / norms[:, None]
    sims = unit @ unit.T
    np.fill_diagonal(sims, -np.inf)
    by_vec = {}
    for r in got:
        by_vec.setdefault(r["vec_id"], []).append((r["rank"], r["neighbour_id"], r["similarity"]))
    for i, vid in enumerate(ids):
        order = np.lexsort((ids, -sims[i]))[:5]
        want = [int(ids[j]) for j in order]
        assert [n for _, n, _ in sorted(by_vec[vid])] == want


def test_logistic_jobs_run_after_observed_metrics(spark, sf0001):
    products.product_avg_rating(spark, sf0001)
    assert ml.ml_logistic_regression(spark, sf0001).count() > 0
    checked = {r["model"]: r for r in ml.ml_model_roundtrip(spark, sf0001).collect()}
    assert {name: r["mismatches"] for name, r in checked.items()} == {"logistic": 0, "kmeans": 0}
    assert all(r["rows_scored"] > 0 for r in checked.values())
