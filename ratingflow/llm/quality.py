"""Quality scores from each text and from the site it comes from.

A logistic model of simple text statistics gives every document its own evidence.
Documents are then grouped by host and path: the share of good ones on each path is
shrunk toward its host's, and the host's toward the whole corpus's, the more so the
fewer documents there are (hierarchical empirical Bayes). A document's posterior joins
its own evidence with its site's share.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.batches import limit_text_batches
from ratingflow.llm.columns import free_name
from ratingflow.operators.materialize import stage

# Lower-case letter, other letter or mark, digit, white space, any other sign; by code point, signs above the table count as letters.
CLASSES = np.array(
    [0 if c.islower() else 1 if unicodedata.category(c)[0] in "LM" else 2 if c.isdigit() else 3 if c.isspace() else 4 for c in map(chr, range(1 << 16))],
    dtype=np.uint8,
)
FEATURES = 12


def text_features(text: str) -> list[float]:
    """Length, kinds of signs, and how much words and lines repeat; zeros for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * FEATURES
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds = np.bincount(CLASSES[np.minimum(codes, len(CLASSES) - 1)], minlength=5)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line]
    runs = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return [
        np.log(len(words)),
        *(kinds / len(text)),
        len(text) / len(words) / 10,
        len(counts) / len(words),
        max(counts.values()) / len(words),
        runs / len(words),
        1 - len(set(lines)) / max(1, len(lines)),
        sum(map(len, lines)) / max(1, len(lines)) / 1000,
    ]


@dataclass
class TextModel:
    """Logistic weights over standardised text features; ``prior`` is the share of good training rows."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of being good that the text adds to the share of good texts."""
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        return x @ self.weights[1:] + self.weights[0] - logit(self.prior)


def logit(p: float) -> float:
    return float(np.log(p / (1 - p)))


def fit_text_model(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, sample: int = 8000, rounds: int = 25
) -> TextModel:
    """Fit on about ``sample`` labelled documents, picked by a hash of the id.

    Null labels are left out; of contradicting labels of one id the lower counts. Where all
    labels are the same, texts say nothing, and the share of good documents is that label's;
    without labels it is one half.
    """
    labels = (
        labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.min(label_col).cast("int").alias("label"))
    )
    share = min(1.0, sample / max(1, labels.count()))
    picked = labels.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    @F.pandas_udf("array<double>")
    def features(values: pd.Series) -> pd.Series:
        return pd.Series([text_features(text) for text in values])

    rows = (
        texts.join(F.broadcast(picked), "id")
        .select("id", "label", features(F.coalesce("text", F.lit(""))).alias("x"))
        .groupBy("id", "label")
        .agg(F.min("x").alias("x"))
        .orderBy("id")
        .collect()
    )
    x = np.array([r["x"] for r in rows], dtype=np.float64).reshape(len(rows), FEATURES)
    y = np.array([r["label"] for r in rows], dtype=np.float64)
    if len(set(y)) < 2:
        prior = float(np.clip(y.mean(), 1e-6, 1 - 1e-6)) if len(y) else 0.5
        return TextModel(np.zeros(FEATURES), np.ones(FEATURES), np.array([logit(prior)] + [0.0] * FEATURES), prior)
    model = TextModel(x.mean(axis=0), np.maximum(x.std(axis=0), 1e-6), np.zeros(FEATURES + 1), float(y.mean()))
    design = np.hstack([np.ones((len(x), 1)), np.clip((x - model.mean) / model.scale, -8, 8)])
    for _ in range(rounds):  # Newton steps of ridge-penalised logistic regression
        p = 1 / (1 + np.exp(-design @ model.weights))
        curvature = (design * (p * (1 - p))[:, None]).T @ design + np.eye(FEATURES + 1)
        model.weights += np.linalg.solve(curvature, design.T @ (y - p) - model.weights)
    return model


def with_evidence(docs: DataFrame, model: TextModel, text_col: str, name: str) -> DataFrame:
    """``docs`` with the log-odds that each text itself gives."""
    limit_text_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            features = np.array([text_features(text.as_py()) for text in texts]).reshape(len(texts), FEATURES)
            yield pa.array(sent.value.evidence(features))

    return docs.withColumn(name, score(F.coalesce(F.col(text_col), F.lit(""))))


def _strength(groups: DataFrame, rate: float) -> float:
    """How many documents the prior counts for, by the method of moments: few where groups differ a lot."""
    row = groups.agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"), F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - rate, 2)).alias("spread")
    ).first()
    within = rate * (1 - rate)
    between = (row["spread"] - row["groups"] * within) / row["n"]
    return float(np.clip(within / between - 1, 1, 1e6)) if between > 0 else 1e6


def site_shares(scored: DataFrame, host: Column, path: Column, evidence: str, prior: float) -> DataFrame:
    """``host``, ``path`` and ``share``: the expected share of good documents on each path."""
    good = F.lit(1) / (F.lit(1) + F.exp(-(F.col(evidence) + logit(prior))))
    sites = stage(
        scored.select(host.alias("host"), path.alias("path"), good.alias("good"))
        .groupBy("host", "path")
        .agg(F.count("*").alias("n"), F.sum("good").alias("good")),
        "site-counts",
    )
    total = sites.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    if not total["n"]:
        return sites.select("host", "path", F.lit(prior).alias("share"))
    rate = float(np.clip(total["good"] / total["n"], 1e-6, 1 - 1e-6))
    hosts = sites.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    host_strength, path_strength = _strength(hosts, rate), _strength(sites, rate)
    host_share = ((F.col("good") + host_strength * rate) / (F.col("n") + host_strength)).alias("host_share")
    shrunk = hosts.select(F.col("host").alias("of_host"), host_share)
    return sites.join(shrunk, F.col("host").eqNullSafe(F.col("of_host"))).select(
        "host", "path", ((F.col("good") + path_strength * F.col("host_share")) / (F.col("n") + path_strength)).alias("share")
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """``docs`` with ``site_share`` and ``quality`` (0 to 1, the posterior of being good).

    ``labels`` has ``id_col`` and ``label_col`` (1 good, 0 bad) of some documents. Null and
    empty texts are scored by their site and the evidence of having no words. A null host
    or path is a site of its own. Equal rows get equal scores. Columns of ``docs`` with
    these two names are replaced. An empty table gives an empty result. Texts are scored twice, for the sites' counts and
    for the result, which costs less than keeping or shuffling them.
    """
    model = fit_text_model(docs, labels, id_col, text_col, label_col)
    docs = docs.drop("site_share", "quality")
    evidence, of_host, of_path = (free_name(docs, c) for c in ("text_evidence", "site_host", "site_path"))
    scored = with_evidence(docs, model, text_col, evidence)
    shares = stage(site_shares(scored, host, path, evidence, model.prior), "site-shares").withColumnsRenamed(
        {"host": of_host, "path": of_path, "share": "site_share"}
    )
    log_odds = F.col(evidence) + F.log(F.col("site_share") / (1 - F.col("site_share")))
    return (
        scored.join(shares, host.eqNullSafe(F.col(of_host)) & path.eqNullSafe(F.col(of_path)), "left")
        .withColumn("quality", 1 / (1 + F.exp(-log_odds)))
        .select(*docs.columns, "site_share", "quality")
    )
