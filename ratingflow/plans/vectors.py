"""Exact nearest neighbours of embedding vectors by cosine similarity.

All pairs are scored, but never materialized as rows: vectors are hashed into
blocks, and each pair of blocks is one task that keeps only every vector's best ``n``
in the other block. A final ranking merges these. A task first multiplies the blocks in
single precision, which leaves a few candidates per vector, and scores those in double
precision. Each vector is copied once per block, and a task holds two blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators.topk import top_n_per_group
from ratingflow.sources.tables import read_table

# Vectors per block at most; few vectors still make LEAST_BLOCKS blocks.
DEFAULT_BLOCK_ROWS = 65_536
LEAST_BLOCKS = 8

_PAIR_SCHEMA = "vec_id long, neighbour_id long, similarity double"
# More than single precision can be off for unit vectors of some thousand dimensions.
_MARGIN = 1e-4
_STRIP_ROWS = 64
_GROUPS = 512
_PIECE = 50_000


def _close_pairs(queries: np.ndarray, candidates: np.ndarray, most: int):
    """Positions of pairs that include every query's ``most`` best candidates, for one strip of queries at a time."""
    groups = min(_GROUPS, len(candidates))
    depth = len(candidates) // groups
    for start in range(0, len(queries), _STRIP_ROWS):
        sims = queries[start : start + _STRIP_ROWS] @ candidates.T
        if groups > most:
            # So many groups have a member at least this similar.
            highest = sims[:, : depth * groups].reshape(len(sims), depth, groups).max(axis=1)
            least = np.partition(highest, groups - most, axis=1)[:, groups - most] - np.float32(_MARGIN)
            found = np.flatnonzero(sims >= least[:, None])
        else:
            found = np.arange(sims.size)
        yield start + found // len(candidates), found % len(candidates)


def _best_of(qid: np.ndarray, q: np.ndarray, cid: np.ndarray, c: np.ndarray, n: int) -> list[pd.DataFrame]:
    """Every query's ``n`` most similar candidates with another id, ties by id."""
    if not len(qid) or not len(cid):
        return []
    order = np.argsort(cid, kind="stable")
    cid, c = cid[order], c[order]
    most = n + int(np.unique(cid, return_counts=True)[1].max())
    # Of equal vectors only the first few ids can be chosen.
    same = pd.Series(pd.factorize(np.array([v.tobytes() for v in c], dtype=object))[0])
    first = (same.groupby(same).cumcount() < most).to_numpy()
    cid, c = cid[first], c[first]
    best = []
    for row, col in _close_pairs(q.astype(np.float32), c.astype(np.float32), most):
        other = qid[row] != cid[col]
        row, col = row[other], col[other]
        pieces = [slice(i, i + _PIECE) for i in range(0, len(row), _PIECE)]
        sims = np.concatenate([np.einsum("ij,ij->i", q[row[p]], c[col[p]]) for p in pieces] or [np.empty(0)])
        order = np.lexsort((col, -sims, row))
        row, col, sims = row[order], col[order], sims[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < n
        best.append(pd.DataFrame({"vec_id": qid[row[kept]], "neighbour_id": cid[col[kept]], "similarity": sims[kept]}))
    return best


def _best_in_blocks(n: int):
    def score(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        low, high = (k.as_py() for k in key)
        ids, block = rows.column("vec_id").to_numpy(), rows.column("block").to_numpy()
        units = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
        units /= rows.column("norm").to_numpy()[:, None]
        sides = [(ids[at], units[at]) for at in ((block == b) & np.isfinite(units).all(axis=1) for b in (low, high))]
        best = _best_of(*sides[0], *sides[1], n)
        if low != high:
            best += _best_of(*sides[1], *sides[0], n)
        empty = pd.DataFrame({"vec_id": np.empty(0, np.int64), "neighbour_id": np.empty(0, np.int64), "similarity": np.empty(0)})
        return pa.Table.from_pandas(pd.concat(best) if best else empty, preserve_index=False)

    return score


def nearest_neighbours(vectors: DataFrame, id_col: str, vec_col: str, n: int = 5, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``vec_id, rank, neighbour_id, similarity``: each vector's ``n`` most cosine-similar others.

    Zero vectors have no similarity and are never chosen (nor do they get neighbours).
    """
    blocks = max(LEAST_BLOCKS, math.ceil(vectors.count() / block_rows))
    norm = F.sqrt(F.aggregate(F.transform(F.col(vec_col), lambda v: v.cast("double")), F.lit(0.0), lambda acc, v: acc + v * v))
    block, other = F.col("block"), F.col("other")
    dealt = (
        vectors.select(
            F.col(id_col).cast("long").alias("vec_id"), F.col(vec_col).alias("vector"), norm.alias("norm"),
            F.pmod(F.xxhash64(F.col(id_col)), F.lit(blocks)).cast("int").alias("block"),
        )
        .where(F.col("norm") > 0)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .select("vec_id", "vector", "norm", "block", F.least(block, other).alias("low"), F.greatest(block, other).alias("high"))
    )
    pairs = dealt.repartition(blocks * (blocks + 1) // 2, "low", "high")
    partial = pairs.groupBy("low", "high").applyInArrow(_best_in_blocks(n), _PAIR_SCHEMA)
    ranked = top_n_per_group(partial, ["vec_id"], [F.desc("similarity"), F.asc("neighbour_id")], n)
    return ranked.select("vec_id", F.col("rank").cast("int"), "neighbour_id", "similarity")


def vector_nearest_neighbours(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For every embedding, its ``n`` most cosine-similar other embeddings (exact, all pairs)."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", n)
