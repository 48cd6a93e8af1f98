"""Cosine similarity of all owners that share a key, summed up in blocks of owners.

Popular keys pair most owners with most others, so a join by key sends far more pairs
through the shuffle than there are rows. Here only rows travel: owners are dealt into
blocks, each pair of blocks becomes one task, and a task adds up the similarities of one
owner at a time. Pairs leave it as results only, or as the best ``n`` of each owner.

For the best ``n``, every row is copied to at most ``QUERY_BLOCKS`` tasks as a candidate, and
to one task for each block of candidates as a query. For all pairs, both directions of a pair
come from one task, so every row is copied once for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUERY_BLOCKS = 32
# There are this many blocks of candidates, or more if one would exceed BLOCK_ROWS.
CANDIDATE_BLOCKS = 4
BLOCK_ROWS = 2_000_000
BATCH_ROWS = 100_000
# So many pairs are followed by their other directions: near enough for compressed files to store a similarity once.
RUN_PAIRS = 32

_SCHEMA = "a long, b long, sim double"


def _best(sims: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest values rounded to 6 decimals; the first of equal ones, undefined ones last."""
    if len(sims) <= n:
        return np.arange(len(sims))
    rounded = np.where(np.isnan(sims), -np.inf, np.floor(sims * 1e6 + 0.5))
    least = np.partition(rounded, len(sims) - n)[len(sims) - n]
    above = np.flatnonzero(rounded > least)
    return np.concatenate([above, np.flatnonzero(rounded == least)[: n - len(above)]])


def _similar(queries: list[np.ndarray], candidates: list[np.ndarray], n: int | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query owner with the candidates that share a key with it, in order of their ids, and their similarities."""
    owner, key, share = candidates
    ids, place = np.unique(owner, return_inverse=True)
    order = np.argsort(key, kind="stable")
    place, share = place[order], share[order]
    keys, starts = np.unique(key[order], return_index=True)
    ends = np.append(starts[1:], len(order))
    q_owner, q_key, q_share = (x[np.isin(queries[1], keys)] for x in queries)
    # Keys are added up in the same order for both directions of a pair, so their sums agree.
    order = np.lexsort((q_key, q_owner))
    q_owner, q_share, at = q_owner[order], q_share[order], np.searchsorted(keys, q_key[order])
    firsts = np.flatnonzero(np.diff(q_owner, prepend=q_owner[:1] - 1))
    sums, shared = np.zeros(len(ids)), np.zeros(len(ids), dtype=bool)
    for first, last in zip(firsts, np.append(firsts[1:], len(q_owner))):
        for k, weight in zip(at[first:last], q_share[first:last]):
            rows = slice(starts[k], ends[k])
            sums[place[rows]] += weight * share[rows]
            shared[place[rows]] = True
        found = np.flatnonzero(shared)
        sims = sums[found]
        sums[found], shared[found] = 0.0, False
        other = ids[found] != q_owner[first]
        found, sims = found[other], sims[other]
        if n is not None:
            best = _best(sims, n)
            found, sims = found[best], sims[best]
        yield q_owner[first], ids[found], sims


def _batch(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    owners = np.repeat([a for a, _, _ in found], [len(b) for _, b, _ in found])
    others, sims = (np.concatenate([x[i] for x in found]) for i in (1, 2))
    return pa.RecordBatch.from_arrays([pa.array(owners), pa.array(others), pa.array(sims, from_pandas=True)], ["a", "b", "sim"])


def _block_pair(n: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        is_query, *columns = (rows.column(c).to_numpy() for c in ("is_query", "owner", "key", "share"))
        found, size = [], 0
        for result in _similar([c[is_query] for c in columns], [c[~is_query] for c in columns], n):
            found.append(result)
            size += len(result[1])
            if size >= BATCH_ROWS:
                yield _batch(found)
                found, size = [], 0
        if found:
            yield _batch(found)

    return score


def _both_ways(a: np.ndarray, b: np.ndarray, sims: np.ndarray) -> pa.RecordBatch:
    """Runs of pairs, each followed by the same pairs the other way round."""
    whole = len(a) - len(a) % RUN_PAIRS

    def woven(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        runs = np.stack([x[:whole].reshape(-1, RUN_PAIRS), y[:whole].reshape(-1, RUN_PAIRS)], axis=1)
        return np.concatenate([runs.ravel(), x[whole:], y[whole:]])

    return pa.RecordBatch.from_arrays([pa.array(woven(a, b)), pa.array(woven(b, a)), pa.array(woven(sims, sims), from_pandas=True)], ["a", "b", "sim"])


def _all_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every pair between two blocks, or within one."""
    rows = pa.Table.from_batches(batches)
    block, first, last, *columns = (rows.column(c).to_numpy() for c in ("block", "first", "last", "owner", "key", "share"))
    within = first[0] == last[0]
    found, size = [], 0
    for owner, others, sims in _similar([c[block == first] for c in columns], [c[block == last] for c in columns], None):
        if within:
            later = others > owner
            others, sims = others[later], sims[later]
        found.append((np.full(len(others), owner), others, sims))
        size += len(others)
        if size >= BATCH_ROWS:
            yield _both_ways(*map(np.concatenate, zip(*found)))
            found, size = [], 0
    if size:
        yield _both_ways(*map(np.concatenate, zip(*found)))


def cosine_similar(
    rows: DataFrame, of: str, by: str, value: str, n: int | None = None, query_blocks: int = QUERY_BLOCKS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``a, b, sim`` for every ordered pair of different ``of`` that share a ``by``.

    With ``n``, each ``a`` keeps at least its ``n`` highest (rounded to 6 decimals, ties by
    ``b``), and at most ``n`` for each block of candidates. ``sim`` is null if all values of one
    of the two are zero. Ids are integers.
    """
    norms = rows.groupBy(of).agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias("norm"))
    # Several values of one owner and key pair with all others alike, so their sum does.
    sums = rows.where(F.col(by).isNotNull()).groupBy(of, by).agg(F.sum(value).alias("sum"))
    shares = sums.join(norms, of).select(
        F.col(of).cast("long").alias("owner"), F.col(by).cast("long").alias("key"), F.try_divide("sum", "norm").alias("share")
    )
    least_blocks = -(-rows.count() // block_rows)

    def dealt(count: int):
        return F.pmod(F.xxhash64("owner"), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    columns = ("owner", "key", "share")
    if n is None:
        # Half as many blocks, each paired with all others and itself, make about as many tasks.
        blocks = max(-(-query_blocks // 2), least_blocks)
        copies = shares.select(*columns, dealt(blocks).alias("block"), every(blocks).alias("other"))
        pairs = copies.select(*columns, "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("last"))
        return pairs.repartition(blocks * (blocks + 1) // 2, "first", "last").groupBy("first", "last").applyInArrow(_all_pairs, _SCHEMA)
    blocks = max(CANDIDATE_BLOCKS, least_blocks)
    queries = shares.select(*columns, F.lit(True).alias("is_query"), dealt(query_blocks).alias("q"), every(blocks).alias("c"))
    candidates = shares.select(*columns, F.lit(False).alias("is_query"), every(query_blocks).alias("q"), dealt(blocks).alias("c"))
    pairs = queries.unionByName(candidates).repartition(query_blocks * blocks, "q", "c")
    return pairs.groupBy("q", "c").applyInArrow(_block_pair(n), _SCHEMA)
