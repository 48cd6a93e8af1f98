"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells. Every shard owns several virtual nodes, each on
a cell; a row falls into the cell of its id's hash and belongs to the next virtual
node clockwise. Every shard has a capacity, and rows that find it full go on
clockwise to the next shard with room. So the balance is guaranteed, while most rows
stay where the plain ring puts them, also when shards are added.

Only row counts per cell, a fixed number of them, reach the Spark driver. It works out
how many rows of each cell go to which shard, and the rows follow that table.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratingflow.llm.columns import free_name

RING_CELLS = 1 << 14


def virtual_nodes(shards: int, per_shard: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    return sorted(
        (crc32(f"shard {shard} node {node}".encode()) % RING_CELLS, shard)
        for shard in range(shards)
        for node in range(per_shard)
    )


def clockwise(nodes: list[tuple[int, int]], cell: int) -> Iterator[int]:
    """The different shards met when walking the ring clockwise from ``cell``."""
    start = bisect_left(nodes, (cell, -1))
    seen = set()
    for _, shard in nodes[start:] + nodes[:start]:
        if shard not in seen:
            seen.add(shard)
            yield shard


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows of each shard. Without slack they add up to ``rows``, at most one apart."""
    return [int((rows // shards + (shard < rows % shards)) * (1 + slack)) for shard in range(shards)]


def place(counts: dict[int, int], shards: int, per_shard: int, slack: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces (cell, first row, last row, shard, slot of the first row) that cover all rows.

    In each round every cell offers the rows it has left to its next shard clockwise.
    """
    nodes = virtual_nodes(shards, per_shard)
    room = capacities(sum(counts.values()), shards, slack)
    filled = [0] * shards
    pieces = []
    waiting = [(cell, 0, counts[cell], clockwise(nodes, cell)) for cell in sorted(counts)]
    while waiting:
        overflow = []
        for cell, done, count, walk in waiting:
            shard = next(walk)
            taken = min(count - done, room[shard] - filled[shard])
            if taken > 0:
                pieces.append((cell, done + 1, done + taken, shard, filled[shard]))
                filled[shard] += taken
                done += taken
            if done < count:
                overflow.append((cell, done, count, walk))
        waiting = overflow
    return pieces


def assign_shards(
    df: DataFrame, id_col: str, shards: int, virtual_nodes_per_shard: int = 64, slack: float = 0.0
) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (gapless from 0 within its shard).

    With ``slack`` 0 the shards' row counts are at most one apart; a larger slack allows
    shards that much above the mean and moves fewer rows when shards are added. Columns
    of ``df`` named ``shard`` or ``slot`` are replaced. Null ids share one cell, and so do
    rows with the same id. An empty table gives an empty result.
    """
    df = df.drop("shard", "slot")
    ring_hash, cell, rank = (free_name(df, c) for c in ("ring_hash", "ring_cell", "cell_rank"))
    first, last, first_slot = (free_name(df, c) for c in ("first_rank", "last_rank", "first_slot"))
    rows = df.withColumn(ring_hash, F.xxhash64(id_col))
    rows = rows.withColumn(cell, F.pmod(F.col(ring_hash), F.lit(RING_CELLS)).cast("int"))
    counts = {r[0]: r[1] for r in rows.groupBy(cell).agg(F.count("*")).collect()}
    pieces = json.dumps(place(counts, shards, virtual_nodes_per_shard, slack))
    table = (
        df.sparkSession.range(1)
        .select(F.explode(F.from_json(F.lit(pieces), "array<array<bigint>>")).alias("piece"))
        .select(*[F.col("piece")[i].alias(c) for i, c in enumerate((cell, first, last, "shard", first_slot))])
        .withColumns({cell: F.col(cell).cast("int"), "shard": F.col("shard").cast("int")})
    )
    ties = [c for c, kind in df.dtypes if "map<" not in kind and kind != "variant"]
    in_cell = Window.partitionBy(cell).orderBy(ring_hash, *ties)
    return (
        rows.withColumn(rank, F.row_number().over(in_cell).cast("long"))
        .join(F.broadcast(table), cell)
        .filter(F.col(rank).between(F.col(first), F.col(last)))
        .withColumn("slot", F.col(first_slot) + F.col(rank) - F.col(first))
        .select(*df.columns, "shard", "slot")
    )
