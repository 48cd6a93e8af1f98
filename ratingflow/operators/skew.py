"""Self-join of rows that share a key, with hot keys split across tasks.

Pairing the rows of one key is quadratic in the key's size. A key holding a
large share of all rows would put all of its pairs into one task. The rows of such a
key are dealt into ``ceil(n / hot_rows)`` blocks by a hash of their id, and every pair
of blocks is joined on its own, so no task pairs more than about ``2 * hot_rows`` rows
with as many others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with more rows than this are split into several buckets.
DEFAULT_HOT_ROWS = 20_000


def salted_self_pairs(
    df: DataFrame,
    key: str,
    id_col: str,
    value_col: str,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Pairs ``(a.id, b.id, a.value, b.value)`` of rows sharing ``key`` with ``a.id < b.id``.

    Returns columns ``left_id, right_id, left_value, right_value``.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > F.lit(hot_rows))
    hot = sizes.select(key, F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_salts"))
    tagged = df.join(hot, key, "left").withColumn("_salts", F.coalesce("_salts", F.lit(1)))
    block, other = F.col("_block"), F.col("_other")
    dealt = (
        tagged.withColumn("_block", F.pmod(F.xxhash64(F.col(id_col)), F.col("_salts")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
        .select(key, F.least(block, other).alias("_low"), F.greatest(block, other).alias("_high"), "_block", id_col, value_col)
    )
    left = dealt.withColumnsRenamed({id_col: "left_id", value_col: "left_value", "_block": "_left_block"})
    right = dealt.withColumnsRenamed({id_col: "right_id", value_col: "right_value", "_block": "_right_block"})
    # Rows of one block meet where it is paired with itself, and nowhere else.
    once = (F.col("_low") == F.col("_high")) | (F.col("_left_block") != F.col("_right_block"))
    return (
        left.join(right, [key, "_low", "_high"], "inner")
        .where((F.col("left_id") < F.col("right_id")) & once)
        .select(key, "left_id", "right_id", "left_value", "right_value")
    )
