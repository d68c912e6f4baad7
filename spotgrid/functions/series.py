"""Order within a region's series without a region-wide window.

A window partitioned by region alone sends a whole region to one task.  The
helpers here split each series into fixed time blocks, rank inside a
``(region, block)`` partition, and add the count of distinct instants in the
earlier blocks, taken from a small per-block table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400 * 1_000_000


def dense_rank_in_series(
    df: DataFrame, key: str, order_us: Column, block_us: int = DAY_US, out: str = "_rank"
) -> DataFrame:
    """Add ``out``: the 1-based dense rank of ``order_us`` within ``key``."""
    tagged = df.withColumn("_o", order_us).withColumn("_b", F.floor(F.col("_o") / F.lit(block_us)))
    local = F.dense_rank().over(Window.partitionBy(key, "_b").orderBy("_o"))
    per_block = tagged.groupBy(key, "_b").agg(F.count_distinct("_o").alias("_nb"))
    offsets = per_block.select(
        key,
        "_b",
        F.coalesce(
            F.sum("_nb").over(
                Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_off"),
    )
    return (
        tagged.withColumn("_local", local)
        .join(offsets, [key, "_b"])
        .withColumn(out, F.col("_local") + F.col("_off"))
        .drop("_o", "_b", "_local", "_off")
    )


def micros(delta: dt.timedelta) -> int:
    return int(delta.total_seconds() * 1_000_000)
