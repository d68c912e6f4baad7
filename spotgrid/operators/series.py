"""Model series: stored prices as per-region ``(ds, y)`` in market time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.market_time import local_time
from spotgrid.functions.plan import broadcast_if_small

MIN_BACKTEST_ROWS = 2 * 7 * 288
HOLDOUT = dt.timedelta(days=7)


def price_series(prices: DataFrame, regions: list[str] | None = None) -> DataFrame:
    """``region, ts, y``: priced rows as instants with a DOUBLE target."""
    rows = prices.where(F.col("price").isNotNull())
    if regions is not None:
        rows = rows.where(F.col("region").isin(regions))
    return rows.select("region", "ts", F.col("price").cast("double").alias("y"))


def region_series(prices: DataFrame, regions: list[str] | None = None) -> DataFrame:
    """``region, ds, y`` with ``ds`` zone-less market time; gaps stay gaps."""
    return price_series(prices, regions).select("region", local_time("ts").alias("ds"), "y")


def series_extent(series: DataFrame) -> DataFrame:
    return series.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")
    )


def history_guard(series: DataFrame, min_rows: int = MIN_BACKTEST_ROWS) -> DataFrame:
    """Whether each region has enough rows (not elapsed time) to backtest."""
    return series.groupBy("region").agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "eligible", F.col("n_rows") >= min_rows
    )


def holdout_split(series: DataFrame, holdout: dt.timedelta = HOLDOUT) -> DataFrame:
    """Label each row train (``ds <= last ds - holdout``) or holdout."""
    cut = broadcast_if_small(
        series.groupBy("region").agg(F.max("ds").alias("_last"))
    ).withColumn("_cutoff", F.col("_last") - F.lit(holdout))
    return series.join(cut, "region").select(
        "region",
        "ds",
        "y",
        F.when(F.col("ds") <= F.col("_cutoff"), F.lit("train")).otherwise(F.lit("holdout")).alias("split"),
    )


REGION_SERIES_SQL = """
SELECT region, timezone('Australia/Brisbane', ts) AS ds, CAST(price AS DOUBLE) AS y
FROM settled_prices WHERE price IS NOT NULL
"""

SERIES_EXTENT_SQL = f"""
SELECT region, COUNT(*) AS n_rows, MIN(ds) AS first_ds, MAX(ds) AS last_ds
FROM ({REGION_SERIES_SQL}) s GROUP BY region
"""

HISTORY_GUARD_SQL = f"""
SELECT region, COUNT(*) AS n_rows, COUNT(*) >= 4032 AS eligible
FROM ({REGION_SERIES_SQL}) s GROUP BY region
"""

HOLDOUT_SPLIT_SQL = f"""
WITH s AS ({REGION_SERIES_SQL}),
c AS (SELECT region, MAX(ds) - INTERVAL 7 DAY AS cutoff FROM s GROUP BY region)
SELECT s.region, s.ds, s.y, CASE WHEN s.ds <= c.cutoff THEN 'train' ELSE 'holdout' END AS split
FROM s JOIN c USING (region)
"""

FUTURE_GRID_SQL = """
WITH l AS (SELECT region, MAX(ts) AS last_ts FROM settled_prices WHERE price IS NOT NULL
           GROUP BY region HAVING COUNT(*) >= 2)
SELECT region, CAST(step AS INTEGER) AS step, last_ts + step * INTERVAL 5 MINUTE AS ds
FROM l, range(1, 2017) r(step)
"""
