"""Peak flags and per-month peak/off-peak price levels.

An interval is peak when its market-time hour is in ``[7, 22)``, on every
day of the week.  Months are ``yyyy-MM`` in market time, so a month's mean
changes for all its rows whenever rows are added to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.market_time import market_hour, market_month
from spotgrid.functions.numeric import mean_of
from spotgrid.functions.plan import broadcast_if_small

PEAK_START = 7
PEAK_END = 22


def with_peak_flag(rows: DataFrame, start: int = PEAK_START, end: int = PEAK_END) -> DataFrame:
    hour = market_hour("ts")
    return rows.withColumn("is_peak", (hour >= start) & (hour < end)).withColumn(
        "month", market_month("ts")
    )


def peak_offpeak_monthly(prices: DataFrame) -> DataFrame:
    """One row per (region, month, is_peak): row count and exact mean price."""
    return (
        with_peak_flag(prices)
        .groupBy("region", "month", "is_peak")
        .agg(F.count(F.lit(1)).alias("n_rows"), mean_of("price", 4).alias("avg_price"))
    )


def peak_period_avg(prices: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row with ``is_peak``, ``month`` and its group's mean price.

    The group means are aggregated with map-side combining, then joined back
    on the group key: the means table has one row per region and month, is
    materialized, and is broadcast only when its row count is small.
    """
    flagged = with_peak_flag(prices.select("ts", "region", "price", *keep))
    means = broadcast_if_small(
        peak_offpeak_monthly(prices).select(
            "region", "month", "is_peak", F.col("avg_price").alias("peak_period_avg")
        )
    )
    return flagged.join(means, ["region", "month", "is_peak"], "left").select(
        "ts", "region", *keep, "is_peak", "month", "peak_period_avg"
    )


PEAK_OFFPEAK_MONTHLY_SQL = """
SELECT region, month, is_peak, COUNT(*) AS n_rows,
       CAST(SIGN(SUM(price)) * ((200 * ABS(SUM(CAST(price * 100 AS BIGINT))) + COUNT(price)) // (2 * COUNT(price)))
            / 10000.0 AS DECIMAL(10,4)) AS avg_price
FROM (
    SELECT region, price,
           strftime(timezone('Australia/Brisbane', ts), '%Y-%m') AS month,
           hour(timezone('Australia/Brisbane', ts)) BETWEEN 7 AND 21 AS is_peak
    FROM settled_prices
) t
GROUP BY region, month, is_peak
"""

PEAK_PERIOD_AVG_SQL = f"""
WITH flagged AS (
    SELECT ts, region,
           hour(timezone('Australia/Brisbane', ts)) BETWEEN 7 AND 21 AS is_peak,
           strftime(timezone('Australia/Brisbane', ts), '%Y-%m') AS month
    FROM settled_prices
)
SELECT f.ts, f.region, f.is_peak, f.month, g.avg_price AS peak_period_avg
FROM flagged f JOIN ({PEAK_OFFPEAK_MONTHLY_SQL}) g USING (region, month, is_peak)
"""
