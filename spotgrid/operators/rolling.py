"""Trailing time-window statistics per region.

The window of a row at ``t`` is the half-open interval ``(t - span, t]`` of
the same region: a gap-free 7-day window holds 2,016 five-minute rows.  Gaps
are never filled.

Plan.  A sliding range frame re-aggregates every frame, which is quadratic in
the window length.  Instead each statistic is the difference of two running
totals over ``unboundedPreceding`` frames, which Spark maintains
incrementally: the totals up to ``t`` minus the totals up to ``t - span``.
Counts and sums are exact decimals, so the difference is exact and the mean
and variance are rounded once.

Partitioning.  Windows are partitioned by ``(region, block)``, where a block
is a fixed stretch of time (28 days by default), not by region alone: a
region holding a third of all rows is still spread over many tasks.  Rows in
the last ``span`` of a block are also copied into the next block so that
every window is complete inside its own partition; the copies are dropped
after the window step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions.numeric import exact_mean

SPAN = dt.timedelta(days=7)
BLOCK = dt.timedelta(days=28)

_US = 1_000_000


def _micros(delta: dt.timedelta) -> int:
    return int(delta.total_seconds()) * _US + delta.microseconds


def with_window_blocks(
    rows: DataFrame, span: dt.timedelta = SPAN, block: dt.timedelta = BLOCK
) -> DataFrame:
    """Tag each row with ``_t`` (epoch micros), its own ``_block`` and the
    ``_part`` it is placed in; rows near a block end appear twice."""
    span_us, block_us = _micros(span), _micros(block)
    if block_us < span_us:
        raise ValueError("block must be at least as long as the window span")
    t = F.unix_micros(F.col("ts"))
    own = F.floor(t / F.lit(block_us)).cast("bigint")
    next_start = (own + 1) * F.lit(block_us)
    parts = F.when(t > next_start - F.lit(span_us), F.array(own, own + 1)).otherwise(F.array(own))
    return (
        rows.withColumn("_t", t)
        .withColumn("_block", own)
        .withColumn("_part", F.explode(parts))
    )


def rolling_price_stats(
    prices: DataFrame,
    span: dt.timedelta = SPAN,
    block: dt.timedelta = BLOCK,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``ts, region, *keep, rolling_7d_avg, rolling_7d_vol`` for every row.

    ``rolling_7d_avg`` is the exact mean of non-NULL prices in the window,
    rounded half away from zero to 4 places (NULL when the window has no
    price).  ``rolling_7d_vol`` is their sample standard deviation, NULL
    below 2 prices.
    """
    span_us = _micros(span)
    tagged = with_window_blocks(
        prices.select("ts", "region", "price", *keep), span, block
    ).withColumn("_p2", F.col("price") * F.col("price"))
    w = Window.partitionBy("region", "_part").orderBy("_t")
    upto_now = w.rangeBetween(Window.unboundedPreceding, 0)
    upto_edge = w.rangeBetween(Window.unboundedPreceding, -span_us)

    def diff(agg, frame_now, frame_edge) -> Column:
        return agg.over(frame_now) - F.coalesce(agg.over(frame_edge), F.lit(0))

    n = diff(F.count("price"), upto_now, upto_edge)
    s = diff(F.sum("price"), upto_now, upto_edge)
    q = diff(F.sum("_p2"), upto_now, upto_edge)
    stats = (
        tagged.select("ts", "region", *keep, "_block", "_part", n.alias("_n"), s.alias("_s"), q.alias("_q"))
        .where(F.col("_part") == F.col("_block"))
    )
    n_dec = F.col("_n").cast("decimal(20,0)")
    numerator = n_dec * F.col("_q") - F.col("_s") * F.col("_s")
    variance = F.try_divide(numerator.cast("double"), (F.col("_n") * (F.col("_n") - 1)).cast("double"))
    return stats.select(
        "ts",
        "region",
        *keep,
        exact_mean(F.col("_s"), F.col("_n"), 4).alias("rolling_7d_avg"),
        F.when(F.col("_n") >= 2, F.round(F.sqrt(variance), 4))
        .cast("decimal(10,4)")
        .alias("rolling_7d_vol"),
    )


def rolling_mean(prices: DataFrame, span: dt.timedelta = SPAN) -> DataFrame:
    return rolling_price_stats(prices, span).select("ts", "region", "rolling_7d_avg")


def rolling_volatility(prices: DataFrame, span: dt.timedelta = SPAN) -> DataFrame:
    return rolling_price_stats(prices, span).select("ts", "region", "rolling_7d_vol")


# Reference SQL (DuckDB): a direct range frame, exact integer-cent mean.
ROLLING_7D_MEAN_SQL = """
SELECT ts, region,
       CAST(SIGN(s) * ((200 * ABS(s) + n) // (2 * n)) / 10000.0 AS DECIMAL(10,4)) AS rolling_7d_avg
FROM (
    SELECT ts, region,
           SUM(CAST(price * 100 AS BIGINT)) OVER w AS s, COUNT(price) OVER w AS n
    FROM settled_prices
    WINDOW w AS (PARTITION BY region ORDER BY ts
                 RANGE BETWEEN INTERVAL '7 days' - INTERVAL '1 microsecond' PRECEDING AND CURRENT ROW)
) t
"""

ROLLING_7D_VOLATILITY_SQL = """
SELECT ts, region,
       CAST(CASE WHEN n >= 2 THEN ROUND(SQRT(CAST(n * q - s * s AS DOUBLE) / (n * (n - 1))) / 100.0, 4) END
            AS DECIMAL(10,4)) AS rolling_7d_vol
FROM (
    SELECT ts, region,
           CAST(SUM(CAST(price * 100 AS BIGINT)) OVER w AS HUGEINT) AS s,
           CAST(SUM(CAST(price * 100 AS HUGEINT) * CAST(price * 100 AS HUGEINT)) OVER w AS HUGEINT) AS q,
           COUNT(price) OVER w AS n
    FROM settled_prices
    WINDOW w AS (PARTITION BY region ORDER BY ts
                 RANGE BETWEEN INTERVAL '7 days' - INTERVAL '1 microsecond' PRECEDING AND CURRENT ROW)
) t
"""
