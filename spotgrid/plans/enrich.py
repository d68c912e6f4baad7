"""The enriched price table and the forecast table, recomputed and upserted."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.checked import checked_decimal
from spotgrid.operators import anomaly, forecast, peak, rolling, series
from spotgrid.sources.store import MonthTable

log = logging.getLogger(__name__)


def enriched_rows(prices: DataFrame, params: anomaly.ForestParams = anomaly.ForestParams()) -> DataFrame:
    """One row per stored row with every analytics column.

    The columns are added along one row stream, never by joining results
    back on ``(ts, region)``: rolling statistics come from the windowed
    pass, the peak-period mean joins on its group key, and anomaly scores
    are computed row by row from the fitted forest.
    """
    base = prices.select("ts", "region", "price", "demand")
    rolled = rolling.rolling_price_stats(base, keep=("price", "demand"))
    peaked = peak.peak_period_avg(rolled, keep=("price", "demand", "rolling_7d_avg", "rolling_7d_vol"))
    scored = anomaly.with_anomaly_scores(peaked, params, training=base)
    return scored.select(
        "ts",
        "region",
        checked_decimal(F.col("price"), 10, 4, "price").alias("price"),
        checked_decimal(F.col("demand"), 12, 4, "demand").alias("demand"),
        checked_decimal(F.col("rolling_7d_avg"), 10, 4, "rolling_7d_avg").alias("rolling_7d_avg"),
        checked_decimal(F.col("rolling_7d_vol"), 10, 4, "rolling_7d_vol").alias("rolling_7d_vol"),
        "is_peak",
        checked_decimal(F.col("peak_period_avg"), 10, 4, "peak_period_avg").alias("peak_period_avg"),
        checked_decimal(F.col("anomaly_score"), 10, 6, "anomaly_score").alias("anomaly_score"),
        "is_anomaly",
    )


def run_analytics(prices: DataFrame, table: MonthTable) -> DataFrame:
    """Recompute every enriched row and upsert it; an empty input is a no-op."""
    rows = enriched_rows(prices)
    if rows.isEmpty():
        log.warning("fact table is empty; enriched table left unchanged")
        return rows
    merged = table.upsert(rows)
    rate = anomaly.anomaly_rate(rows).first()  # stored rows that were not recomputed do not count
    log.info("anomalies: %s of %s valid rows (%s%%)", rate.n_flagged, rate.n_valid, rate.pct_flagged)
    return merged


def run_forecast(prices: DataFrame, table: MonthTable, run_ts: dt.datetime) -> DataFrame:
    """Backtest, refit and forecast every region; upsert with ``run_ts``.

    Stored rows whose key the new forecast does not cover keep their values
    and older ``run_ts``.  An empty input changes nothing.
    """
    history = series.price_series(prices)
    for r in forecast.holdout_backtest(history).collect():
        log.info("backtest %s: n_matched=%s mae=%s", r.region, r.n_matched, r.mae)
    rows = forecast.seasonal_forecast(history).withColumn("run_ts", F.lit(run_ts).cast("timestamp"))
    if rows.isEmpty():
        log.warning("no region has 2 or more rows; forecast table left unchanged")
        return rows
    return table.upsert(rows)
