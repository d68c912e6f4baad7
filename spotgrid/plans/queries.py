"""Named queries over a data folder.

Each function takes a session and a data folder holding the tables of
``spotgrid.catalog`` and returns a lazy DataFrame.  They are thin
compositions of the operators; the operators themselves take DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid import catalog, session
from spotgrid.operators import anomaly, backtest, demand_curve, forecast, ingest, peak, regimes, reports
from spotgrid.operators import restate, rolling, series
from spotgrid.plans import daily, enrich, jobs
from spotgrid.sources import decode, landing, records, store


# ---------------------------------------------------------------- quality


def price_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_duration_curve(catalog.settled_prices(spark, data_dir))


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.rolling_backtest(series.price_series(catalog.settled_prices(spark, data_dir)))


def price_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes.price_regimes(catalog.settled_prices(spark, data_dir))


def price_by_demand_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_curve.price_by_demand_curve(catalog.settled_prices(spark, data_dir))


# ---------------------------------------------------------------- features

def rolling_7d_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling.rolling_mean(catalog.settled_prices(spark, data_dir))


def rolling_7d_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling.rolling_volatility(catalog.settled_prices(spark, data_dir))


def peak_period_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak.peak_period_avg(catalog.settled_prices(spark, data_dir))


def peak_offpeak_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak.peak_offpeak_monthly(catalog.settled_prices(spark, data_dir))


# ---------------------------------------------------------------- landing zone

def list_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.list_report_files(catalog.report_files(spark, data_dir))


def folder_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.folder_dates(catalog.report_files(spark, data_dir))


def decode_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_report_lines(records.listed_files(catalog.report_files(spark, data_dir)))


def region_solution_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.region_solution_records(catalog.report_files(spark, data_dir))


def rejected_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.rejected_report_files(catalog.report_files(spark, data_dir))


def first_published_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.first_published_prices(catalog.report_files(spark, data_dir))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.price_revisions(catalog.report_files(spark, data_dir))


def duplicate_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.duplicate_report_files(catalog.report_files(spark, data_dir))


def late_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.late_report_files(catalog.report_files(spark, data_dir))


def intervention_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.intervention_records(catalog.report_files(spark, data_dir))


def report_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.report_record_counts(catalog.report_files(spark, data_dir))


def approx_published_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.approx_published_keys(catalog.report_files(spark, data_dir))


# ---------------------------------------------------------------- loading

def _plan(spark: SparkSession, data_dir: str, **kw) -> jobs.LoadResult:
    return jobs.plan_load(
        catalog.report_files(spark, data_dir),
        catalog.settled_prices(spark, data_dir),
        catalog.market_regions(spark, data_dir),
        **kw,
    )


def pending_day_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.pending_day_folders(
        landing.list_report_files(catalog.report_files(spark, data_dir)),
        catalog.settled_prices(spark, data_dir),
        catalog.market_regions(spark, data_dir),
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).violations


def new_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).inserted.select(*catalog.SPOT_PRICES_SCHEMA.fieldNames())


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).stats


def _staged_store(spark: SparkSession, data_dir: str, name: str):
    """A writable month-partitioned copy of the stored fact table."""
    return jobs.stage_store(
        spark, session.scratch_path(spark, name), catalog.settled_prices(spark, data_dir)
    )


def ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _staged_store(spark, data_dir, "ingest_reports")
    jobs.load_reports(
        catalog.report_files(spark, data_dir),
        store,
        catalog.market_regions(spark, data_dir),
        quarantine=f"{store.path}_quarantine",
    )
    return store.read()


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2026, 5, 1),
    end: dt.date = dt.date(2026, 5, 31),
) -> DataFrame:
    store = _staged_store(spark, data_dir, "backfill")
    result = jobs.load_reports(
        catalog.report_files(spark, data_dir),
        store,
        catalog.market_regions(spark, data_dir),
        start=start,
        end=end,
    )
    return result.inserted.select(*catalog.SPOT_PRICES_SCHEMA.fieldNames())


def replay_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _staged_store(spark, data_dir, "replay")
    runs = jobs.replay_daily_loads(
        catalog.report_files(spark, data_dir), store, catalog.market_regions(spark, data_dir)
    )
    return spark.createDataFrame(
        [(r["run_day"], r["folders_read"], r["rows_inserted"], r["rows_total"]) for r in runs],
        jobs.REPLAY_SCHEMA,
    )


def month_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.month_partition_counts(ingest_reports(spark, data_dir))


def restate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table corrected to the latest published prices."""
    return jobs.restate_prices(catalog.report_files(spark, data_dir), _staged_store(spark, data_dir, "restate"))


def load_interconnector_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flows between regions that the reports carry, as a table by month."""
    table = store.flow_table(spark, session.scratch_path(spark, "flows"))
    jobs.load_flows(catalog.report_files(spark, data_dir), table)
    return table.read()


def predispatch_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far prices published ahead were from the final ones, by lead time."""
    parsed = records.parse_price_records(catalog.report_files(spark, data_dir))
    return restate.predispatch_accuracy(records.typed_records(parsed))


# ---------------------------------------------------------------- reports

def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.gap_runs(catalog.settled_prices(spark, data_dir))


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spike_episodes(catalog.settled_prices(spark, data_dir))


def region_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_day_summary(catalog.settled_prices(spark, data_dir))


def completeness_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.completeness_by_region_month(
        catalog.settled_prices(spark, data_dir), catalog.market_regions(spark, data_dir)
    )


def orphan_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orphan_regions(
        catalog.market_regions(spark, data_dir),
        catalog.settled_prices(spark, data_dir),
        catalog.forecast_history(spark, data_dir),
    )


def cross_region_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cross_region_spread(
        catalog.settled_prices(spark, data_dir), catalog.market_regions(spark, data_dir)
    )


def hourly_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_price_profile(catalog.settled_prices(spark, data_dir))


def region_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_month_rollup(catalog.settled_prices(spark, data_dir))


def reserve_margin_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reserve_margin_daily(catalog.settled_prices(spark, data_dir))


def demand_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.demand_price_correlation(catalog.settled_prices(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_price_quantiles(catalog.settled_prices(spark, data_dir))


# ---------------------------------------------------------------- stored forecasts


# ---------------------------------------------------------------- anomalies

def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.standardized_features(catalog.settled_prices(spark, data_dir))


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.price_anomalies(catalog.settled_prices(spark, data_dir))


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.anomaly_rate(price_anomalies(spark, data_dir))


# ---------------------------------------------------------------- forecasting

def region_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.region_series(catalog.settled_prices(spark, data_dir))


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.series_extent(region_series(spark, data_dir))


def history_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.history_guard(region_series(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.holdout_split(region_series(spark, data_dir))


def future_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = series.price_series(catalog.settled_prices(spark, data_dir))
    return forecast.future_grid(forecast.last_instants(prices))


def seasonal_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = series.price_series(catalog.settled_prices(spark, data_dir))
    return forecast.fit_seasonal(prices).to_frame(spark)


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.seasonal_forecast(series.price_series(catalog.settled_prices(spark, data_dir)))


def holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.holdout_backtest(series.price_series(catalog.settled_prices(spark, data_dir)))


# ---------------------------------------------------------------- jobs

def analytics_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    table = store.analytics_table(spark, session.scratch_path(spark, "price_analytics"))
    enrich.run_analytics(catalog.settled_prices(spark, data_dir), table)
    return table.read().drop("month")


def default_run_ts(prices: DataFrame) -> dt.datetime:
    """A repeatable run time: the latest stored interval end."""
    latest = prices.agg(F.max("ts")).first()[0]
    return latest or dt.datetime(1970, 1, 1)


def forecast_prices(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    prices = catalog.settled_prices(spark, data_dir)
    table = store.forecast_table(spark, session.scratch_path(spark, "forecast_prices"))
    table.create(catalog.forecast_history(spark, data_dir))
    enrich.run_forecast(prices, table, run_ts or default_run_ts(prices))
    return table.read().drop("month")


def daily_run(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    work = session.scratch_path(spark, "daily_run")
    prices = catalog.settled_prices(spark, data_dir)
    jobs.stage_store(spark, f"{work}/spot_prices", prices)
    store.forecast_table(spark, f"{work}/price_forecast").create(catalog.forecast_history(spark, data_dir))
    paths = daily.DailyPaths(f"{work}/spot_prices", f"{work}/price_analytics", f"{work}/price_forecast")
    return daily.daily_pipeline(
        spark,
        catalog.report_files(spark, data_dir),
        catalog.market_regions(spark, data_dir),
        paths,
        run_ts or default_run_ts(prices),
    )
