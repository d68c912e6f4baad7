"""Stream queries over a data folder: its report files, streamed into a copy of its stored prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotgrid import catalog, session
from spotgrid.plans import jobs
from spotgrid.sources.store import MonthTable
from spotgrid.streaming import overdue
from spotgrid.streaming import report_stream as rs


def _streamed(spark: SparkSession, data_dir: str) -> tuple[MonthTable, rs.StreamTables]:
    """The store and the stream's own tables after every file has been loaded."""
    work = session.scratch_path(spark, "report_stream")
    store = jobs.stage_store(spark, f"{work}/store", catalog.settled_prices(spark, data_dir))
    tables = rs.StreamTables(spark, f"{work}/out")
    source = rs.table_stream(spark, catalog.table_path(data_dir, "report_files"))
    regions = catalog.market_regions(spark, data_dir)
    rs.run_until_done(rs.start_report_stream(source, store, regions, tables, f"{work}/checkpoint"))
    return store, tables


def ingest_reports_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored prices after the stream."""
    return _streamed(spark, data_dir)[0].read()


def spike_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """New prices far from their region's mean at the start."""
    return _streamed(spark, data_dir)[1].read_alerts()


def rolling_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling statistics, kept up by the stream."""
    return _streamed(spark, data_dir)[1].rolling_table().read().drop("month")


def overdue_interval_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of intervals whose price had not arrived by their end, after every file has been read."""
    work = session.scratch_path(spark, "overdue_stream")
    tables = overdue.OverdueTables(spark, f"{work}/out")
    source = rs.table_stream(spark, catalog.table_path(data_dir, "report_files"))
    rs.run_until_done(overdue.start_overdue_stream(source, tables, f"{work}/checkpoint"))
    return overdue.overdue_runs(tables)
