"""The scheduled daily chain: load, validate, enrich, forecast.

All four steps run on one session and share data only through tables.  A
failed quality check is reported, never raised: later steps still run.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotgrid.operators import quality
from spotgrid.plans import enrich, jobs
from spotgrid.sources.store import analytics_table, forecast_table, price_table

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("total", T.LongType()),
    ]
)


@dataclasses.dataclass
class DailyPaths:
    prices: str
    analytics: str
    forecasts: str


def daily_pipeline(
    spark: SparkSession,
    landing,
    regions: DataFrame,
    paths: DailyPaths,
    run_ts: dt.datetime,
    root: str | None = None,
) -> DataFrame:
    """Run the four steps in order; returns one summary row per step result."""
    store = price_table(spark, paths.prices)
    load = jobs.load_reports(landing, store, regions, root)
    prices = store.read().drop("month")
    validation = quality.validation_report(prices)
    report = validation.summary
    findings = f"{paths.prices}_findings/{run_ts:%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    quality.write_findings(prices, findings)
    log.info("findings of the quality checks: %s", findings)
    for r in validation.top_spikes.collect():
        log.info("spike %s %s z=%s", r.region, r.ts, r.z_score)
    enriched = enrich.run_analytics(prices, analytics_table(spark, paths.analytics))
    forecasts = enrich.run_forecast(prices, forecast_table(spark, paths.forecasts), run_ts)
    steps = [
        ("ingest", "folders_read", "INFO", load.pending.count(), load.n_inserted),
        ("analytics", "rows_upserted", "INFO", enriched.count(), None),
        ("forecast", "rows_upserted", "INFO", forecasts.count(), None),
    ]
    summary = spark.createDataFrame(steps, SUMMARY_SCHEMA)
    checks = report.select(
        F.lit("validate").alias("step"), F.col("check").alias("item"), "status", "n_rows", "total"
    )
    return summary.unionByName(checks)
