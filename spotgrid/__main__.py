"""Command line: ``python -m spotgrid {load,validate,daily} ...``.

Meant for ``spark-submit``; the session comes from the submit settings
(``spark.checkpoint.dir`` must name a shared folder on a cluster).
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from pyspark.sql import SparkSession

from spotgrid import catalog, session
from spotgrid.operators import quality
from spotgrid.plans import daily, jobs
from spotgrid.sources.landing import FolderLanding
from spotgrid.sources.store import price_table


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="spotgrid", description=__doc__)
    sub = p.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="incremental load of pending day folders")
    load.add_argument("--landing", required=True, help="folder holding the dated day folders")
    load.add_argument("--prices", required=True, help="month-partitioned fact table folder")
    load.add_argument("--regions", required=True, help="Parquet region registry")
    load.add_argument("--start", type=dt.date.fromisoformat, help="first folder date, inclusive")
    load.add_argument("--end", type=dt.date.fromisoformat, help="last folder date, inclusive")
    val = sub.add_parser("validate", help="quality report of the fact table")
    val.add_argument("--prices", required=True)
    val.add_argument("--findings", help="new folder for every finding of the checks")
    run = sub.add_parser("daily", help="load, validate, enrich and forecast")
    run.add_argument("--landing", required=True)
    run.add_argument("--prices", required=True)
    run.add_argument("--regions", required=True)
    run.add_argument("--analytics", required=True, help="enriched table folder")
    run.add_argument("--forecasts", required=True, help="forecast table folder")
    run.add_argument("--run-ts", type=dt.datetime.fromisoformat, help="run time (UTC), default now")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = session.configure(SparkSession.builder.appName(f"spotgrid-{args.command}").getOrCreate())
    if args.command == "validate":
        prices = price_table(spark, args.prices).read()
        if args.findings:
            quality.write_findings(prices, args.findings)
        report = quality.validation_report(prices)
        report.summary.show(truncate=False)
        report.top_spikes.show(quality.TOP_SPIKES, truncate=False)
        return
    regions = spark.read.schema(catalog.MARKET_REGIONS_SCHEMA).parquet(args.regions)
    landing = FolderLanding(spark, args.landing)
    root = landing.path_root
    if args.command == "load":
        result = jobs.load_reports(landing, price_table(spark, args.prices), regions, root, args.start, args.end)
        result.stats.show(truncate=False)
        return
    paths = daily.DailyPaths(args.prices, args.analytics, args.forecasts)
    run_ts = args.run_ts or dt.datetime.now(dt.timezone.utc)
    daily.daily_pipeline(spark, landing, regions, paths, run_ts, root).show(truncate=False)


if __name__ == "__main__":
    main()
