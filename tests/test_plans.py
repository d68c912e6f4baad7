"""Physical plan shapes the design relies on, and order independence."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from spotgrid import catalog, session
from spotgrid.operators import ingest, reports, rolling
from spotgrid.plans import jobs
from spotgrid.sources import decode, landing, records
from spotgrid.sources.landing import TableLanding
from spotgrid.streaming import overdue


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rolling_window_shuffles_once_by_region_and_block(spark, small_dir):
    plan = _plan(rolling.rolling_price_stats(catalog.settled_prices(spark, small_dir)))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 1
    assert "region" in exchanges[0] and "_part" in exchanges[0]
    assert "ReadSchema: struct<ts:timestamp,region:string,price:decimal(10,2)>" in plan


def test_reports_are_decoded_a_hundred_files_at_a_time(spark):
    # an Arrow batch would hand up to 64 MB of files to every Python worker at once
    files = spark.createDataFrame([("a.csv", bytearray(b"D,P5MIN,X"), False)], "file_path string, content binary, is_zip boolean")
    decoded = decode.decode_files(files)
    assert "BatchEvalPython" in _plan(decoded) and "Arrow" not in _plan(decoded)
    assert [tuple(r) for r in decoded.collect()] == [("a.csv", 1, ["D", "P5MIN", "X"], None)]


def test_overdue_prices_are_decoded_without_arrow_batches(spark, small_dir):
    plan = _plan(overdue.arrivals(records.with_listing(catalog.report_files(spark, small_dir))))
    assert "BatchEvalPython" in plan and "Arrow" not in plan


def test_daily_loads_decode_pending_folders_without_arrow_batches(spark, small_dir):
    zone = TableLanding(catalog.report_files(spark, small_dir))
    files = landing.with_listing(zone.files(["PUBLIC_P5MIN_20260501"]))
    plan = _plan(records.parse_price_records(None, files=files))
    assert "BatchEvalPython" in plan and "Arrow" not in plan


def test_first_published_combines_before_shuffle(spark, small_dir):
    plan = _plan(records.first_published_prices(catalog.report_files(spark, small_dir)))
    assert "partial_min" in plan
    key_exchange = re.search(r"Exchange hashpartitioning\(ts#\d+, region#\d+", plan)
    assert key_exchange is not None


def test_no_row_window_partitioned_by_region_alone(spark, small_dir):
    # the only window keyed by region alone runs over the per-block counts
    # (one row per region and day), never over the rows themselves
    prices = catalog.settled_prices(spark, small_dir)
    for df in (rolling.rolling_price_stats(prices), reports.gap_runs(prices), reports.spike_episodes(prices)):
        for exprs, keys in re.findall(r"Window \[(.*)\], \[([^\]]*)\], \[", _plan(df)):
            if re.fullmatch(r"region#\d+", keys.strip()):
                assert exprs.startswith("sum(_nb")


def test_landing_folder_filter_reaches_the_scan(spark, small_dir):
    zone = TableLanding(catalog.report_files(spark, small_dir))
    plan = _plan(zone.files(["PUBLIC_P5MIN_20260501"]))
    assert "StringStartsWith(file_path,/data/landing/PUBLIC_P5MIN_20260501/)" in plan


def test_month_reads_prune_partitions(spark, small_dir):
    store = jobs.stage_store(spark, session.scratch_path(spark, "prune"), catalog.settled_prices(spark, small_dir))
    plan = _plan(store.read(["2026-05"]))
    assert re.search(r"PartitionFilters: \[.*month#\d+ = 2026-05", plan)


def test_results_do_not_depend_on_order_or_partitioning(spark, small_dir):
    prices = catalog.settled_prices(spark, small_dir)
    shuffled = prices.repartition(7).orderBy(F.rand(3))
    for op in (rolling.rolling_price_stats, reports.gap_runs, reports.spike_episodes):
        a = sorted(tuple(r) for r in op(prices).collect())
        b = sorted(tuple(r) for r in op(shuffled).collect())
        assert a == b
    files = catalog.report_files(spark, small_dir)
    a = sorted(tuple(r) for r in records.first_published_prices(files).collect())
    b = sorted(tuple(r) for r in records.first_published_prices(files.repartition(5).orderBy(F.rand(2))).collect())
    assert a == b


def test_pending_days_open_only_their_months(spark, small_dir):
    prices = catalog.settled_prices(spark, small_dir)
    store = jobs.stage_store(spark, session.scratch_path(spark, "pending"), prices)
    files = landing.list_report_files(catalog.report_files(spark, small_dir))
    args = files, store.read(), catalog.market_regions(spark, small_dir)
    pending = ingest.pending_day_folders(*args)
    assert re.search(r"PartitionFilters: \[.*month#\d+ >= 2026-0\d.*month#\d+ <= 2026-0\d", _plan(pending))
    plain = ingest.pending_day_folders(args[0], prices, args[2])
    assert sorted(map(tuple, pending.collect())) == sorted(map(tuple, plain.collect()))
