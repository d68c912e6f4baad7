"""Loads of known report rows into a table that holds some of them, and over a data folder."""

from __future__ import annotations

import datetime as dt

from known_reports import MIDNIGHT, REGIONS, known_rows, landing_of
from spotgrid import catalog, session
from spotgrid.plans import jobs
from spotgrid.plans import queries as q
from spotgrid.sources.landing import FolderLanding

KEY_COLS = ["ts", "region", "price", "demand", "available_gen"]


def _regions(spark):
    rows = [(r, "M", r, "Australia/Brisbane", 5, dt.date(2020, 1, 1)) for r in REGIONS]
    return spark.createDataFrame(rows, catalog.MARKET_REGIONS_SCHEMA)


def test_load_adds_first_published_rows_once(spark):
    rows = known_rows()
    stored = [(MIDNIGHT, "AA1", rows[0]["price"] + 1, rows[0]["demand"], None)]
    store = jobs.stage_store(
        spark, session.scratch_path(spark, "known"), spark.createDataFrame(stored, catalog.SPOT_PRICES_SCHEMA)
    )
    jobs.load_reports(landing_of(spark, rows), store, _regions(spark))
    got = {(r.ts, r.region): r.price for r in store.read().collect()}
    first = {}
    for r in rows:  # in order of publication
        first.setdefault((r["ts"], r["region"]), r["price"])
    first[(MIDNIGHT, "AA1")] = stored[0][2]
    assert got == first
    again = jobs.load_reports(landing_of(spark, rows), store, _regions(spark))
    assert again.n_inserted == 0


def test_folder_tree_without_pending_folders_is_empty(spark, tmp_path):
    assert FolderLanding(spark, str(tmp_path)).files([]).collect() == []


def test_ingest_result_is_stored_plus_new(spark, small_dir):
    stored = sorted(tuple(r) for r in q.catalog.settled_prices(spark, small_dir).collect())
    new = sorted(tuple(r) for r in q.new_price_keys(spark, small_dir).collect())
    table = q.ingest_reports(spark, small_dir)
    got = sorted(tuple(r) for r in table.select(*KEY_COLS).collect())
    assert got == sorted(stored + new)
    stats = q.ingest_stats(spark, small_dir).collect()
    assert sum(r.n_inserted for r in stats) == len(new)
    backfill = sorted(tuple(r) for r in q.backfill_date_range(spark, small_dir).collect())
    assert backfill == new
