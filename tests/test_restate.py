"""Corrections, early prices and flows on report files made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from spotgrid import catalog, session
from spotgrid.operators import restate
from spotgrid.plans import jobs
from spotgrid.sources import records
from spotgrid.sources.store import flow_table

PRICES = "I,P5MIN,REGIONSOLUTION,1,RUN_DATETIME,INTERVENTION,INTERVAL_DATETIME,REGIONID,RRP,TOTALDEMAND,AVAILABLEGENERATION,LASTCHANGED"
FLOWS = "I,P5MIN,INTERCONNECTORSOLN,1,RUN_DATETIME,INTERVENTION,INTERVAL_DATETIME,INTERCONNECTORID,MWFLOW,EXPORTLIMIT,IMPORTLIMIT"
TEN = dt.datetime(2026, 5, 11, 0, 0)  # UTC instant of 10:00 market time


def landing(spark, files: dict[str, list[str]]):
    rows = []
    for name, lines in files.items():
        content = "\r\n".join(lines).encode()
        rows.append((f"/data/landing/P_20260511/{name}", TEN, len(content), content))
    return spark.createDataFrame(rows, catalog.REPORT_FILES_SCHEMA)


def price(run: str, at: str, value, available="", changed="") -> str:
    return f"D,P5MIN,REGIONSOLUTION,1,2026/05/11 {run}:00,0,2026/05/11 {at}:00,R1,{value},100,{available},{changed}"


def flow(run: str, value, export=100, imports=-50) -> str:
    return f"D,P5MIN,INTERCONNECTORSOLN,1,2026/05/11 {run}:00,0,2026/05/11 10:00:00,L1,{value},{export},{imports}"


def test_stored_values_become_the_latest_published_once(spark):
    files = landing(spark, {
        # the file name sorts last, its run does not
        "z.csv": [PRICES, price("09:55", "10:00", 10, 7)],
        "a.csv": [PRICES, price("10:00", "10:00", 12), price("10:00", "10:05", 20), price("10:00", "10:10", 5)],
        "b.csv": [PRICES, price("10:05", "10:05", "none")],
    })
    five = dt.timedelta(minutes=5)
    stored = [(TEN, "R1", D(10), D(100), D(7)), (TEN + five, "R1", D(20), D(100), None), (TEN, "r1", D(1), D(1), None)]
    store = jobs.stage_store(spark, session.scratch_path(spark, "restate"), spark.createDataFrame(stored, catalog.SPOT_PRICES_SCHEMA))

    def run():
        return {(r.ts, r.region): (r.price, r.available_gen, r.restated) for r in jobs.restate_prices(files, store).collect()}

    first = run()
    assert first == {(TEN, "R1"): (D(12), D(7), True), (TEN + five, "R1"): (D(20), None, False), (TEN, "r1"): (D(1), None, False)}
    (change,) = spark.read.parquet(f"{store.path}_restated").collect()
    assert (change.old_price, change.price) == (D(10), D(12))
    assert run() == {k: (p, a, False) for k, (p, a, _) in first.items()}
    assert {(r.ts, r.region): r.price for r in store.read().collect()} == {k: v[0] for k, v in first.items()}
    assert spark.read.parquet(f"{store.path}_restated").count() == 1


def test_early_prices_against_the_final_one(spark):
    early = [PRICES, price("09:50", "10:00", 16), price("09:55", "10:00", 11), price("09:55", "10:05", 3)]
    files = landing(spark, {
        "a.csv": early, "a_RESEND1.csv": early,
        "b.csv": [PRICES, price("09:50", "10:00", 8, changed="2026/05/11 09:51:00"), price("10:00", "10:00", 10)],
    })
    typed = records.typed_records(records.parse_price_records(files))
    got = {r.lead_minutes: (r.region, r.n_matched, r.mae, r.bias) for r in restate.predispatch_accuracy(typed).collect()}
    assert got == {10: ("R1", 1, D(2), D(-2)), 5: ("R1", 1, D(1), D(1))}


def test_flows_keep_the_latest_run_and_load_twice_alike(spark):
    files = landing(spark, {
        "a.csv": [FLOWS, flow("10:00", "99.9996")],
        "b.csv": [FLOWS, flow("09:55", 5)],
        "broken.csv": [FLOWS, "D,P5MIN,INTERCONNECTORSOLN,1,2026/05/11 10:05:00,0"],
    })
    table = flow_table(spark, session.scratch_path(spark, "flows"))
    for _ in range(2):
        jobs.load_flows(files, table)
        (row,) = table.read().collect()
        assert (row.ts, row.interconnector, row.flow, row.at_limit, row.month) == (TEN, "L1", D(100), True, "2026-05")
    rejected = spark.read.parquet(f"{table.path}_quarantine").select("file_path").distinct().collect()
    assert [r.file_path for r in rejected] == ["/data/landing/P_20260511/broken.csv"]
