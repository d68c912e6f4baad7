"""Load, upsert and enrichment jobs on small built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spotgrid import catalog, session
from spotgrid.operators import ingest
from spotgrid.plans import enrich, jobs
from spotgrid.sources import landing
from spotgrid.sources import records as rec
from spotgrid.sources.store import analytics_table, forecast_table, price_table

# Report files and prices in these tests are made up for the test.
HEADER = "I,P5MIN,REGIONSOLUTION,1,INTERVENTION,INTERVAL_DATETIME,REGIONID,RRP,TOTALDEMAND,AVAILABLEGENERATION"
REGIONS = ["R1", "R2", "R3", "R4", "R5"]


def _csv(*lines: str) -> bytes:
    return ("\r\n".join(lines) + "\r\n").encode()


def _record(local: str, region: str, price: str, demand: str = "100", avail: str = "200") -> str:
    return f'D,P5MIN,REGIONSOLUTION,1,0,"{local}",{region},{price},{demand},{avail}'


def _landing(spark, files: dict[str, bytes]):
    rows = [(p, dt.datetime(2026, 5, 11), len(c), c) for p, c in files.items()]
    return spark.createDataFrame(rows, catalog.REPORT_FILES_SCHEMA)


def _regions(spark, names=REGIONS):
    rows = [(n, "M1", n, "Australia/Brisbane", 5, dt.date(2020, 1, 1)) for n in names]
    return spark.createDataFrame(rows, catalog.MARKET_REGIONS_SCHEMA)


def _empty_prices(spark):
    return spark.createDataFrame([], catalog.SPOT_PRICES_SCHEMA)


def _store(spark, rows=None):
    store = price_table(spark, session.scratch_path(spark, "test-store"))
    store.create(rows if rows is not None else _empty_prices(spark))
    return store


def test_first_write_wins_within_and_across_runs(spark):
    base = "/data/landing/PUBLIC_P5MIN_20260511/"
    first = _landing(spark, {
        base + "a.csv": _csv(HEADER, _record("2026/05/11 00:05:00", "R1", "10")),
        base + "b.csv": _csv(HEADER, _record("2026/05/11 00:05:00", "R1", "20")),
    })
    store = _store(spark)
    r1 = jobs.load_reports(first, store, _regions(spark))
    assert r1.n_inserted == 1
    later = _landing(spark, {base + "c.csv": _csv(HEADER, _record("2026/05/11 00:05:00", "R1", "30"))})
    r2 = jobs.load_reports(later, store, _regions(spark))
    assert r2.n_inserted == 0
    (row,) = store.read().collect()
    assert row.price == Decimal("10.00") and row.month == "2026-05"
    stats = {r.folder: (r.n_files, r.n_parsed, r.n_inserted) for r in r1.stats.collect()}
    assert stats == {"PUBLIC_P5MIN_20260511": (2, 2, 1)}


def test_repeated_run_inserts_nothing(spark):
    base = "/data/landing/PUBLIC_P5MIN_20260511/"
    files = _landing(spark, {base + "a.csv": _csv(HEADER, *[
        _record(f"2026/05/11 00:{m:02d}:00", r, "1") for m in range(5, 60, 5) for r in REGIONS
    ])})
    store = _store(spark)
    assert jobs.load_reports(files, store, _regions(spark)).n_inserted == 55
    assert jobs.load_reports(files, store, _regions(spark)).n_inserted == 0
    assert store.read().count() == 55


@pytest.mark.parametrize("bad", [
    _record("2026/05/11 00:10:00", "R1", ""),
    _record("2026/05/11 00:10:00", "R123456789X", "5"),
    _record("2026/05/11 00:10:00", "R1", "123456789.00"),
])
def test_constraint_violation_writes_nothing(spark, bad):
    base = "/data/landing/PUBLIC_P5MIN_20260511/"
    files = _landing(spark, {base + "a.csv": _csv(HEADER, _record("2026/05/11 00:05:00", "R1", "1"), bad)})
    store = _store(spark)
    with pytest.raises(jobs.ConstraintViolation):
        jobs.load_reports(files, store, _regions(spark))
    assert store.read().count() == 0


def _day(region: str, n: int, start=dt.datetime(2026, 5, 10, 14, 0)):
    return [(start + dt.timedelta(minutes=5 * i), region, Decimal("1.00"), Decimal("1.000"), None) for i in range(n)]


@pytest.mark.parametrize("rows,loaded", [
    ([r for n in REGIONS for r in _day(n, 288)], True),
    ([r for n in REGIONS[:4] for r in _day(n, 288)] + _day("R5", 287), False),
    ([r for n in REGIONS + ["R6"] for r in _day(n, 288)], False),
])
def test_fully_loaded_day_rules(spark, rows, loaded):
    prices = spark.createDataFrame(rows, catalog.SPOT_PRICES_SCHEMA)
    files = _landing(spark, {"/data/landing/PUBLIC_P5MIN_20260511/a.csv": b""})
    pending = ingest.pending_day_folders(landing.list_report_files(files), prices, _regions(spark)).collect()
    assert (len(pending) == 0) == loaded


def test_old_files_without_available_gen_read_as_null(spark):
    path = session.scratch_path(spark, "old-store")
    old = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1), "R1", Decimal("5.00"), Decimal("1.000"))],
        "ts timestamp, region string, price decimal(10,2), demand decimal(12,3)",
    )
    old.withColumn("month", F.lit("2026-01")).write.partitionBy("month").parquet(path)
    store = price_table(spark, path)
    store.append(spark.createDataFrame(
        [(dt.datetime(2026, 1, 2), "R1", Decimal("6.00"), Decimal("1.000"), Decimal("9.000"))],
        catalog.SPOT_PRICES_SCHEMA,
    ))
    got = sorted((r.price, r.available_gen) for r in store.read().collect())
    assert got == [(Decimal("5.00"), None), (Decimal("6.00"), Decimal("9.000"))]


def _forecast(spark, start: dt.datetime, run_ts: dt.datetime, value: str):
    rows = [(start + dt.timedelta(minutes=5 * i), "R1", Decimal(value), Decimal(value), Decimal(value), run_ts)
            for i in range(2016)]
    return spark.createDataFrame(rows, catalog.FORECAST_SCHEMA)


def test_forecast_upsert_keeps_older_rows(spark):
    table = forecast_table(spark, session.scratch_path(spark, "forecast"))
    t0 = dt.datetime(2026, 5, 1)
    table.upsert(_forecast(spark, t0, dt.datetime(2026, 5, 1, 1), "1"))
    table.upsert(_forecast(spark, t0 + dt.timedelta(days=1), dt.datetime(2026, 5, 2, 1), "2"))
    rows = table.read().collect()
    assert len(rows) == 2304
    old = [r for r in rows if r.run_ts == dt.datetime(2026, 5, 1, 1)]
    assert len(old) == 288 and all(r.yhat == Decimal("1.0000") for r in old)


def test_analytics_upsert_replaces_values_and_keeps_others(spark):
    table = analytics_table(spark, session.scratch_path(spark, "analytics"))
    schema = catalog.ANALYTICS_SCHEMA
    t = dt.datetime(2026, 5, 1)
    first = [(t, "R1", Decimal("1"), Decimal("1"), Decimal("1"), Decimal("1"), True, Decimal("1"), Decimal("0.1"), False),
             (t, "R2", Decimal("2"), Decimal("2"), Decimal("2"), Decimal("2"), True, Decimal("2"), Decimal("0.2"), False)]
    table.upsert(spark.createDataFrame(first, schema))
    table.upsert(spark.createDataFrame(
        [(t, "R1", Decimal("9"), Decimal("9"), None, None, False, Decimal("9"), None, None)], schema
    ))
    got = {r.region: r for r in table.read().collect()}
    assert got["R1"].price == Decimal("9.0000") and got["R1"].rolling_7d_avg is None and got["R1"].is_anomaly is None
    assert got["R2"].price == Decimal("2.0000")


def test_price_too_large_for_enriched_table_fails(spark):
    rows = [(dt.datetime(2026, 5, 1) + dt.timedelta(minutes=5 * i), "R1",
             Decimal("1000000.00") if i == 0 else Decimal("50.00"), Decimal("100.000"), None) for i in range(20)]
    prices = spark.createDataFrame(rows, catalog.SPOT_PRICES_SCHEMA)
    with pytest.raises(Exception, match="does not fit|cannot be represented"):
        enrich.enriched_rows(prices).collect()


def test_constraint_rules_one_by_one(spark):
    base = "/data/landing/PUBLIC_P5MIN_20260511/"
    t = "2026/05/11 00:05:00"
    lines = [
        HEADER,
        _record(t, "R1", ""),  # 2: price empty
        _record(t, "R1", "abc"),  # 3: price not a number
        _record(t, "R1", "5", demand=""),  # 4: demand empty
        _record(t, "", "5"),  # 5: region empty
        _record(t, "R1234567890", "5"),  # 6: region of 11 characters
        _record(t, "R1", "99999999.995"),  # 7: rounds to 9 integer digits
        _record(t, "R1", "99999999.99"),  # 8: fits
        _record(t, "R1", "5", demand="1000000000"),  # 9: demand of 10 integer digits
        _record(t, "R1", "5", avail=""),  # 10: NULL available_gen is fine
        'D,P5MIN,REGIONSOLUTION,1,1,"2026/05/11 00:05:00",R1234567890,,,',  # 11: intervention, unchecked
    ]
    files = _landing(spark, {base + "a.csv": _csv(*lines)})
    result = jobs.plan_load(files, _empty_prices(spark), _regions(spark))
    got = sorted((r.line_no, r.rule) for r in result.violations.collect())
    assert got == [
        (2, "price_null"), (3, "price_null"), (4, "demand_null"), (5, "region_null"),
        (6, "region_too_long"), (7, "price_overflow"), (9, "demand_overflow"),
    ]


def test_optional_time_range_rule(spark):
    base = "/data/landing/PUBLIC_P5MIN_20260511/"
    files = _landing(spark, {base + "a.csv": _csv(
        HEADER, _record("2026/05/11 00:05:00", "R1", "1"), _record("2027/01/01 10:00:00", "R1", "1"))})
    assert jobs.plan_load(files, _empty_prices(spark), _regions(spark)).violations.count() == 0
    parsed = rec.parse_price_records(files)
    window = (dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc))
    got = [(r.line_no, r.rule) for r in ingest.constraint_violations(rec.typed_records(parsed), window).collect()]
    assert got == [(3, "ts_out_of_range")]


def test_price_with_a_letter_is_not_a_number(spark):
    base = "/data/landing/PUBLIC_P5MIN_20260511/"
    files = _landing(spark, {base + "a.csv": _csv(HEADER, _record("2026/05/11 00:05:00", "R1", "1d"))})
    result = jobs.plan_load(files, _empty_prices(spark), _regions(spark))
    assert [r.rule for r in result.violations.collect()] == ["price_null"]


def test_repeated_keys_are_refused_before_a_write(spark):
    table = forecast_table(spark, session.scratch_path(spark, "repeats"))
    row = (dt.datetime(2026, 5, 1), "A", Decimal(1), Decimal(0), Decimal(2), dt.datetime(2026, 5, 1))
    once = spark.createDataFrame([row], table.schema)
    table.upsert(once)
    with pytest.raises(ValueError, match="repeat keys"):
        table.upsert(once.unionByName(once.withColumn("yhat", F.lit(Decimal(3)))))
    assert [r.yhat for r in table.read().collect()] == [Decimal(1)]


def test_optional_duplicate_key_rule(spark):
    ts = dt.datetime(2026, 5, 1)
    rows = [("f", 1, ts, "A"), ("f", 2, ts, "A"), ("f", 3, ts, "B"), ("g", 1, ts + dt.timedelta(minutes=5), "A")]
    typed = spark.createDataFrame(rows, "file_path string, line_no int, ts timestamp, region string").select(
        "*", F.lit("1").alias("price_text"), F.lit("1").alias("demand_text"))
    assert ingest.constraint_violations(typed).count() == 0
    assert sorted(map(tuple, ingest.constraint_violations(typed, unique=True).collect())) == [
        ("f", 1, "duplicate_key"), ("f", 2, "duplicate_key")]
