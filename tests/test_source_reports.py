"""Landing-zone reports on known rows and against the batch load."""

from __future__ import annotations

import collections
import datetime as dt
from zoneinfo import ZoneInfo

from known_reports import MIDNIGHT, known_rows, landing_of
from spotgrid import catalog
from spotgrid.operators import ingest
from spotgrid.plans import queries as q
from spotgrid.sources import records

TZ = ZoneInfo("Australia/Brisbane")


def test_reports_on_known_rows(spark):
    files = landing_of(spark, known_rows())
    got = {(r.ts, r.region): r for r in records.price_revisions(files).collect()}
    r = got[(MIDNIGHT + dt.timedelta(minutes=10), "AA1")]  # interval 2: runs 0, 1 and 2 say 20.0, 20.1 and 20.2
    assert (r.n_versions, str(r.first_price), str(r.last_price), str(r.price_range)) == (3, "20.00", "20.20", "0.20")
    counts = {(r.region, r.intervention): r.n_records for r in records.intervention_records(files).collect()}
    assert counts[("AA1", "1")] == 4
    kinds = {(r.file_path[-8:], r.record_type): r.n_records for r in records.report_record_counts(files).collect()}
    assert kinds[("run0.csv", "I")] == 1 and kinds[("run1.zip", "D")] == 7


def _landing(spark, files):
    rows = [(p, dt.datetime(2026, 5, 11), len(c), c) for p, c in files.items()]
    return spark.createDataFrame(rows, catalog.REPORT_FILES_SCHEMA)


def test_duplicates_and_late_files_on_built_rows(spark):
    # made-up report files for the test
    header = "I,P5MIN,REGIONSOLUTION,1,INTERVENTION,INTERVAL_DATETIME,REGIONID,RRP,TOTALDEMAND,AVAILABLEGENERATION"
    body = (header + "\r\n" + 'D,P5MIN,REGIONSOLUTION,1,0,"2026/05/11 00:05:00",R1,1,1,1' + "\r\n").encode()
    base = "/data/landing/"
    files = _landing(spark, {
        base + "P_20260511/a.csv": body,
        base + "P_20260511/b_RESEND1.csv": body,
        base + "P_20260513/c.CSV": body,
        base + "P_20260511/empty.csv": b"",
        base + "P_20260511/empty2.csv": b"",
        base + "P_2026051/d.csv": body,
    })
    dups = {r.file_path: (r.group_path, r.n_copies) for r in records.duplicate_report_files(files).collect()}
    group = base + "P_20260511/a.csv"
    assert dups == {p: (group, 3) for p in (group, base + "P_20260511/b_RESEND1.csv", base + "P_20260513/c.CSV")}
    late = {r.file_path: r.days_late for r in records.late_report_files(files).collect()}
    assert late == {base + "P_20260513/c.CSV": 2}


def test_month_counts_and_replay_agree_with_one_load(spark, small_dir):
    table = q.ingest_reports(spark, small_dir)
    rows = table.collect()
    want = collections.defaultdict(list)
    for r in rows:
        want[r.month].append(r)
    got = {r.month: r for r in ingest.month_partition_counts(table).collect()}
    assert set(got) == set(want)
    for m, rs in want.items():
        local = {r.ts.replace(tzinfo=dt.timezone.utc).astimezone(TZ).strftime("%Y-%m") for r in rs}
        assert local == {m}
        assert got[m].n_rows == len(rs) and got[m].n_regions == len({r.region for r in rs})
        assert (got[m].first_ts, got[m].last_ts) == (min(r.ts for r in rs), max(r.ts for r in rs))
    runs = sorted(q.replay_daily_ingest(spark, small_dir).collect(), key=lambda r: r.run_day)
    assert runs[-1].rows_total == len(rows)
    settled = catalog.settled_prices(spark, small_dir).count()
    assert settled + sum(r.rows_inserted for r in runs) == len(rows)
