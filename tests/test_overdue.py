"""Overdue prices: alerts while reports come in, and the final runs, in any reading order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from known_reports import MIDNIGHT

from spotgrid import catalog, session
from spotgrid.streaming import overdue
from spotgrid.streaming import report_stream as rs

HEADER = "I,P5MIN,REGIONSOLUTION,1,INTERVENTION,RUN_DATETIME,INTERVAL_DATETIME,REGIONID,RRP,TOTALDEMAND,AVAILABLEGENERATION"
STEP = dt.timedelta(minutes=5)
# Made-up deliveries: interval, region, minutes from the interval's end to delivery.
DELIVERED = [
    (0, "AA1", 0), (1, "AA1", -1), (2, "AA1", 7), (3, "AA1", 1), (5, "AA1", 0), (6, "AA1", 0), (8, "AA1", 0), (8, "AA1", 9),
    (3, "BB1", 0), (4, "BB1", -4), (6, "BB1", -2),
]


def _report(i: int, interval: int, region: str, minutes: int) -> tuple:
    end = MIDNIGHT + interval * STEP
    text = lambda t: f'"{t + dt.timedelta(hours=10):%Y/%m/%d %H:%M:%S}"'
    rows = [(end, end, 50), (end, end + STEP, 51), (end + dt.timedelta(minutes=1),) * 2 + (52,)]  # a price ahead, and one off the grid
    lines = [HEADER] + [f"D,P5MIN,REGIONSOLUTION,1,0,{text(run)},{text(ts)},{region},{Decimal(p)},5000,9000" for run, ts, p in rows]
    content = "\r\n".join(lines).encode()
    return f"/data/landing/PUBLIC_P5MIN_20260511/r{i}.csv", end + dt.timedelta(minutes=minutes), len(content), content


def _expected() -> list[tuple]:
    arrived: dict = {}
    for interval, region, minutes in DELIVERED:
        at = interval * 5 + minutes
        arrived[region, interval] = min(at, arrived.get((region, interval), at))
    clock, runs = max(i * 5 + m for i, _, m in DELIVERED), []
    for region in ("AA1", "BB1"):
        before = None
        for i in range(min(i for r, i in arrived if r == region), clock // 5 + 1):
            at = arrived.get((region, i))
            if at is not None and at <= 5 * i:
                continue
            if before != i - 1:
                runs.append([region, MIDNIGHT + i * STEP, None, 0, 0])
            before = i
            runs[-1][2] = MIDNIGHT + i * STEP
            runs[-1][3 if at is not None else 4] += 1
    return [tuple(r) for r in runs]


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10], [8, 10, 3, 6, 0, 9, 1, 7, 5, 4, 2]])
def test_overdue_prices_in_any_order_across_a_restart(spark, order):
    work = session.scratch_path(spark, "overdue")
    tables = overdue.OverdueTables(spark, f"{work}/out")
    for batch in (order[:4], order[4:8], order[8:]):
        files = [_report(i, *DELIVERED[i]) for i in batch]
        spark.createDataFrame(files, catalog.REPORT_FILES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landing")

    def run(stop_after: int | None = None) -> None:
        source = rs.table_stream(spark, f"{work}/landing", max_files_per_trigger=1)
        rs.run_until_done(overdue.start_overdue_stream(source, tables, f"{work}/checkpoint", stop_after=stop_after))

    with pytest.raises(Exception, match="stopping in epoch 1"):
        run(stop_after=1)
    run()
    utc = lambda t: t.replace(tzinfo=None)
    got = [(r.region, utc(r.first_ts), utc(r.last_ts), r.n_late, r.n_missing)
           for r in overdue.overdue_runs(tables).orderBy("region", "first_ts").collect()]
    assert got == _expected()
    alerts = [(r.region, r.ts) for r in tables.alerts().collect()]
    assert len(alerts) == len(set(alerts))  # none is raised twice
    finally_late = {(r, a + i * STEP) for r, a, b, *_ in got for i in range((b - a) // STEP + 1)}
    assert finally_late <= {(r, utc(t)) for r, t in alerts}
