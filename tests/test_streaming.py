"""Report files in a real folder tree: batch and streaming loads agree."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from known_reports import MIDNIGHT, REGIONS, landing_of
from spotgrid import catalog, session
from spotgrid.plans import jobs
from spotgrid.sources.landing import FolderLanding
from spotgrid.sources.store import price_table
from spotgrid.streaming import report_stream as rs

# Report files written here are made up for the test, prices included.
HEADER = "I,P5MIN,REGIONSOLUTION,1,INTERVENTION,INTERVAL_DATETIME,REGIONID,RRP,TOTALDEMAND,AVAILABLEGENERATION"


def _report(start: dt.datetime, price: float) -> bytes:
    lines = ["C,TEST", HEADER]
    for k in range(12):
        t = start + dt.timedelta(minutes=5 * k)
        for region in ("R1", "R2"):
            lines.append(f'D,P5MIN,REGIONSOLUTION,1,0,"{t:%Y/%m/%d %H:%M:%S}",{region},{price + k:.5f},100,200')
    return ("\r\n".join(lines) + "\r\n").encode()


def _write_tree(root: str) -> None:
    t0 = dt.datetime(2026, 5, 11, 0, 5)
    for i in range(6):
        folder = os.path.join(root, "PUBLIC_P5MIN_20260511")
        os.makedirs(folder, exist_ok=True)
        content = _report(t0 + dt.timedelta(minutes=5 * i), 50.0 + 10 * i)
        name = f"PUBLIC_P5MIN_M1_{i:02d}"
        if i % 2:
            buf = io.BytesIO()
            with zipfile.ZipFile(buf, "w") as zf:
                zf.writestr(name + ".CSV", content)
            path = os.path.join(folder, name + ".zip")
            with open(path, "wb") as fh:
                fh.write(buf.getvalue())
        else:
            path = os.path.join(folder, name + ".CSV")
            with open(path, "wb") as fh:
                fh.write(content)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    os.makedirs(os.path.join(root, "archive_20260511", "old"), exist_ok=True)


def _regions(spark):
    rows = [(n, "M1", n, "Australia/Brisbane", 5, dt.date(2020, 1, 1)) for n in ("R1", "R2")]
    return spark.createDataFrame(rows, catalog.MARKET_REGIONS_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.select("ts", "region", "price").collect())


def test_binary_file_batch_and_stream_agree(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_tree(root)
    empty = spark.createDataFrame([], catalog.SPOT_PRICES_SCHEMA)

    batch_store = price_table(spark, session.scratch_path(spark, "tree-batch"))
    batch_store.create(empty)
    landing = FolderLanding(spark, root)
    result = jobs.load_reports(landing, batch_store, _regions(spark), root=root)
    assert result.n_inserted == 2 * (12 + 5)

    work = session.scratch_path(spark, "tree-stream")
    stream_store = price_table(spark, f"{work}/store")
    stream_store.create(empty)
    source = rs.landing_stream(spark, root, max_files_per_trigger=2)
    query = rs.start_report_stream(
        source, stream_store, _regions(spark), rs.StreamTables(spark, f"{work}/out"),
        checkpoint=f"{work}/checkpoint", root=root,
    )
    rs.run_until_done(query)
    assert _rows(stream_store.read()) == _rows(batch_store.read())
    # 00:10 market time is priced 51 by the first file and 60 by the second
    first = batch_store.read().where(F.col("ts") == dt.datetime(2026, 5, 10, 14, 10)).collect()
    assert {float(r.price) for r in first} == {51.0}


def test_restart_keeps_loading_a_day_that_the_first_batch_completed(spark):
    def rows(name, intervals):
        return [
            {"file_path": f"/data/landing/P_20260511/{name}.csv", "ts": MIDNIGHT + dt.timedelta(minutes=5 * i), "region": r,
             "price": i % 50, "demand": 1, "available_gen": 1}
            for i in intervals for r in REGIONS
        ]

    regions = spark.createDataFrame([(r, "M", r, "Australia/Brisbane", 5, dt.date(2020, 1, 1)) for r in REGIONS],
                                    catalog.MARKET_REGIONS_SCHEMA)
    work = session.scratch_path(spark, "restart")
    for name, intervals in (("a", range(288)), ("b", range(288, 300))):
        landing_of(spark, rows(name, intervals)).coalesce(1).write.parquet(f"{work}/landing/{name}")
    store = jobs.stage_store(spark, f"{work}/store", spark.createDataFrame([], catalog.SPOT_PRICES_SCHEMA))
    tables = rs.StreamTables(spark, f"{work}/out")

    def run(stop_after=None):
        source = rs.table_stream(spark, f"{work}/landing/*", max_files_per_trigger=1)
        rs.run_until_done(rs.start_report_stream(
            source, store, regions, tables, f"{work}/checkpoint", stop_after=stop_after))

    with pytest.raises(Exception, match="stopping before epoch"):
        run(stop_after=1)
    assert store.read().count() == 2 * 288
    run()
    assert store.read().count() == 2 * 300
