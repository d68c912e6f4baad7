"""Landing-zone listing and report parsing against files with known rows."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from reference_sql import assert_same_rows, duck
from known_reports import HEADER, MIDNIGHT, known_rows, landing_of
from spotgrid import catalog
from spotgrid.sources import decode, landing, records


def test_list_report_files_sql(spark, sf_dir):
    df = landing.list_report_files(catalog.report_files(spark, sf_dir))
    assert_same_rows(df, duck(sf_dir), landing.LIST_REPORT_FILES_SQL)


def test_folder_dates_sql(spark, sf_dir):
    df = landing.folder_dates(catalog.report_files(spark, sf_dir))
    assert_same_rows(df, duck(sf_dir), landing.FOLDER_DATES_SQL)


def test_known_rows_are_read_back(spark):
    rows = known_rows()
    files = landing_of(spark, rows)
    columns = ["file_path", "line_no", "ts", "region", "price", "demand", "available_gen"]
    got = records.region_solution_records(files).select(*columns).collect()
    assert sorted(map(tuple, got), key=str) == sorted((tuple(r[c] for c in columns) for r in rows), key=str)
    # run k is the first to price interval k + 2; run 0 prices the first three
    first = {(r.ts, r.region): r.file_path for r in records.first_published_prices(files).collect()}
    assert len(first) == 2 * 6
    for (ts, _), path in first.items():
        interval = (ts - MIDNIGHT) // dt.timedelta(minutes=5)
        assert f"/run{max(0, interval - 2)}." in path
    assert records.rejected_report_files(files).count() == 0
    assert decode.decode_report_lines(records.listed_files(files)).count() == 4 * 8
    (keys,) = records.approx_published_keys(files).collect()
    assert abs(keys.approx_keys - 12) <= 1


def test_open_quote_stays_in_its_line(spark):
    # a deliberately broken middle line, made up for the test
    lines = ["D,P5MIN,T,1,first", 'D,P5MIN,T,1,"never closed', "D,P5MIN,T,1,last"]
    got = list(decode.split_records("\r\n".join(lines)))
    assert [n for n, _ in got] == [1, 2, 3]
    assert got[0][1][-1] == "first" and got[2][1] == ["D", "P5MIN", "T", "1", "last"]


# ---------------------------------------------------------------- edge cases

def _zip(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


# Report files in these tests are made up for the test; so are their prices.

def _landing(spark, files: dict[str, bytes]):
    rows = [(p, dt.datetime(2026, 5, 11), len(c), c) for p, c in files.items()]
    return spark.createDataFrame(rows, catalog.REPORT_FILES_SCHEMA)


def _csv(*lines: str) -> bytes:
    return ("\r\n".join(lines) + "\r\n").encode()


def test_sample_report_gives_two_rows(spark):
    content = _csv(
        "C,SAMPLE",
        "I,P5MIN,OTHERTABLE,1,X",
        "D,P5MIN,OTHERTABLE,1,99",
        HEADER,
        'D,P5MIN,REGIONSOLUTION,1,0,"2026/05/11 00:05:00",NSW1,81.005,7000.1234,9000',
        'D,P5MIN,REGIONSOLUTION,1,1,"2026/05/11 00:05:00",NSW1,999,7000,9000',
        'D,P5MIN,REGIONSOLUTION,1,0,"2026/05/11 00:05:00",VIC1,-4.2,4500,',
    )
    files = _landing(spark, {"/data/landing/PUBLIC_P5MIN_20260511/a.csv": content})
    out = sorted(records.region_solution_records(files).collect(), key=lambda r: r.region)
    ts = dt.datetime(2026, 5, 10, 14, 5)
    assert [(r.ts, r.region, str(r.price), str(r.demand), r.available_gen) for r in out] == [
        (ts, "NSW1", "81.01", "7000.123", 9000),
        (ts, "VIC1", "-4.20", "4500.000", None),
    ]


def test_headers_rebind_and_early_records_ignored(spark):
    content = _csv(
        'D,P5MIN,REGIONSOLUTION,1,0,"2026/05/11 00:05:00",NSW1,1,1,1',
        HEADER,
        'D,P5MIN,REGIONSOLUTION,1,0,"2026/05/11 00:05:00",NSW1,10,100,1000',
        "I,P5MIN,REGIONSOLUTION,1,REGIONID,RRP,INTERVENTION,TOTALDEMAND,AVAILABLEGENERATION,INTERVAL_DATETIME",
        'D,P5MIN,REGIONSOLUTION,1,QLD1,20,0,200,2000,"2026/05/11 00:10:00"',
    )
    files = _landing(spark, {"/data/landing/X_20260511/a.csv": content})
    out = sorted((r.region, str(r.price)) for r in records.region_solution_records(files).collect())
    assert out == [("NSW1", "10.00"), ("QLD1", "20.00")]


def test_bad_files_rejected_whole(spark):
    good = _csv(HEADER, 'D,P5MIN,REGIONSOLUTION,1,0,"2026/05/11 00:05:00",NSW1,1,1,1')
    short = _csv(HEADER, 'D,P5MIN,REGIONSOLUTION,1,0,"2026/05/11 00:05:00",NSW1,1,1,1', "D,P5MIN,REGIONSOLUTION,1,0,x")
    bad_time = _csv(HEADER, 'D,P5MIN,REGIONSOLUTION,1,0,"2026/05/11 00:05:00",NSW1,1,1,1',
                    'D,P5MIN,REGIONSOLUTION,1,0,"2026/05/11 24:00:00",NSW1,1,1,1')
    harmless = _csv(HEADER, 'D,P5MIN,REGIONSOLUTION,1,1,"2026/05/11 24:00:00",NSW1,1,1,1',
                    'D,P5MIN,REGIONSOLUTION,1,0.0,"2026/05/11 00:05:00",NSW1,1,1,1',
                    'D,P5MIN,REGIONSOLUTION,1,0,"2026/05/11 00:10:00",NSW1,1,1,1')
    two_members = _zip([("first.CSV", good), ("second.CSV", b"junk")])
    # made-up corrupt archive for the test: a zip cut in half
    corrupt = two_members[: len(two_members) // 2]
    base = "/data/landing/X_20260511/"
    files = _landing(spark, {
        base + "good.csv": good, base + "short.csv": short, base + "time.CSV": bad_time,
        base + "harmless.csv": harmless, base + "two.zip": two_members, base + "cut.ZIP": corrupt,
        base + "empty.csv": b"", base + "notes.txt": good,
    })
    got = {r.file_path.rsplit("/", 1)[1] for r in records.region_solution_records(files).collect()}
    assert got == {"good.csv", "harmless.csv", "two.zip"}
    rejected = {r.file_path.rsplit("/", 1)[1] for r in records.rejected_report_files(files).collect()}
    assert rejected == {"short.csv", "time.CSV", "cut.ZIP"}


def test_folder_dates_edge_cases(spark):
    names = ["X_20260511", "X_20260231", "X_2026051", "20260511", "PUBLIC_P5MIN_20260511"]
    files = _landing(spark, {f"/data/landing/{n}/a.csv": b"" for n in names})
    got = {r.folder: r.day for r in landing.folder_dates(files).collect()}
    may11 = dt.date(2026, 5, 11)
    assert got == {"X_20260511": may11, "X_20260231": None, "X_2026051": None,
                   "20260511": None, "PUBLIC_P5MIN_20260511": may11}


@pytest.mark.parametrize("bad", [b"\xff\xfe", b"ok"])
def test_invalid_utf8_in_comment_kept(spark, bad):
    # deliberately invalid UTF-8 bytes, made up for the test
    content = b"C," + bad + b"\r\n" + _csv(HEADER, 'D,P5MIN,REGIONSOLUTION,1,0,"2026/05/11 00:05:00",NSW1,1,1,1')
    files = _landing(spark, {"/data/landing/X_20260511/a.csv": content})
    assert records.region_solution_records(files).count() == 1
    lines = decode.decode_report_lines(records.listed_files(files)).collect()
    assert lines[0].line_no == 1 and lines[0].fields[0] == "C"
