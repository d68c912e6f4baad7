"""Run reference SQL on DuckDB and compare its rows with a DataFrame's."""

from __future__ import annotations

import datetime as dt

import duckdb

TABLES = ("settled_prices", "market_regions", "report_files", "forecast_history", "forecast_runs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def normalize(rows) -> list[tuple]:
    out = []
    for row in rows:
        vals = []
        for x in row:
            if isinstance(x, dt.datetime) and x.tzinfo is not None:
                x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
            elif isinstance(x, float):
                x = round(x, 9)
            vals.append(x)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_same_rows(df, con, sql: str) -> None:
    got = normalize(df.collect())
    want = normalize(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
