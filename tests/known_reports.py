"""Report files made up from known price rows, so that tests know what reading them must give."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal

from spotgrid import catalog

HEADER = "I,P5MIN,REGIONSOLUTION,1,INTERVENTION,INTERVAL_DATETIME,REGIONID,RRP,TOTALDEMAND,AVAILABLEGENERATION"
MIDNIGHT = dt.datetime(2026, 5, 10, 14, 0)  # UTC instant at which market date 2026-05-11 begins
REGIONS = ("AA1", "BB1")


def known_rows(runs: int = 4, ahead: int = 3) -> list[dict]:
    """Price rows of consecutive runs; each prices the next intervals for both regions."""
    rows = []
    for run in range(runs):
        name = f"PUBLIC_P5MIN_20260511/run{run}." + ("zip" if run % 2 else "csv")
        line = 2
        for interval in range(run, run + ahead):
            for region in REGIONS:
                rows.append({
                    "file_path": f"/data/landing/{name}", "line_no": line,
                    "ts": MIDNIGHT + dt.timedelta(minutes=5 * interval), "region": region,
                    "price": Decimal(100 * interval + run).scaleb(-1).quantize(Decimal("0.01")),
                    "demand": Decimal(5000 + interval), "available_gen": None if interval == 1 else Decimal(9000),
                })
                line += 1
    return rows


def landing_of(spark, rows: list[dict]):
    """A landing table whose files hold ``rows`` and, as line 1 and last, a header and an intervention record."""
    files = {}
    for row in rows:
        local = row["ts"] + dt.timedelta(hours=10)
        available = "" if row["available_gen"] is None else row["available_gen"]
        files.setdefault(row["file_path"], [HEADER]).append(
            f'D,P5MIN,REGIONSOLUTION,1,0,"{local:%Y/%m/%d %H:%M:%S}",{row["region"]},{row["price"]},{row["demand"]},{available}'
        )
    table = []
    for path, lines in files.items():
        content = "\r\n".join([*lines, 'D,P5MIN,REGIONSOLUTION,1,1,"2026/05/11 00:00:00",AA1,1,1,1', ""]).encode()
        if path.endswith(".zip"):
            packed = io.BytesIO()
            with zipfile.ZipFile(packed, "w") as archive:
                archive.writestr("report.CSV", content)
            content = packed.getvalue()
        table.append((path, dt.datetime(2026, 5, 11), len(content), content))
    return spark.createDataFrame(table, catalog.REPORT_FILES_SCHEMA)
