"""Decode report files into numbered CSV records on the executors.

This is the one step Spark's readers cannot do: its text source neither
unzips nor reports a per-file error.  A Python function unzips the first
member of a ZIP, decodes UTF-8 with replacement characters, splits lines at
CRLF, LF or CR and fields as RFC 4180 CSV, and returns the file's records.
It is a plain UDF, not an Arrow one: Spark hands those a hundred files at a
time, where an Arrow batch holds up to 64 MB of them, so a worker's memory does
not grow with the landing zone.  Everything after that (table selection,
headers, types, deduplication) is Spark SQL.
"""

from __future__ import annotations

import csv
import io
import zipfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.session import ship_package

RECORDS = "array<struct<line_no:int,fields:array<string>,error:string>>"


def report_text(content: bytes, is_zip: bool) -> str:
    """The text of a report file: its bytes, or a ZIP's first member."""
    if is_zip:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            names = zf.namelist()
            if not names:
                raise zipfile.BadZipFile("archive has no members")
            data = zf.read(names[0])
    else:
        data = content
    return data.decode("utf-8", errors="replace")


def split_records(text: str, tables: frozenset[str] | None = None):
    """Yield ``(line_no, fields)`` for each non-blank line of ``text``.

    With ``tables`` given, only records with 3 or more fields whose field 2
    names one of them are kept; a substring test skips other lines before
    any CSV parsing.
    """
    # CRLF, then lone CR, become LF: the same breaks as r"\r\n|\r|\n"
    lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    if tables is None:
        numbered = [(i, ln) for i, ln in enumerate(lines, 1) if ln]
    elif len(tables) == 1:
        (name,) = tables
        numbered = [(i, ln) for i, ln in enumerate(lines, 1) if name in ln]
    else:
        numbered = [(i, ln) for i, ln in enumerate(lines, 1) if any(t in ln for t in tables)]
    for line_no, line in numbered:
        # a reader of its own keeps an open quote from running into later lines
        fields = next(csv.reader((line,)))
        if tables is not None and (len(fields) < 3 or fields[2] not in tables):
            continue
        yield line_no, fields


def _decoder(tables: frozenset[str] | None):
    def decode(content: bytes | None, is_zip: bool | None) -> list[tuple]:
        # constraint ids can be long; the default limit is 128 KiB per field
        csv.field_size_limit(1 << 30)
        try:
            text = report_text(content or b"", bool(is_zip))
        except Exception as exc:  # any unreadable archive rejects the file
            return [(None, None, f"unreadable zip: {type(exc).__name__}: {exc}"[:200])]
        try:
            return [(line_no, fields, None) for line_no, fields in split_records(text, tables)]
        except csv.Error as exc:
            return [(None, None, f"unparseable CSV: {exc}"[:200])]

    return decode


def decode_files(files: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """``file_path, line_no, fields, error`` for listed files with content.

    ``files`` needs ``file_path, content, is_zip``.  An unreadable ZIP gives
    one row with ``error`` set and no records.
    """
    spark = files.sparkSession
    ship_package(spark)
    wanted = frozenset(tables) if tables is not None else None
    inputs = files.select("file_path", "content", "is_zip")
    cores = spark.sparkContext.defaultParallelism
    if inputs.rdd.getNumPartitions() < cores:
        # a landing table stored as a single split would decode on one core
        inputs = inputs.repartition(cores)
    decode = F.udf(_decoder(wanted), RECORDS, useArrow=False)
    return inputs.select("file_path", F.inline(decode("content", "is_zip")))


def decode_report_lines(files: DataFrame) -> DataFrame:
    """Numbered records of every readable listed file."""
    return (
        decode_files(files)
        .where(F.col("error").isNull())
        .select("file_path", "line_no", "fields")
    )
