"""Typed price records from decoded reports.

A report interleaves tables.  Within one file an ``I`` record of a table
sets its header (column name to its last position) and each later ``D``
record of that table is read through the latest header.  Binding is a
running ``last(..., ignorenulls)`` over the file's records, so the only
shuffle is by file, of the wanted table's records alone.  A file with any
read or parse error yields no rows at all and is quarantined with a reason.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions.market_time import market_date, parse_market_time
from spotgrid.functions.numeric import parse_decimal
from spotgrid.functions.plan import materialize
from spotgrid.sources.decode import decode_files, decode_report_lines
from spotgrid.sources.landing import DEFAULT_ROOT, list_report_files, path_order, with_listing

PRICE_TABLE = "REGIONSOLUTION"

# Header columns a price record needs beside its time, and the text each gives.
INTERVENTION = "INTERVENTION"
PRICE_COLUMNS = {
    "REGIONID": "region",
    "RRP": "price_text",
    "TOTALDEMAND": "demand_text",
    "AVAILABLEGENERATION": "avail_text",
}

# When a record's run began and when its values last changed; a report may lack both.
RUN_COLUMNS = ("RUN_DATETIME", "LASTCHANGED")

RECORD_COLUMNS = ["file_path", "line_no", "ts", "region", "price", "demand", "available_gen"]


def listed_files(landing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Listed report files with their content, filtered in place (no join)."""
    return with_listing(landing.select("file_path", "content"), root)


def _last_position(fields: Column, name: str) -> Column:
    """0-based last position of ``name`` in a header, NULL if absent."""
    from_end = F.array_position(F.reverse(fields), F.lit(name))
    return F.when(from_end > 0, (F.size(fields) - from_end).cast("int"))


def bind_headers(decoded: DataFrame, table: str = PRICE_TABLE, columns: Iterable[str] = ("INTERVAL_DATETIME", *PRICE_COLUMNS)) -> DataFrame:
    """``D`` records of ``table`` with the header positions they are read by.

    Input is the decoder output (records and per-file error rows).  Output
    keeps error rows and adds ``_hdr``: a struct of column positions from the
    latest ``I`` record of the table earlier in the same file.
    """
    names = [INTERVENTION, *columns, *RUN_COLUMNS]
    rtype = F.get(F.col("fields"), 0)
    in_table = (F.size("fields") >= 3) & (F.get(F.col("fields"), 2) == F.lit(table))
    recs = decoded.where(F.col("error").isNotNull() | (in_table & rtype.isin("I", "D")))
    header = F.when(
        rtype == "I",
        F.struct(*[_last_position(F.col("fields"), n).alias(n) for n in names]),
    )
    by_file = Window.partitionBy("file_path").orderBy("line_no")
    bound = recs.withColumn(
        "_hdr",
        F.last(header, ignorenulls=True).over(
            by_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    return bound.where(
        F.col("error").isNotNull() | ((rtype == "D") & F.col("_hdr").isNotNull())
    )


def _field(name: str) -> Column:
    """Text of a header column in a bound record; NULL if absent or short."""
    return F.get(F.col("fields"), F.col("_hdr")[name])


def classify_records(bound: DataFrame, columns: Iterable[str] = ("INTERVAL_DATETIME", *PRICE_COLUMNS)) -> DataFrame:
    """Add ``intervention`` text and a per-record ``error`` reason.

    A record whose INTERVENTION field is not exactly ``0`` is skipped before
    anything else is read, so a bad time in an intervention record is
    harmless.  For the others each of ``columns`` must be in the header and
    in the record, and the interval time must parse.
    """
    size = F.size("fields")
    hdr = F.col("_hdr")
    intervention = _field(INTERVENTION)
    checks = [
        (hdr[INTERVENTION].isNull(), F.lit("header lacks INTERVENTION")),
        (size <= hdr[INTERVENTION], F.lit("record too short for INTERVENTION")),
    ]
    live = intervention == "0"
    for name in columns:
        checks.append((live & hdr[name].isNull(), F.lit(f"header lacks {name}")))
        checks.append((live & (size <= hdr[name]), F.lit(f"record too short for {name}")))
    dt_text = _field("INTERVAL_DATETIME")
    ts = parse_market_time(dt_text)
    checks.append((live & ts.isNull(), F.concat(F.lit("bad INTERVAL_DATETIME: "), F.coalesce(dt_text, F.lit("")))))
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(cond, text).otherwise(reason)
    return bound.select(
        "file_path",
        "line_no",
        "fields",
        "_hdr",
        F.coalesce(F.col("error"), reason).alias("error"),
        intervention.alias("intervention"),
        ts.alias("ts"),
    )


def parse_records(files: DataFrame, table: str, columns: dict[str, str]) -> DataFrame:
    """All bound records of ``table`` with the raw text of their measures.

    ``files`` are listed files with content; ``columns`` maps needed header
    columns to output names.  Columns: ``file_path, line_no, error,
    file_error, intervention, ts, run, changed`` and the outputs.  ``file_error`` is the
    first error of the file (by line), the same on every row of the file; a
    window over the same file partitioning computes it without a shuffle.
    """
    needed = ["INTERVAL_DATETIME", *columns]
    decoded = decode_files(files, tables=[table])
    classified = classify_records(bind_headers(decoded, table, needed), needed)
    first_error = F.min(
        F.when(F.col("error").isNotNull(), F.struct(F.coalesce("line_no", F.lit(-1)), F.col("error")))
    ).over(Window.partitionBy("file_path"))
    return classified.select(
        "file_path",
        "line_no",
        "error",
        first_error["error"].alias("file_error"),
        "intervention",
        "ts",
        *[parse_market_time(_field(name)).alias(out) for name, out in zip(RUN_COLUMNS, ("run", "changed"))],
        *[_field(name).alias(out) for name, out in columns.items()],
    )


def parse_price_records(
    landing: DataFrame | None, root: str = DEFAULT_ROOT, files: DataFrame | None = None
) -> DataFrame:
    """All bound price records (see ``parse_records``).

    ``files`` (listed files with content) may be given instead of ``landing``.
    """
    return parse_records(listed_files(landing, root) if files is None else files, PRICE_TABLE, PRICE_COLUMNS)


def accepted(parsed: DataFrame) -> DataFrame:
    """Non-intervention records of error-free files."""
    return parsed.where(F.col("file_error").isNull() & (F.col("intervention") == "0"))


def typed_records(parsed: DataFrame) -> DataFrame:
    """Non-intervention records of error-free files, with typed measures."""
    return accepted(parsed).select(
        "file_path",
        "line_no",
        "ts",
        "region",
        parse_decimal(F.col("price_text"), 10, 2).alias("price"),
        parse_decimal(F.col("demand_text"), 12, 3).alias("demand"),
        parse_decimal(F.nullif(F.col("avail_text"), F.lit("")), 12, 3).alias("available_gen"),
        "price_text",
        "demand_text",
        "run",
        "changed",
    )


def latest_published(
    records: DataFrame, keys: list[str], values: list[str], root: str = DEFAULT_ROOT, by_run: bool = True
) -> DataFrame:
    """Per ``keys`` the values of the record published last.

    The latest run counts (unless ``by_run`` is off), then the latest change,
    then the last in folder, file and line order; unknown times rank lowest.
    Like ``first_published`` this aggregate combines map-side.
    """
    order = path_order(F.col("file_path"), root)
    rank = [*(["run"] if by_run else []), "changed", order["folder"].alias("folder"), order["file_name"].alias("file_name"), "line_no"]
    last = F.max(F.struct(F.struct(*rank).alias("rank"), F.struct(*values).alias("values"))).alias("_last")
    return records.groupBy(*keys).agg(last).select(*keys, "_last.values.*")


def region_solution_records(landing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Typed price rows of every readable listed file; repeats kept."""
    return typed_records(parse_price_records(landing, root)).select(*RECORD_COLUMNS)


def rejected_files(parsed: DataFrame) -> DataFrame:
    """One row per file whose processing hit an error, with the first reason.

    ``parsed`` is already partitioned by file, so this needs no shuffle.
    """
    return (
        parsed.where(F.col("file_error").isNotNull())
        .groupBy("file_path")
        .agg(F.first("file_error").alias("reason"))
    )


def rejected_report_files(landing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    return rejected_files(parse_price_records(landing, root))


def intervention_records(landing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Intervention repricings per folder, region and INTERVENTION text.

    Counted in every file that opens, rejected later or not; times are not
    parsed.
    """
    parsed = parse_price_records(landing, root)
    return (
        parsed.where(F.col("intervention").isNotNull() & (F.col("intervention") != "0"))
        .groupBy(path_order(F.col("file_path"), root)["folder"].alias("folder"), "region", "intervention")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def first_published(records: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Per ``(ts, region)`` the record first in folder, file and line order.

    An aggregate, not a window: ``min`` of a struct led by the order key is
    combined map-side, so a key repeated in thousands of re-sent files never
    gathers in one task.
    """
    order = path_order(F.col("file_path"), root)
    best = F.min(
        F.struct(
            order["folder"].alias("folder"),
            order["file_name"].alias("file_name"),
            F.col("line_no"),
            F.col("price"),
            F.col("demand"),
            F.col("available_gen"),
            F.col("file_path"),
        )
    ).alias("_first")
    return records.groupBy("ts", "region").agg(best).select(
        "ts",
        "region",
        "_first.price",
        "_first.demand",
        "_first.available_gen",
        "_first.file_path",
    )


def first_published_prices(landing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    return first_published(region_solution_records(landing, root), root)


def price_revisions(landing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """How each interval's price moved across the overlapping reports."""
    records = region_solution_records(landing, root)
    order = path_order(F.col("file_path"), root)
    key = F.struct(order["folder"], order["file_name"], F.col("line_no"), F.col("price").alias("price"))
    return (
        records.groupBy("ts", "region")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.min(key)["price"].alias("first_price"),
            F.max(key)["price"].alias("last_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .withColumn("price_range", (F.col("max_price") - F.col("min_price")).cast("decimal(11,2)"))
    )


def report_record_counts(landing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Records per file, record type and table name, as written."""
    lines = decode_report_lines(listed_files(landing, root))
    return lines.groupBy(
        "file_path",
        F.get(F.col("fields"), 0).alias("record_type"),
        F.when(F.size("fields") >= 3, F.get(F.col("fields"), 2)).alias("table_name"),
    ).agg(F.count(F.lit(1)).alias("n_records"))


def duplicate_report_files(landing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Non-empty listed files whose bytes equal another listed file's.

    Files are grouped by a SHA-256 digest and length; groups are found by an
    aggregate (map-side combined, safe for a very large group of copies) and
    joined back to their members.  The digests are written once, so that file
    contents are read once.
    """
    filled = with_listing(landing.where(F.col("length") > 0).select("file_path", "length", "content"), root)
    digests = materialize(filled.select("file_path", F.sha2("content", 256).alias("_digest"), "length"), "digests")
    groups = (
        digests.groupBy("_digest", "length")
        .agg(F.min("file_path").alias("group_path"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )
    return digests.join(groups, ["_digest", "length"]).select("file_path", "group_path", "n_copies")


def late_report_files(landing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Files in a folder dated after the earliest interval they price."""
    records = region_solution_records(landing, root)
    first = records.groupBy("file_path").agg(F.min(market_date("ts")).alias("first_day"))
    listing = list_report_files(landing, root).select("file_path", "day")
    return (
        listing.join(first, "file_path")
        .where(F.col("day") > F.col("first_day"))
        .select("file_path", "day", "first_day", F.datediff("day", "first_day").alias("days_late"))
    )


def approx_published_keys(landing: DataFrame, root: str = DEFAULT_ROOT, rsd: float = 0.01) -> DataFrame:
    """Per folder: exact record count and a HyperLogLog++ distinct-key estimate."""
    records = region_solution_records(landing, root)
    return records.groupBy(path_order(F.col("file_path"), root)["folder"].alias("folder")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.approx_count_distinct(F.struct("ts", "region"), rsd).alias("approx_keys"),
    )
