"""Incremental load planning: pending folders, checks, new keys and counts.

A market date is fully loaded when the stored table has rows of exactly N
regions on it (N rows in the registry), each with at least 288.  A load
reads only day folders whose date is not fully loaded, keeps the
first-published record per key, refuses to write anything if a record
breaks a table constraint, and appends only keys the table lacks: a stored
price is never replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.market_time import day_start
from spotgrid.functions.plan import materialize
from spotgrid.operators.quality import INTERVALS_PER_DAY, fully_loaded_days
from spotgrid.sources.landing import DEFAULT_ROOT, path_order

# Integer digits the fact table holds: DECIMAL(10,2) and DECIMAL(12,3).
PRICE_INT_DIGITS = 8
DEMAND_INT_DIGITS = 9
REGION_MAX_LEN = 10

MONTH = "month"  # partition column of stored tables


def pending_day_folders(
    listing: DataFrame,
    prices: DataFrame,
    regions: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    intervals: int = INTERVALS_PER_DAY,
) -> DataFrame:
    """Dated folders with report files whose date is not fully loaded.

    The date tested is the folder's, not the dates of rows inside it.  Of
    ``prices`` only the span of the folders' dates is read, and of a table with a
    ``month`` column only the months of that span.
    """
    folders = listing.groupBy("folder", "day").agg(F.count(F.lit(1)).alias("n_files"))
    if start is not None:
        folders = folders.where(F.col("day") >= F.lit(start))
    if end is not None:
        folders = folders.where(F.col("day") <= F.lit(end))
    folders = materialize(folders, "day_folders")
    first, last = folders.agg(F.min("day"), F.max("day")).first()
    if first is not None:
        prices = prices.where((F.col("ts") >= day_start(first)) & (F.col("ts") < day_start(last + dt.timedelta(days=1))))
        if MONTH in prices.columns:
            prices = prices.where(F.col(MONTH).between(f"{first:%Y-%m}", f"{last:%Y-%m}"))
    loaded = fully_loaded_days(prices, regions, intervals).select("day")
    return folders.join(loaded, "day", "left_anti").select("folder", "day", "n_files")


# Decimal text with an optional sign and exponent.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _overflow_or_null(text: Column, scale: int, int_digits: int) -> tuple[Column, Column]:
    """(is_null, is_overflow) of decimal text against a column's digits."""
    wide = text.try_cast(f"decimal(38,{scale})")
    # the cast alone would take suffixes such as the d of "1d" for numbers
    as_double = F.when(text.rlike(NUMBER), text.try_cast("double"))
    numeric_but_huge = wide.isNull() & as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) < F.lit(float("inf")))
    is_null = wide.isNull() & ~numeric_but_huge
    is_overflow = numeric_but_huge | (F.abs(wide) >= F.lit(10**int_digits))
    return is_null, F.coalesce(is_overflow, F.lit(False))


def constraint_violations(
    typed: DataFrame, time_range: tuple[dt.datetime, dt.datetime] | None = None, unique: bool = False
) -> DataFrame:
    """One row per record and broken rule of the fact table.

    ``typed`` are records of error-free files with their raw measure text.
    With ``time_range`` (instants, start inclusive, end exclusive) a record
    outside it also breaks ``ts_out_of_range``; by default any time loads.
    With ``unique`` every record whose ``(ts, region)`` another one has breaks
    ``duplicate_key``: for rows about to be written, as reports repeat keys.
    """
    price_null, price_over = _overflow_or_null(F.col("price_text"), 2, PRICE_INT_DIGITS)
    demand_null, demand_over = _overflow_or_null(F.col("demand_text"), 3, DEMAND_INT_DIGITS)
    region = F.col("region")
    rules = [
        ("price_null", price_null),
        ("demand_null", demand_null),
        ("ts_null", F.col("ts").isNull()),
        ("region_null", region.isNull() | (region == "")),
        ("region_too_long", F.coalesce(F.length(region) > REGION_MAX_LEN, F.lit(False))),
        ("price_overflow", price_over),
        ("demand_overflow", demand_over),
    ]
    if time_range is not None:
        lo, hi = time_range
        outside = (F.col("ts") < F.lit(lo)) | (F.col("ts") >= F.lit(hi))
        rules.append(("ts_out_of_range", F.coalesce(outside, F.lit(False))))
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull()
    )
    found = typed.select("file_path", "line_no", F.explode(broken).alias("rule"))
    if unique:
        repeated = typed.groupBy("ts", "region").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        again = typed.join(repeated, ["ts", "region"], "left_semi")
        found = found.unionByName(again.select("file_path", "line_no", F.lit("duplicate_key").alias("rule")))
    return found


def new_price_keys(first: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """First-published rows whose ``(ts, region)`` the stored table lacks."""
    return first.join(stored_keys.select("ts", "region"), ["ts", "region"], "left_anti")


def ingest_stats(
    pending: DataFrame,
    rejected: DataFrame,
    typed: DataFrame,
    inserted: DataFrame,
    root: str = DEFAULT_ROOT,
) -> DataFrame:
    """Per pending folder: files, rejected files, parsed and inserted rows.

    ``inserted`` carries the ``file_path`` its surviving record came from,
    so a key shared by two folders counts for the one that published first.
    """
    def per_folder(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(path_order(F.col("file_path"), root)["folder"].alias("folder")).agg(
            F.count(F.lit(1)).alias(name)
        )

    out = pending.select("folder", "day", "n_files")
    for df, name in ((rejected, "n_rejected"), (typed, "n_parsed"), (inserted, "n_inserted")):
        out = out.join(per_folder(df, name), "folder", "left")
    return out.select(
        "folder",
        "day",
        "n_files",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_rejected", "n_parsed", "n_inserted")],
    )


def month_partition_counts(table: DataFrame) -> DataFrame:
    """Rows, time bounds and regions per stored month."""
    return table.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("region").alias("n_regions"),
    )
