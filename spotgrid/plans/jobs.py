"""End-to-end jobs: load, validate, enrich and forecast.

Each job takes DataFrames and table paths, so it runs the same on a test
folder and on a production landing zone read with ``read_landing``.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotgrid.functions.market_time import market_month
from spotgrid.functions.plan import materialize
from spotgrid.operators import flows, restate
from spotgrid.operators import ingest as ing
from spotgrid.sources import records as rec
from spotgrid.sources.landing import DEFAULT_ROOT, as_landing, landing_root, list_report_files, with_listing
from spotgrid.sources.store import MonthTable, price_table

log = logging.getLogger(__name__)


class ConstraintViolation(RuntimeError):
    """A parsed record breaks a fact-table constraint; nothing was written."""


@dataclasses.dataclass
class LoadResult:
    pending: DataFrame
    inserted: DataFrame
    stats: DataFrame
    rejected: DataFrame
    violations: DataFrame

    @property
    def n_inserted(self) -> int:
        return self.inserted.count()


def _stored_keys(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Keys stored within the span of ``rows``; files and months outside it are skipped."""
    span = rows.agg(
        F.min(F.unix_micros("ts")).alias("first"), F.max(F.unix_micros("ts")).alias("last"), F.collect_set("month").alias("months")
    ).first()
    if span["first"] is None:
        return stored.select("ts", "region").limit(0)
    if "month" in stored.columns:
        stored = stored.where(F.col("month").isin(span.months))
    bounds = [F.timestamp_micros(F.lit(x)) for x in (span["first"], span["last"])]
    return stored.where(F.col("ts").between(*bounds)).select("ts", "region")


def plan_load(
    landing,
    stored: DataFrame,
    regions: DataFrame,
    root: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> LoadResult:
    """Everything one incremental load would do, without writing.

    ``landing`` is a landing zone (``TableLanding``, ``FolderLanding``) or a
    table of files.  ``stored`` is the fact table as it is; the key check
    reads only the time span of the new records.  Pending
    folders are resolved first; their names (one per day folder) become a
    path-prefix filter, so only their files are opened.  The parsed records
    and the new rows are written to the checkpoint folder, which cuts
    lineage and keeps the rows stable while the table is appended to.
    """
    root = landing_root(landing, root)
    zone = as_landing(landing, root)
    listing = list_report_files(zone.listing(), root)
    pending = materialize(ing.pending_day_folders(listing, stored, regions, start, end))
    folders = [r.folder for r in pending.select("folder").collect()]
    files = with_listing(zone.files(folders), root).where(F.col("folder").isin(folders))
    parsed = materialize(rec.parse_price_records(None, root, files=files))
    typed = rec.typed_records(parsed)
    rejected = rec.rejected_files(parsed)
    violations = ing.constraint_violations(typed)
    first = rec.first_published(typed.select(*rec.RECORD_COLUMNS), root).withColumn(
        "month", market_month("ts")
    )
    inserted = materialize(ing.new_price_keys(first, _stored_keys(stored, first)))
    stats = ing.ingest_stats(pending, rejected, typed, inserted, root)
    return LoadResult(pending, inserted, stats, rejected, violations)


def load_reports(
    landing,
    store: MonthTable,
    regions: DataFrame,
    root: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    quarantine: str | None = None,
) -> LoadResult:
    """Run one incremental load and append the new keys to ``store``.

    Fails with ``ConstraintViolation`` before any write to the table if a
    record of a pending folder breaks a rule; all such records are listed in a
    folder next to the table.  Rejected files, with their reason, are
    appended to the ``quarantine`` folder when one is given (default: next
    to the table).  A second run on the result inserts nothing.
    """
    result = plan_load(landing, store.read(), regions, root, start, end)
    if not result.violations.isEmpty():
        listed = f"{store.path}_violations/{uuid4().hex}"
        result.violations.write.parquet(listed)
        sample = [tuple(r) for r in result.violations.limit(5).collect()]
        raise ConstraintViolation(f"records break table constraints, e.g. {sample}; all of them are in {listed}")
    quarantine = quarantine or f"{store.path}_quarantine"
    result.rejected.withColumn("checked_at", F.current_timestamp()).write.mode("append").parquet(quarantine)
    store.append(result.inserted.drop("file_path", "month"))
    for r in result.stats.collect():
        log.info("loaded %s: %s", r.folder, r.asDict())
    return result


def restate_prices(landing: DataFrame, store: MonthTable, root: str = DEFAULT_ROOT) -> DataFrame:
    """Replace stored values with the latest published ones; returns every stored row with ``restated``.

    Old and new values of each changed row are appended to a folder next to
    the table before the months that hold such rows are rewritten.  A run
    stopped in between lists its changes again when repeated; a run on its
    own result finds none.
    """
    latest = materialize(restate.latest_prices(rec.typed_records(rec.parse_price_records(landing, root)), root))
    rows = materialize(restate.restated_rows(store.read(), latest))
    changed = rows.where("restated")
    months = [r.month for r in changed.select("month").distinct().collect()]
    if months:
        log_rows = changed.drop("restated", "month").withColumn("restated_at", F.current_timestamp())
        log_rows.write.mode("append").parquet(f"{store.path}_restated")
        store.replace_months(rows.where(F.col("month").isin(months)))
    return rows.select(*store.columns, "restated")


def load_flows(landing: DataFrame, table: MonthTable, root: str = DEFAULT_ROOT) -> None:
    """Upsert the latest interconnector flows of all report files.

    Rejected files are appended, with their reason, to a folder next to the
    table.  Loading the same files again leaves the table's rows unchanged.
    """
    parsed = materialize(flows.parse_flow_records(landing, root))
    rejected = rec.rejected_files(parsed).withColumn("checked_at", F.current_timestamp())
    rejected.write.mode("append").parquet(f"{table.path}_quarantine")
    table.upsert(flows.latest_flows(parsed, root))


def stage_store(spark: SparkSession, path: str, rows: DataFrame) -> MonthTable:
    """Create a month-partitioned fact table at ``path`` from ``rows``."""
    store = price_table(spark, path)
    store.create(rows)
    return store


def replay_daily_loads(landing, store: MonthTable, regions: DataFrame, root: str | None = None) -> list[dict]:
    """Run the daily load once per landing date, oldest first.

    Run k sees folders dated on or before day k and the table left by the
    runs before it.  The loop is over runs, each a distributed job.
    """
    root = landing_root(landing, root)
    zone = as_landing(landing, root)
    days = sorted(
        r.day for r in list_report_files(zone.listing(), root).select("day").distinct().collect()
    )
    out = []
    for day in days:
        result = load_reports(landing, store, regions, root, end=day)
        out.append(
            {
                "run_day": day,
                "folders_read": result.pending.count(),
                "rows_inserted": result.n_inserted,
                "rows_total": store.read().count(),
            }
        )
    return out


REPLAY_SCHEMA = T.StructType(
    [
        T.StructField("run_day", T.DateType()),
        T.StructField("folders_read", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("rows_total", T.LongType()),
    ]
)
