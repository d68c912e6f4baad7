"""Month-partitioned Parquet tables with append and keyed upsert.

Tables are folders of Parquet files partitioned by ``month`` (``yyyy-MM``
in market time).  Reads pass the full schema, so files written before a
column existed read it as NULL.  Upserts rewrite only the months that the
new rows touch (dynamic partition overwrite); the merged rows are first
written to the shared checkpoint folder so the overwrite never reads the
files it replaces.  There is one writer per table; a failed run is repaired
by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotgrid.catalog import ANALYTICS_SCHEMA, FLOW_SCHEMA, FORECAST_SCHEMA, SPOT_PRICES_SCHEMA
from spotgrid.functions.market_time import market_month
from spotgrid.functions.plan import materialize

MONTH = "month"


def with_month_field(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(MONTH, T.StringType())])


class MonthTable:
    """A month-partitioned table at ``path`` keyed by ``keys``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str], time_col: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.time_col = time_col

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def _fs_path(self):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def exists(self) -> bool:
        fs, jpath = self._fs_path()
        return fs.exists(jpath)

    def has_rows(self) -> bool:
        """Whether any month partition has been written."""
        fs, jpath = self._fs_path()
        if not fs.exists(jpath):
            return False
        return any(
            st.isDirectory() and st.getPath().getName().startswith(f"{MONTH}=")
            for st in fs.listStatus(jpath)
        )

    def read(self, months: list[str] | None = None) -> DataFrame:
        """All rows with their ``month``; a table without rows reads as empty.

        A table with no month folder yet is returned as an in-memory empty
        frame, so that no plan over it is fixed to a layout without the
        partition column.
        """
        if not self.has_rows():
            return self.spark.createDataFrame([], with_month_field(self.schema))
        df = (
            self.spark.read.schema(with_month_field(self.schema))
            .option("basePath", self.path)
            .parquet(self.path)
        )
        if months is not None:
            df = df.where(F.col(MONTH).isin(months))
        return df

    def _prepare(self, rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).withColumn(
            MONTH, market_month(self.time_col)
        )

    def _write(self, rows: DataFrame, mode: str) -> None:
        """Write prepared rows, each month's together: few files a month, large months split over tasks."""
        (
            rows.hint("rebalance", F.col(MONTH))
            .sortWithinPartitions(MONTH, *self.keys[::-1])
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH)
            .parquet(self.path)
        )

    def append(self, rows: DataFrame) -> None:
        self._write(self._prepare(rows), "append")

    def create(self, rows: DataFrame) -> None:
        self._write(self._prepare(rows), "errorifexists")

    def replace_months(self, rows: DataFrame) -> None:
        """Put ``rows`` in place of everything stored for their months.

        ``rows`` carry ``month`` and must not be read from this table's own
        files: ``materialize`` them first.
        """
        self._write(rows.select(*self.columns, MONTH), "overwrite")

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert new keys and replace every non-key column of existing ones.

        Only the months of ``rows`` are rewritten; stored rows of those
        months whose key is not in ``rows`` survive unchanged.  Returns the
        merged rows of the touched months.  ``rows`` with a repeated key are
        refused before anything is written.
        """
        new = materialize(self._prepare(rows))
        repeated = new.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(5).collect()
        if repeated:
            raise ValueError(f"rows for {self.path} repeat keys, e.g. {[tuple(r) for r in repeated]}")
        if not self.has_rows():
            self._write(new, "append")
            return new
        months = [r[MONTH] for r in new.select(MONTH).distinct().collect()]
        old = self.read(months).select(*self.columns, MONTH)
        merged = materialize(
            old.join(new.select(*self.keys), self.keys, "left_anti").unionByName(new)
        )
        self.replace_months(merged)
        return merged


def price_table(spark: SparkSession, path: str) -> MonthTable:
    return MonthTable(spark, path, SPOT_PRICES_SCHEMA, ["ts", "region"], "ts")


def analytics_table(spark: SparkSession, path: str) -> MonthTable:
    return MonthTable(spark, path, ANALYTICS_SCHEMA, ["ts", "region"], "ts")


def forecast_table(spark: SparkSession, path: str) -> MonthTable:
    return MonthTable(spark, path, FORECAST_SCHEMA, ["ds", "region"], "ds")


def flow_table(spark: SparkSession, path: str) -> MonthTable:
    return MonthTable(spark, path, FLOW_SCHEMA, ["ts", "interconnector"], "ts")
