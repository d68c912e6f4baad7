"""Plan helpers: sized broadcasts and lineage cuts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.session import scratch_path

# A side joined by broadcast must stay below this many rows.
BROADCAST_MAX_ROWS = 200_000


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and
    read it back, cutting its lineage.

    The written table survives the loss of an executor, unlike cached or
    locally checkpointed blocks.  Unlike an unpersisted ``checkpoint()``,
    which runs its plan once to count and again to write, this runs the
    plan once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table.staged_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the folders that ``materialize`` wrote for ``tables``, once all that reads them is written itself."""
    for table in tables:
        jvm = table.sparkSession.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(table.staged_at)
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a derived side only after checking its row count.

    The side (an aggregate: per-region statistics, monthly means) is
    persisted and counted once.  At or below ``max_rows`` the persisted
    copy is broadcast; above it the copy is released and the caller's join
    stays a shuffle join, where AQE splits skewed partitions.  The copy
    keeps its lineage, so a lost executor's blocks are recomputed from the
    aggregate's input.  Spark refreshes a cached plan when its input path is
    written, so a side that must stay fixed while its source changes should
    be ``materialize``d first.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    kept.unpersist()
    return df
