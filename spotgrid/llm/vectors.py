"""Vectors of whole numbers, dealt into shards: what exact searches share.

Components are floored to steps of ``1 / scale``, so inner products are whole
numbers and ties are real ties, however the rows were dealt.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
TASKS = 20_000  # at most so many tasks search at a time


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int, *more: Column) -> DataFrame:
    """``(id, v, ...)`` of the rows with an id and a vector of finite numbers, one row for repeated ids.

    Of repeated ids the row with the smallest vector counts.  ``more`` are
    further columns to keep; rows where one is null are left out.
    """
    v = F.col(vector_col).cast("array<double>")
    good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    for column in (F.col(id_col), *more):
        good &= column.isNotNull()
    row = F.struct(F.transform(v, lambda x: F.floor(x * F.lit(float(scale)))).alias("v"), *more)
    rows = df.where(good).select(F.col(id_col).cast("long").alias("id"), row.alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def usual_width(rows: DataFrame) -> int:
    """The length that most vectors have, the smaller of two equally frequent ones; 0 without rows."""
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return lengths["n"] if lengths else 0


def visit_shards(
    rows: DataFrame, visits: DataFrame, shards: int, chunks: int,
    search: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
) -> DataFrame:
    """``search(shard's rows, its visitors)`` for every one of ``shards``.

    ``visits`` has a row for each query and ``shard`` it visits.  The visitors
    of a shard are dealt over ``chunks`` tasks, each with a copy of its rows.
    """
    # A search takes long for few bytes: without a number of tasks, many shards would be merged into one.
    tasks = min(4 * chunks * shards, TASKS)
    copies = rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    copies = copies.repartition(tasks, "shard", "chunk")
    dealt = visits.withColumn("chunk", F.pmod(F.xxhash64("id", F.lit("chunk")), F.lit(chunks)).cast("int"))
    dealt = dealt.repartition(tasks, "shard", "chunk")
    return copies.groupBy("shard", "chunk").cogroup(dealt.groupBy("shard", "chunk")).applyInArrow(search, schema)


def matrix(table: pa.Table, width: int, column: str = "v") -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    return np.asarray(table.column(column).combine_chunks().flatten(), np.int64).reshape(table.num_rows, width)


class Products:
    """Exact inner products with the rows of a matrix; one beyond a long's range counts as that range's end."""

    def __init__(self, rows: np.ndarray) -> None:
        self.rows, self.floats = rows, rows.astype(np.float64)
        self.largest = np.abs(self.floats).max(initial=1.0) * max(rows.shape[1], 1)

    def __call__(self, start: int, end: int, query: np.ndarray) -> np.ndarray:
        """Products of ``query`` with rows ``start`` to ``end``."""
        floats = query.astype(np.float64)
        if self.largest * np.abs(floats).max(initial=1.0) < 2**53:  # doubles hold every sum exactly
            return (self.floats[start:end] @ floats).astype(np.int64)
        exact = (self.rows[start:end].astype(object) * query.astype(object)).sum(axis=1)
        return np.array([min(max(int(x), LONG_MIN), LONG_MAX) for x in exact], np.int64)
