"""Connected components over a table of links, computed by Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.plan import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")).select("l.*")


def _attach(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link neighbours of every node to the smallest of them and itself.

    The large-star step moves a node's larger neighbours, the small-star step
    its smaller ones and the node; by turns they leave a star per component.
    There can be as many nodes as rows, so they are never broadcast.
    """
    ways = _both_ways(links)
    if only_smaller:
        ways = ways.where("b < a")
    least = ways.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = ways.join(least.hint("merge"), "a")
    if only_smaller:
        moved = moved.select("b", "m").union(least.select("a", "m"))
    else:
        moved = moved.where("b > a").select("b", "m")
    return moved.toDF("a", "b").where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` of every node in ``links(a, b)``; root is the smallest node reachable.

    Both columns are longs without nulls.  Every round is written to the shared
    checkpoint folder, so a lost executor costs no earlier round.  Rounds grow
    with the logarithm of the longest chain of links.
    """
    def digest(df: DataFrame) -> tuple:
        row = df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return tuple(row)

    now = materialize(links.select("a", "b").where("a != b"), "links")
    before, after = None, digest(now)
    while after[0] and after != before:
        now = materialize(_attach(_attach(now, only_smaller=False), only_smaller=True), "links")
        before, after = after, digest(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select("b", "b").distinct()
    )
