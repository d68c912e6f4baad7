"""Exact best inner products by branch and bound over ball trees.

Rows are dealt over shards with a ball tree each.  No row of a ball scores more
with a query than its centre does plus the radius times the query's length, so
a query opens balls in the order of that bound and stops when it falls below
the query's k-th best score.  Queries visit one shard first, then ever more at
a time, and bring along the k-th score that they have reached in all before.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spotgrid.functions.plan import materialize
from spotgrid.llm.vectors import LONG_MIN, Products, matrix, usual_width, visit_shards, whole_vectors
from spotgrid.session import ship_package

SHARD = 8192  # rows of a shard
QUERIES = 4096  # queries that visit a shard in one task
LEAF = 256  # rows of a ball that is not split
SPREAD = 16  # every step reaches this many times as many shards


class BallTree:
    """Balls around ever smaller halves of the rows."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        floats, order = rows.astype(np.float64), np.arange(len(rows))
        centres, self.radii, self.spans, self.halves = [], [], [], []
        todo = [(0, len(rows), -1)]
        while todo:
            start, end, parent = todo.pop()
            node, own = len(centres), floats[order[start:end]]
            centre = own.mean(axis=0)
            away = np.linalg.norm(own - centre, axis=1)
            centres.append(centre)
            self.radii.append(away.max())
            self.spans.append((start, end))
            self.halves.append([])
            if parent >= 0:
                self.halves[parent].append(node)
            if end - start > LEAF and away.max() > 0:
                # Split in the middle along the line from the outermost row to the one farthest from it.
                outer = own[away.argmax()]
                other = own[np.linalg.norm(own - outer, axis=1).argmax()]
                order[start:end] = order[start:end][np.argsort(own @ (other - outer), kind="stable")]
                middle = (start + end) // 2
                todo += [(start, middle, node), (middle, end, node)]
        self.centres, self.radii = np.stack(centres), np.array(self.radii)
        self.ids, self.products = ids[order], Products(rows[order])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The most that a row of each ball can score, one row per query."""
        lengths = np.linalg.norm(queries.astype(np.float64), axis=1)[:, None]
        size = np.linalg.norm(self.centres, axis=1) + self.radii
        # what rounding can take off a bound is far below a billionth
        return queries @ self.centres.T + lengths * self.radii + 1e-9 * lengths * size

    def best(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, floor: int):
        """Ids and scores of the query's best ``k`` rows scoring ``floor`` or more, itself left out."""
        ids, scores, balls = np.zeros(0, np.int64), np.zeros(0, np.int64), [(-bounds[0], 0)]
        while balls and -balls[0][0] >= floor:
            _, node = heapq.heappop(balls)
            for half in self.halves[node]:
                heapq.heappush(balls, (-bounds[half], half))
            if self.halves[node]:
                continue
            start, end = self.spans[node]
            found, own = self.products(start, end, query), self.ids[start:end]
            good = (found >= floor) & (own != query_id)
            if good.any():
                ids, scores = np.concatenate((ids, own[good])), np.concatenate((scores, found[good]))
                first = np.lexsort((ids, ~scores))[:k]  # ~ turns the order round without overflow
                ids, scores = ids[first], scores[first]
                if len(ids) == k:
                    floor = int(scores[-1])
        return ids, scores


def _search(k: int, width: int):
    def search(own: pa.Table, visitors: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if own.num_rows and visitors.num_rows:
            tree = BallTree(own.column("id").to_numpy(), matrix(own, width))
            queries = matrix(visitors, width)
            asks = zip(visitors.column("id").to_pylist(), queries, tree.bounds(queries), visitors.column("floor").to_pylist())
            for query_id, query, bounds, floor in asks:
                ids, scores = tree.best(query_id, query, bounds, k, floor)
                found.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return search


def top_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
    scale: int = 1024, shard_rows: int = SHARD,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` that score highest with each of ``queries``: ``(query_id, rank, vec_id, score)``.

    A score is the inner product of components floored to steps of ``1 / scale``,
    as a whole number of squared steps.  Ties go to the smaller id, and a row with the
    query's own id is no match.  Vectors that are null, hold a null, NaN or
    infinity, or have another length than most take no part, nor do rows
    without an id; of repeated ids one row counts.  Zero vectors score 0.
    """
    ship_package(vectors.sparkSession)
    rows = materialize(whole_vectors(vectors, id_col, vector_col, scale), "vectors")
    asked = materialize(whole_vectors(queries, id_col, vector_col, scale), "queries")
    width = usual_width(rows)
    rows, asked = rows.where(F.size("v") == width), asked.where(F.size("v") == width)
    shards, n_asked = max(1, -(-rows.count() // shard_rows)), asked.count()
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found, done, upto = None, 0, 1
    while done < shards:
        visits = asked.withColumn("floor", F.lit(LONG_MIN))
        if found is not None:
            reached = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
            visits = asked.join(reached, "id", "left").fillna(LONG_MIN, ["floor"])
        # Every query starts at a shard of its own choice, so all shards are at work from the first step on.
        turn = F.explode(F.sequence(F.lit(done), F.lit(upto - 1)))
        visits = visits.withColumn("turn", turn).withColumn(
            "shard", F.pmod(F.xxhash64("id", F.lit("start")) % shards + F.col("turn"), F.lit(shards))
        )
        chunks = max(1, -(-n_asked * (upto - done) // (shards * QUERIES)))
        best = visit_shards(
            rows, visits.drop("turn"), shards, chunks, _search(k, width), "query_id long, vec_id long, score long"
        )
        if found is not None:
            best = best.unionByName(found.drop("rank"))
        found = materialize(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "best")
        done, upto = upto, min(upto * SPREAD, shards)
    return found.select("query_id", "rank", "vec_id", "score")


# The ten best rows for every hundredth, by comparing all of them.
TOP_VECTORS_SQL = """
WITH v AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * CAST(x AS DOUBLE))) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scored AS (
    SELECT q.vec_id AS query_id, r.vec_id, CAST(list_inner_product(q.v, r.v) AS BIGINT) AS score
    FROM v q JOIN v r ON q.vec_id <> r.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""
