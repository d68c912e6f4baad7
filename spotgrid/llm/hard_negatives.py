"""Hard negatives: rows of other labels that score just below an anchor's positives.

All rows of a shard are lifted by one more component onto a sphere, so that the
inner product with an anchor depends on the angle between them alone.  A cover
tree over the lifted rows has nodes whose rows lie within an angle of a centre,
smaller on every level.  That angle bounds the scores of a node's rows from both
sides: an anchor opens nodes from the highest possible score down, passes over
those outside every window that it still has to fill, and scores leaves exactly.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spotgrid.functions.plan import materialize
from spotgrid.llm.vectors import LONG_MAX, LONG_MIN, Products, matrix, usual_width, visit_shards, whole_vectors
from spotgrid.session import ship_package

SHARD = 4096  # rows of a shard
ANCHORS = 4096  # anchors that visit a shard in one task
LEAF = 64  # rows of a node that is not split
FEW = 8  # centres with fewer rows share a leaf
SHRINK = 0.7  # covering angle of a level, as a part of the level above


class CoverTree:
    """Labelled rows under ever closer centres."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        floats = rows.astype(np.float64)
        squares = (floats**2).sum(axis=1)
        self.radius = math.sqrt(squares.max()) or 1.0
        lift = np.sqrt(np.maximum(self.radius**2 - squares, 0.0))
        lifted = np.column_stack((floats, lift)) / self.radius
        centres, covers, self.spans, self.children, order = [], [], [], [], []
        todo, filled = [(np.arange(len(rows)), 0, math.pi, -1, False)], 0
        while todo:
            members, centre, level, parent, whole = todo.pop()
            node, cosines = len(centres), np.clip(lifted[members] @ lifted[centre], -1.0, 1.0)
            cover = math.acos(cosines.min())
            centres.append(floats[centre])
            covers.append(cover)
            self.children.append([])
            self.spans.append((0, 0))
            if parent >= 0:
                self.children[parent].append(node)
            if whole or len(members) <= LEAF or cover < 1e-7:
                self.spans[node] = (filled, filled + len(members))
                order.append(members)
                filled += len(members)
                continue
            while level >= cover:
                level *= SHRINK
            few, rest = [], members[np.argsort(members != centre, kind="stable")]  # the node's own centre comes first
            while len(rest):
                near = lifted[rest] @ lifted[rest[0]] >= math.cos(level)
                near[0] = True
                if near.sum() < FEW:
                    few.append(rest[near])
                else:
                    todo.append((rest[near], rest[0], level, node, False))
                rest = rest[~near]
            if few:
                todo.append((np.concatenate(few), centre, level, node, True))
        order = np.concatenate(order)
        self.centres, self.covers = np.stack(centres), np.array(covers)
        self.ids, self.labels, self.products = ids[order], labels[order], Products(rows[order])

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the most that a row of each node can score, one row per anchor."""
        lengths = np.linalg.norm(anchors.astype(np.float64), axis=1)[:, None]
        most = np.maximum(lengths * self.radius, 1e-300)
        angles = np.arccos(np.clip(anchors @ self.centres.T / most, -1.0, 1.0))
        slack = 1e-6 * most  # more than angles can be off by
        low = most * np.cos(np.minimum(angles + self.covers, math.pi)) - slack
        return low, most * np.cos(np.maximum(angles - self.covers, 0.0)) + slack

    def best(self, anchor: dict, vector: np.ndarray, low: np.ndarray, high: np.ndarray, windows: list, k: int, same: bool):
        """Per window ``(least, most)``, ids and scores of the best ``k`` rows inside it.

        The rows have the anchor's label if ``same``, else another one.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        floors, nodes = [least for least, _ in windows], [(-high[0], 0)]
        while nodes and -nodes[0][0] >= min(floors):
            up, node = heapq.heappop(nodes)
            if not any(-up >= floor and low[node] <= most for floor, (_, most) in zip(floors, windows)):
                continue
            for child in self.children[node]:
                heapq.heappush(nodes, (-high[child], child))
            start, end = self.spans[node]
            if start == end:
                continue
            scores, ids = self.products(start, end, vector), self.ids[start:end]
            fits = (self.labels[start:end] == anchor["label"]) == same
            fits &= ids != anchor["id"]
            for w, (_, most) in enumerate(windows):
                good = fits & (scores >= floors[w]) & (scores <= most)
                if good.any():
                    both = [np.concatenate(x) for x in zip(found[w], (ids[good], scores[good]))]
                    first = np.lexsort((both[0], ~both[1]))[:k]
                    found[w] = both[0][first], both[1][first]
                    if len(first) == k:
                        floors[w] = int(found[w][1][-1])
        return found


def _search(k: int, width: int, percent: int | None):
    """Best rows of the anchors' own label, or with ``percent`` of other labels below each positive."""

    def windows(anchor: dict) -> list[tuple[int, int]]:
        if percent is None:
            return [(LONG_MIN, LONG_MAX)]
        return [(-(-percent * p["score"] // 100), p["score"]) for p in anchor["positives"]]

    def search(own: pa.Table, visitors: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4]
        if own.num_rows and visitors.num_rows:
            labels = np.array(own.column("label").to_pylist(), object)
            tree = CoverTree(own.column("id").to_numpy(), labels, matrix(own, width))
            vectors = matrix(visitors, width)
            anchors = visitors.drop_columns("v").to_pylist()
            for anchor, vector, low, high in zip(anchors, vectors, *tree.bounds(vectors)):
                best = tree.best(anchor, vector, low, high, windows(anchor), k, percent is None)
                for place, (ids, scores) in enumerate(best):
                    found.append((np.full(len(ids), anchor["id"]), np.full(len(ids), place), ids, scores))
        return pa.table(dict(zip(("id", "place", "found_id", "score"), map(np.concatenate, zip(*found)))))

    return search


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", shard_rows: int = SHARD,
) -> DataFrame:
    """Rows of other labels scoring from ``percent`` % to 100 % of what an anchor's positives score.

    Gives ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.
    The positives of a row of ``anchors`` are the ``positives`` other rows of its
    label that score highest with it; each gets its best ``negatives``, fewer if
    no more lie in its window.  Scores are inner products of components floored
    to steps of ``1 / scale``, as whole numbers of squared steps, and ties go to
    the smaller id.  A positive below 0 has no window.  Rows without id or label, or
    with a vector that is null, holds a null, NaN or infinity, or has another
    length than most, take no part; of repeated ids one row counts.
    """
    ship_package(vectors.sparkSession)
    label = F.col(label_col).alias("label")
    rows = materialize(whole_vectors(vectors, id_col, vector_col, scale, label), "vectors")
    asked = materialize(whole_vectors(anchors, id_col, vector_col, scale, label), "anchors")
    width = usual_width(rows)
    rows, asked = rows.where(F.size("v") == width), asked.where(F.size("v") == width)
    shards = max(1, -(-rows.count() // shard_rows))
    chunks = max(1, -(-asked.count() // ANCHORS))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    schema = "id long, place long, found_id long, score long"
    order = Window.partitionBy("id", "place").orderBy(F.desc("score"), "found_id")

    def best(visitors: DataFrame, k: int, percent: int | None) -> DataFrame:
        visits = visitors.withColumn("shard", every)
        found = visit_shards(rows, visits, shards, chunks, _search(k, width, percent), schema)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = best(asked, positives, None).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("found_id").alias("id"), "score"))).alias("positives")
    )
    paired = materialize(asked.join(near, "id"), "positives")
    positive = F.get("positives", F.col("place").cast("int"))
    return best(paired, negatives, percent).join(paired.select("id", "positives"), "id").select(
        F.col("id").alias("anchor_id"), positive["id"].alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
