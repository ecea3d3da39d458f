"""Exact clustering of vectors around centroids, by the threshold algorithm.

For each dimension the centroids lie in a sorted list.  A vector's nearest
centroid is found by walking outward in all lists from the vector's own value.
Whatever no list has shown yet is at least as far away, dimension by
dimension, as the lists' frontiers; once that sum exceeds the best exact
distance, the search ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.common import cut, quoted, table
from marketbars.llm.topk import finite, quantised

ROWS = 2048
FAR = 1 << 62
TOTALS = "cluster int, dimension int, total decimal(38,0), rows long"


class SortedLists:
    """Centroids, a row each, in one sorted list per dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order, 0)

    def gap(self, x: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Distance in each dimension to the list entry at ``place``."""
        there = np.clip(place, 0, len(self.values) - 1)
        gaps = np.abs(x - self.values[there, np.arange(x.shape[1])])
        return np.where(place == there, gaps, FAR)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid of each row, the smaller number on a tie, and the
        squared distance to it."""
        dimensions = np.arange(x.shape[1])
        above = np.stack([np.searchsorted(self.values[:, d], x[:, d]) for d in dimensions], 1)
        below, rows = above - 1, np.arange(len(x))
        seen = np.zeros((len(x), len(self.centroids)), bool)
        distances = np.full(seen.shape, FAR)
        while len(rows):
            low, high = self.gap(x[rows], below[rows]), self.gap(x[rows], above[rows])
            down = low <= high
            met = np.zeros((len(rows), len(self.centroids)), bool)
            met[np.arange(len(rows))[:, None], self.order[np.where(down, below[rows], above[rows]), dimensions]] = True
            i, c = np.nonzero(met & ~seen[rows])
            distances[rows[i], c] = ((x[rows[i]] - self.centroids[c]) ** 2).sum(axis=1)
            seen[rows] |= met
            below[rows] -= down
            above[rows] += ~down
            frontier = np.minimum(self.gap(x[rows], below[rows]), self.gap(x[rows], above[rows]))
            beyond = (frontier == FAR).any(axis=1) | ((frontier.astype(float) ** 2).sum(axis=1) > 2.0**62)
            bound = np.where(beyond, FAR, (np.where(beyond[:, None], 0, frontier) ** 2).sum(axis=1))
            rows = rows[(bound <= distances[rows].min(axis=1)) & ~seen[rows].all(axis=1)]
        best = distances.argmin(axis=1)
        return best, distances[np.arange(len(x)), best]


def whole(vectors: pa.Array, scale: float, width: int) -> np.ndarray:
    """floor(scale * x) of every component, held to a range in which squared
    distances fit 64 bits."""
    most = isqrt((1 << 60) // width)
    return np.clip(quantised(vectors, scale, width), -most, most).astype(np.int64)


def assigned(vectors: DataFrame, centroids: np.ndarray, scale: float, totals: bool) -> DataFrame:
    """``id, cluster, distance`` of every vector or, with ``totals``, each
    partition's sums per cluster and dimension."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def tiles(batches: Iterable[pa.RecordBatch]):
        lists = SortedLists(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                x = whole(pa.concat_arrays([part.column(1)]), scale, shared.value.shape[1])
                yield part.column(0), x, *lists.nearest(x)

    def members(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for ids, _, cluster, distance in tiles(batches):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        total, rows = np.zeros(shared.value.shape, object), np.zeros(len(shared.value), np.int64)
        for _, x, cluster, _ in tiles(batches):
            for c in np.unique(cluster):
                total[c] += x[cluster == c].sum(axis=0)
                rows[c] += np.count_nonzero(cluster == c)
        c, d = np.indices(total.shape).reshape(2, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c), pa.array(d), pa.array([int(t) for t in total.ravel()], pa.decimal128(38, 0)), pa.array(rows[c])], names=["cluster", "dimension", "total", "rows"]
        )

    return vectors.mapInArrow(sums, TOTALS) if totals else vectors.mapInArrow(members, "id long, cluster int, distance long")


def moved(vectors: DataFrame, centroids: np.ndarray, scale: float) -> np.ndarray:
    """Centroids after one round: floors of their vectors' exact means; one
    without vectors stays."""
    sums = assigned(vectors, centroids, scale, totals=True).groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"))
    out = centroids.copy()
    for r in sums.where("rows > 0").collect():  # a row per centroid and dimension
        out[r.cluster, r.dimension] = int(r.total) // r.rows
    return out


def cluster(
    rows: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, key: str = "vec_id", vector: str = "embedding", scale: float = 64.0, seed: str = "1"
) -> DataFrame:
    """Clusters vectors by ``rounds`` of assigning each to its nearest centroid
    and moving the centroids to their vectors' means.

    Components count as floor(scale * x), in whole numbers throughout.  The
    first centroids are the vectors of which ``seed:key`` has the least SHA-256.
    Returns ``key, cluster, distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid_sha256``, a row for each vector of ``width``
    finite components; other rows take no part.  Repeated rows count each
    time, a null key is kept but never chosen before others, and with fewer
    vectors than ``clusters`` there are fewer centroids."""
    sound = rows.where(finite(quoted(vector)) & (F.size(quoted(vector)) == width))
    vectors = sound.select(quoted(key).cast("long").alias("id"), quoted(vector).alias("v"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "v").limit(clusters).select("v").toArrow()["v"].combine_chunks()
    centroids = whole(first.combine_chunks() if isinstance(first, pa.ChunkedArray) else first, scale, width)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids, scale)
    found = cut(assigned(vectors, centroids, scale, totals=False))
    inertia = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    held = lambda total: min(total, 2**63 - 1)
    about = [
        (c, held(inertia.get(c, 0)), held(sum(inertia.values())), hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for c, row in enumerate(centroids.tolist())
    ]
    totals = rows.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")  # a row per centroid
    return found.join(F.broadcast(totals), "cluster").select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 16 clusters."""
    return cluster(table(spark, folder, "embeddings"))
