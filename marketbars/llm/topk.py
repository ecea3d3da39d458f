"""Exact top-k search by inner product.

Queries meet the rows in tiles: one matrix product per tile, a partial
selection of its best rows, and a merge of the lists per query, first within a
partition and then across them.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm.common import quoted, table

TILE_ROWS = 2048


def finite(vector: Column) -> Column:
    """True for a vector that is not null and holds finite numbers only."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def quantised(vectors: pa.Array, scale: float, width: int = 0) -> np.ndarray:
    """floor(scale * x) of every component, in rows of equal width; what a
    shorter vector lacks counts as zero."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    width = max(width, int(sizes.max(initial=0)))
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of whole-number matrices: in float32 or
    float64 where their mantissas hold every sum, else in Python integers,
    held to the range of a long."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, width)
    if most < 2**24:
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    if most < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in m], object).reshape(m.shape)
    return np.clip(whole(a) @ whole(b).T, -(2**63) + 1, 2**63 - 1).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row with their ids, ties to smaller ids.

    Selecting the k-th score first leaves few columns to sort."""
    if scores.shape[1] > k:
        floor = np.partition(scores, -k, axis=1)[:, -k]
        most = int((scores >= floor[:, None]).sum(axis=1).max())
        if most <= 4 * k:
            some = np.argpartition(scores, -most, axis=1)[:, -most:]
            scores, ids = np.take_along_axis(scores, some, 1), np.take_along_axis(ids, some, 1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search_block(queries: DataFrame, rows: DataFrame, k: int, scale: float) -> DataFrame:
    """Top lists of one bounded block of queries, a list per partition."""
    packed = queries.toArrow().combine_chunks()
    ids = packed["id"].to_numpy()
    vectors = packed["v"].combine_chunks() if isinstance(packed["v"], pa.ChunkedArray) else packed["v"]
    shared = rows.sparkSession.sparkContext.broadcast((ids, quantised(vectors, scale).astype(np.float64)))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        own, asked = shared.value
        none = np.iinfo(np.int64).min
        top = np.full((len(own), 0), none), np.full((len(own), 0), np.iinfo(np.int64).max)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(start, TILE_ROWS)
                there = part.column(0).to_numpy()
                scores = products(asked, quantised(pa.concat_arrays([part.column(1)]), scale))
                scores[own[:, None] == there] = none
                tile = best(scores, np.broadcast_to(there, scores.shape), k)
                top = best(np.hstack([top[0], tile[0]]), np.hstack([top[1], tile[1]]), k)
        held = top[0] != none
        yield pa.RecordBatch.from_arrays([pa.array(np.broadcast_to(own[:, None], held.shape)[held]), pa.array(top[1][held]), pa.array(top[0][held])], names=["query_id", "vec_id", "score"])

    return rows.mapInArrow(scan, "query_id long, vec_id long, score long")


def top_k(rows: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", scale: float = 64.0, block: int = 4096) -> DataFrame:
    """Each query's k best rows other than its own: query_id, rank, vec_id, score.

    The score is the inner product of the vectors' components after
    floor(scale * x); ties go to the smaller id.  Rows with a null id, a null
    vector or a component that is null or not finite take no part, and fewer
    than k other rows give a shorter list.  Queries are broadcast in blocks of
    about ``block``, however many there are, each held against all rows."""
    sound = rows.where(quoted(key).isNotNull() & finite(quoted(vector)))
    pairs = sound.select(quoted(key).cast("long").alias("id"), quoted(vector).alias("v"))
    asked = sound.where(is_query).select(quoted(key).cast("long").alias("id"), quoted(vector).alias("v"))
    blocks = max(1, -(-asked.count() // block))
    lists = [search_block(asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b), pairs, k, scale) for b in range(blocks)]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionAll, lists).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
