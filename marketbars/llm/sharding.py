"""Near-equal shards by histogram sort.

Rows are ordered by a hash of their text, so that copies lie together, and
then by a hash of their key.  Exact byte counts below candidate boundaries are
taken over all partitions, and only the intervals that still matter are probed
more finely, until every boundary between shards lies within the tolerance.
Then the rows move once.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import floor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm.common import cut, numbered, table


@dataclass
class Interval:
    """Rows between two probed boundaries, in sort order."""

    node: int
    bytes: int
    rows: int
    first: tuple[int, int]  # least text hash and key hash
    last: tuple[int, int]

    def divisible(self) -> bool:
        return self.first != self.last


def positive_hash(col: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(col), 1)


def located(rows: DataFrame, probes: list[list[tuple]]) -> DataFrame:
    """Puts each row into its interval by following the probes level by level.

    A probe says of an interval: number of its first part, whether to part it
    by key hash, from which value on, and in what steps."""
    part = lambda base, by_key, low, step: base + F.floor((F.when(by_key, F.col("_key")).otherwise(F.col("_text")) - low) / step)
    if not probes:
        return rows.withColumn("_node", F.lit(0).cast("long"))
    ((_, *first),) = probes[0]  # all rows begin in one interval
    rows = rows.withColumn("_node", part(*map(F.lit, first)))
    for level in probes[1:]:
        known = rows.sparkSession.createDataFrame(level, "_node long, _base long, _by_key boolean, _low long, _step long")
        split = part(*map(F.col, ("_base", "_by_key", "_low", "_step")))
        rows = rows.join(F.broadcast(known), "_node", "left").withColumn("_node", F.coalesce(split, F.col("_node"))).drop("_base", "_by_key", "_low", "_step")
    return rows


def unsettled(found: list[Interval], shards: int, tolerance: float, most: int) -> list[Interval]:
    """Intervals to probe more finely: those too large for one task, and those
    that hold a shard boundary farther than the tolerance from either end."""
    total, below, out = sum(i.bytes for i in found), 0, []
    slack = tolerance * total / shards
    for i in found:
        ends = below, below + i.bytes
        # The first boundary that is not close to the start may still be close to the end.
        target = (floor((ends[0] + slack) * shards / total) + 1) * total / shards if total else 0
        inside = target < ends[1] - slack
        if i.divisible() and (i.bytes > most or inside):
            out.append(i)
        below = ends[1]
    return out


def probe(rows: DataFrame, shards: int, tolerance: float, task_bytes: int) -> tuple[list[list[tuple]], list[Interval]]:
    """Refines boundaries until all are settled.

    Each pass is one aggregation that returns a row per interval; at most about
    twice the total size over ``task_bytes`` of them, and a thousand."""
    stats = [F.sum("_size").alias("bytes"), F.count("*").alias("rows"), F.min(F.struct("_text", "_key")).alias("first"), F.max(F.struct("_text", "_key")).alias("last")]
    read = lambda df: [Interval(r._node, r.bytes, r.rows, tuple(r.first), tuple(r.last)) for r in df.groupBy("_node").agg(*stats).orderBy("_node").collect()]
    found, levels, free = read(located(rows, [])), [], 1
    total = sum(i.bytes for i in found)
    most = min(task_bytes, total // 256)
    while split := unsettled(found, shards, tolerance, most):
        level = []
        for i in split:
            by_key = i.first[0] == i.last[0]
            low, high = i.first[by_key], i.last[by_key]
            parts = min(4096, max(32, 2 * i.bytes // max(1, most)))
            level.append((i.node, free, by_key, low, (high - low) // parts + 1))
            free += parts + 1
        levels.append(level)
        new = read(located(rows, levels).where(F.col("_node") >= level[0][1]))
        bases, under = {base: node for node, base, *_ in level}, {}
        starts = sorted(bases)
        at = 0
        for i in new:
            while at + 1 < len(starts) and i.node >= starts[at + 1]:
                at += 1
            under.setdefault(bases[starts[at]], []).append(i)
        found = [j for i in found for j in under.get(i.node, [i])]
    return levels, found


def shard(docs: DataFrame, shards: int = 16, text: str = "text", key: str = "doc_id", tolerance: float = 0.005, task_bytes: int = 1 << 30) -> DataFrame:
    """Adds ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and ``slot``
    (0, 1, 2 ... within the shard) to every row; columns of these names are
    replaced.

    Shards differ by at most the tolerance, or by a document where documents
    are larger than that.  Copies of a text share a shard unless a boundary has
    to pass through them.  A null text counts as empty; rows equal in text and
    key cannot be parted.  An empty table stays empty."""
    names = docs.columns
    docs, (text, key) = numbered(docs, text, key)
    keep = {c: name for c, name in zip(docs.columns, names) if name.lower() not in ("size", "shard", "slot")}
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")
    keyed = docs.select(*keep, size.alias("_size"), positive_hash(F.col(text)).alias("_text"), positive_hash(F.col(key)).alias("_key"))
    levels, found = probe(cut(keyed.select("_size", "_text", "_key")), shards, tolerance, task_bytes)
    total, below, homes, filled = sum(i.bytes for i in found), 0, [], [0] * shards
    for i in found:
        home = min(shards - 1, int((below + i.bytes / 2) * shards / total))
        homes.append((i.node, home, filled[home]))
        filled[home] += i.rows
        below += i.bytes
    places = docs.sparkSession.createDataFrame(homes, "_node long, shard int, _before long")
    order = Window.partitionBy("_node").orderBy("_text", "_key")
    return (
        located(keyed, levels).withColumn("_rank", F.row_number().over(order)).join(F.broadcast(places), "_node")
        .select(*[F.col(c).alias(name) for c, name in keep.items()], F.col("_size").alias("size"), "shard", (F.col("_before") + F.col("_rank") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    docs = table(spark, folder, "documents").select("doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shard(docs, 16).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
