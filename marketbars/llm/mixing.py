"""Mixing sources to target weights by Sainte-Lague apportionment.

Each source's text is a line of words, cut into shards and those into blocks
of equal length.  Sources, and then the shards of each, win blocks by highest
quotients; a seeded permutation picks which blocks of a shard are taken.
"""

from __future__ import annotations

import heapq
from math import gcd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm.common import WORD, numbered, table

REPEATS = 3


def targets(sizes: list[int], weights: list[float], most: float = REPEATS) -> list[float]:
    """Shares the sum of all sizes by weight; what a source would get beyond
    ``most`` times its size is shared among the others, until none is above."""
    out, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def apportion(weights: list[float], seats: int, caps: list[int]) -> list[int]:
    """Seats by highest quotients weight / (2 * seats so far + 1), ties to the
    earlier party, none above its cap."""
    total = sum(weights)
    if not total:
        return [0] * len(weights)
    # Rounding at one common divisor gives the seats that quotients above it
    # win; the last few are then added or taken back one by one.
    won = [min(c, int(w * seats / total + 0.5)) for w, c in zip(weights, caps)]
    missing = seats - sum(won)
    if missing > 0:
        queue = [(-w / (2 * n + 1), i) for i, (w, n, c) in enumerate(zip(weights, won, caps)) if n < c and w]
        heapq.heapify(queue)
        while missing and queue:
            _, i = queue[0]
            won[i], missing = won[i] + 1, missing - 1
            if won[i] < caps[i]:
                heapq.heapreplace(queue, (-weights[i] / (2 * won[i] + 1), i))
            else:
                heapq.heappop(queue)
    else:
        queue = [(w / (2 * n - 1), -i) for i, (w, n) in enumerate(zip(weights, won)) if n]
        heapq.heapify(queue)
        for _ in range(-missing):
            _, i = queue[0]
            won[-i] -= 1
            if won[-i]:
                heapq.heapreplace(queue, (weights[-i] / (2 * won[-i] - 1), i))
            else:
                heapq.heappop(queue)
    return won


def mix(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source", cycle: tuple[float, ...] = (1, 2, 3), block_words: int = 64, shard_rows: int = 50_000, seed: int = 11) -> DataFrame:
    """Adds ``size`` (words), ``source_size``, ``target`` and ``taken`` (words
    the mix takes, repeats counted) to every row; columns of these names are
    replaced.

    Sources in code-point order, null last, take their weights from ``cycle``
    in turn.  Taken words come within about half a block of the target for
    each source.  No document gives more than three times its size.  Null and
    empty texts have size 0 and give nothing; an empty table stays empty.

    The driver sees one row per source and one per shard, not documents."""
    spark, added = docs.sparkSession, ("size", "source_size", "target", "taken")
    names = docs.columns
    docs, (text, key, source) = numbered(docs, text, key, source)
    keep = {c: name for c, name in zip(docs.columns, names) if name.lower() not in added}
    sized = docs.select(
        *docs.columns, F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.col(source).alias("_source"),
        F.xxhash64(key, F.lit(seed)).alias("_draw"),
    )
    found = sized.groupBy("_source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r._source is None, (r._source or "").encode("utf-8", "surrogatepass")))
    rows_all = sum(r.rows for r in found)
    goal = targets([r.size for r in found], [cycle[i % len(cycle)] for i in range(len(found))])
    # No shard holds more than a small part of the table, whatever its source.
    most = min(shard_rows, max(100, rows_all // 256))
    named = spark.createDataFrame([(r._source, i, -(-r.rows // most), r.size, goal[i]) for i, r in enumerate(found)], "_s string, _id int, _shards long, source_size long, target double")
    placed = sized.join(F.broadcast(named), F.col("_source").eqNullSafe(F.col("_s"))).withColumn("_shard", F.pmod("_draw", "_shards"))

    shards: list[list] = [[] for _ in found]
    for r in placed.groupBy("_id", "_shard").agg(F.sum("size").alias("size")).orderBy("_id", "_shard").collect():
        shards[r._id].append(r)
    blocks = [[max(1, round(r.size / block_words)) if r.size else 0 for r in own] for own in shards]
    caps = [REPEATS * sum(b) for b in blocks]
    quotas = apportion(goal, min(sum(caps), round(sum(r.size for r in found) / block_words)), caps)
    plan = []
    for own, count, quota in zip(shards, blocks, quotas):
        for r, m, n in zip(own, count, apportion([float(r.size) for r in own], quota, [REPEATS * c for c in count])):
            # i -> (jump * i + shift) mod m visits every block once.
            jump = next(j for j in range(int(m * 0.618) + 1, 2 * m + 3) if gcd(j, max(m, 1)) == 1)
            plan.append((r._id, r._shard, r.size, m, n // m if m else 0, n % m if m else 0, jump, (seed * 7919 + r._shard * 104729) % max(m, 1)))
    cells = spark.createDataFrame(plan, "_id int, _shard long, _line long, _blocks long, _whole long, _part long, _jump long, _shift long")

    before = Window.partitionBy("_id", "_shard").orderBy("_draw", key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lined = placed.withColumn("_end", F.sum("size").over(before)).withColumn("_start", F.col("_end") - F.col("size")).join(F.broadcast(cells), ["_id", "_shard"])
    part = F.expr("""
        aggregate(
          sequence(((_start + 1) * _blocks - 1) div _line, (_end * _blocks - 1) div _line), 0L,
          (sum, i) -> sum + if((_jump * i + _shift) % _blocks < _part,
            least(_end, (i + 1) * _line div _blocks) - greatest(_start, i * _line div _blocks), 0L))""")
    taken = F.when(F.col("size") == 0, F.lit(0)).otherwise(F.col("_whole") * F.col("size") + F.when(F.col("_part") > 0, part).otherwise(0)).cast("long")
    return lined.select(*[F.col(c).alias(name) for c, name in keep.items()], "size", "source_size", "target", taken.alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = table(spark, folder, "documents")
    return mix(docs.select("doc_id", "text", "source")).select("doc_id", "size", "source_size", "target", "taken")
