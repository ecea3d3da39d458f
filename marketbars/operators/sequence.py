"""Running maxima along a long ordered sequence, without one task per sequence.

A broker partition can hold a large share of a feed, so a window function
partitioned by it would sort the whole partition in one task.  Here the
sequence is cut into chunks of the ordering column; each chunk's maximum is
aggregated, carried forward over the (few) chunks of its sequence, and used
to seed a window over the chunk itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100_000


def max_before(df: DataFrame, keys: list[str], order: str, value: str, out: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over rows of the same ``keys``
    with a smaller ``order`` (NULL for the first row).  ``order`` is an
    integer column; rows sharing it must not exist."""
    ch = F.floor(F.col(order) / F.lit(chunk)).cast("long")
    rows = df.withColumn("_chunk", ch)
    per_chunk = rows.groupBy(*keys, "_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    seeds = per_chunk.select(*keys, "_chunk", F.max("_chunk_max").over(earlier).alias("_seed"))
    within = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.max(value).over(within))
    joined = rows.join(seeds, [*keys, "_chunk"], "left")
    best = F.greatest(F.col("_within"), F.col("_seed"))
    return joined.withColumn(out, best).drop("_chunk", "_within", "_seed")
