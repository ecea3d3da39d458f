"""As-of join of open-interest snapshots to the latest tick of their token.

A snapshot takes the price and volume of its token's tick that is last in
record order among ticks whose message timestamp is at or before the
snapshot's, however old.  Without such a tick it keeps its own.

Spark has no as-of join, and an inequality join would pair every snapshot with
every earlier tick.  Instead the two feeds are cut into time buckets per token:

1. Within a bucket, ticks and snapshots are sorted together (ticks before
   snapshots at equal timestamps) and each snapshot carries forward the last
   tick seen so far: a window function over ``(token, bucket)``.
2. A snapshot whose bucket has no earlier tick falls back to the *seed* of its
   bucket: the last tick of the latest earlier bucket of the token.  Seeds come
   from one summary row per (token, bucket) holding that bucket's last tick,
   carried forward in bucket order.

Sorting happens per (token, bucket), so a token with a huge share of the ticks
is spread over as many tasks as it has buckets instead of landing in one
task; the seed pass works on one row per (token, bucket), which is bounded by
the time span, not by the number of ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.session import interim

DEFAULT_BUCKET_SECONDS = 60

_TICK, _SNAP = 0, 1


def _bucket(ts_col, bucket_seconds: int):
    return F.floor(F.unix_micros(ts_col) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def overlay_latest_tick(
    snapshots: DataFrame,
    ticks: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Price snapshots from their token's latest tick at or before them.

    ``snapshots``: ``token, ts, ord, price, volume`` plus any other columns,
    which pass through.  ``ticks``: ``token, ts, ord, price, volume``.
    Returns the snapshot rows with ``price`` and ``volume`` replaced where a
    tick was found, ``matched`` telling which and ``tick_ord`` the tick."""
    snap_cols = [c for c in snapshots.columns if c not in ("token", "ts", "ord")]
    tick_rec = F.struct(F.col("ord").alias("ord"), F.col("price").alias("price"), F.col("volume").alias("volume"))

    t = ticks.select(
        "token", _bucket(F.col("ts"), bucket_seconds).alias("bucket"), "ts", F.lit(_TICK).alias("kind"), "ord",
        tick_rec.alias("tick"), F.lit(None).cast(
            _payload_type(snapshots, snap_cols)).alias("snap"),
    )
    s = snapshots.select(
        "token", _bucket(F.col("ts"), bucket_seconds).alias("bucket"), "ts", F.lit(_SNAP).alias("kind"), "ord",
        F.lit(None).cast(ticks.select(tick_rec.alias("t")).schema["t"].dataType).alias("tick"),
        F.struct(*snap_cols).alias("snap"),
    )
    within_w = (
        Window.partitionBy("token", "bucket")
        .orderBy("ts", "kind", "ord")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = t.unionByName(s).withColumn("within", F.last("tick", ignorenulls=True).over(within_w))
    rows = interim(rows)  # both steps below read them, for one decoding of the feeds

    # Per bucket its last tick and whether it holds snapshots,
    # then the last tick of the latest earlier bucket, carried forward.
    summary = rows.groupBy("token", "bucket").agg(
        # Field by field, since Spark cannot hash an aggregate that holds a struct.
        F.max("tick.ord").alias("ord"),
        *[F.max_by(f"tick.{c}", "tick.ord").alias(c) for c in ("price", "volume")],
        F.max("kind").alias("has_snap"),
    ).withColumn("last_tick", F.when(F.col("ord").isNotNull(), F.struct("ord", "price", "volume")))
    seed_w = Window.partitionBy("token").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    seeds = (
        summary.withColumn("seed", F.last("last_tick", ignorenulls=True).over(seed_w))
        .where(F.col("has_snap") == _SNAP)
        .select("token", "bucket", "seed")
    )
    priced = rows.where(F.col("kind") == _SNAP).select("token", "bucket", "ts", "ord", "snap", "within")

    joined = priced.join(seeds, ["token", "bucket"], "left")
    chosen = F.coalesce(F.col("within"), F.col("seed"))
    out = joined.select(
        "token", "ts", "ord", chosen.alias("chosen"), *[F.col("snap")[c].alias(c) for c in snap_cols]
    )
    return out.select(
        "token", "ts", "ord",
        *[c for c in snap_cols if c not in ("price", "volume")],
        F.when(F.col("chosen").isNotNull(), F.col("chosen.price")).otherwise(F.col("price")).alias("price"),
        F.when(F.col("chosen").isNotNull(), F.col("chosen.volume")).otherwise(F.col("volume")).alias("volume"),
        F.col("chosen").isNotNull().alias("matched"),
        F.col("chosen.ord").alias("tick_ord"),
    )


def _payload_type(df: DataFrame, cols: list[str]):
    return df.select(F.struct(*cols).alias("p")).schema["p"].dataType
