"""Open-interest jobs: each snapshot is priced from its token's latest tick,
then per token and window the first and last snapshots give the change in
open interest and in price, which is classified and enriched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars import config
from marketbars.functions import signals
from marketbars.functions.ordering import record_order
from marketbars.functions.windows import local_text, validate_widths
from marketbars.operators import bars as B
from marketbars.operators.enrich import with_contracts
from marketbars.operators.latest import latest_contracts, tick_points
from marketbars.operators.overlay import DEFAULT_BUCKET_SECONDS, overlay_latest_tick
from marketbars.plans.candles import candle_bars
from marketbars.sources import decode as D

OI_COLUMNS = [
    "windowStart", "windowEnd", "windowInterval", "windowType", "oiChange", "token", "oldOi", "oldPrice",
    "newOi", "newPrice", "priceChange", "oiInterpretation", "oiSentiment", "exchange", "expiry",
    "instrumentType", "name", "strike", "volume", "symbol",
]


def snapshot_points(snapshots: DataFrame, *more: str) -> DataFrame:
    """Decoded snapshots reduced to what pricing and windows use, and ``more``."""
    return snapshots.select(
        "token", "ts", record_order().alias("ord"), "partition", "offset", "pos", "oi",
        F.col("last_price").alias("price"), "volume", *more,
    )


def priced_snapshots(
    oi_messages: DataFrame, tick_messages: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, earlier: DataFrame | None = None
) -> DataFrame:
    """Snapshots carrying the price and volume of their token's latest tick at
    or before them (their own when there is none), with ``matched``.
    ``earlier`` has ticks from before the messages, as ``tick_points`` gives them.
    Replayed copies of a snapshot give identical rows."""
    snaps = snapshot_points(D.decode_snapshots(oi_messages))
    ticks = tick_points(D.decode_ticks(tick_messages))
    ticks = ticks if earlier is None else ticks.unionByName(earlier)
    return overlay_latest_tick(snaps, ticks, bucket_seconds)


def oi_overlay(oi_messages: DataFrame, tick_messages: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per snapshot: ``partition, offset, pos, ts, token, oi, price,
    volume, matched``."""
    p = priced_snapshots(oi_messages, tick_messages, bucket_seconds)
    p = p.dropDuplicates(["partition", "offset", "pos"])
    return p.select("partition", "offset", "pos", "ts", "token", "oi", "price", "volume", "matched")


def snapshots_without_tick(oi_messages: DataFrame, tick_messages: DataFrame) -> DataFrame:
    """Per token, the snapshots that found no earlier tick and kept their own
    price and volume: how many, and the earliest."""
    o = oi_overlay(oi_messages, tick_messages).where(~F.col("matched"))
    return o.groupBy("token").agg(F.count(F.lit(1)).alias("snapshots"), F.min("ts").alias("first_ts"))


def first_last_bars(
    oi_messages: DataFrame, tick_messages: DataFrame, widths=config.OI_WIDTHS, zone: str = config.DEFAULT_ZONE, earlier: DataFrame | None = None
) -> DataFrame:
    widths = validate_widths(widths, zone)
    priced = priced_snapshots(oi_messages, tick_messages, earlier=earlier)
    return B.multi_width_bars(priced, widths, zone, B.FIRST_LAST_OI)


def first_last_oi(oi_messages: DataFrame, tick_messages: DataFrame, widths=config.OI_WIDTHS, zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """First and last snapshot per token and window at every width."""
    b = first_last_bars(oi_messages, tick_messages, widths, zone)
    return b.select(
        "minutes", "token", "window_start", "window_end", "old_oi", "old_price", "new_oi", "new_price", "volume"
    )


def _changes(b: DataFrame) -> DataFrame:
    return b.withColumn("price_change", F.col("new_price") - F.col("old_price")).withColumn(
        "oi_change", F.col("new_oi").cast("long") - F.col("old_oi").cast("long")
    )


def position_labels(oi_messages: DataFrame, tick_messages: DataFrame, widths=config.OI_WIDTHS, zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """Corrected and original position labels per window."""
    b = _changes(first_last_bars(oi_messages, tick_messages, widths, zone))
    return b.select(
        "minutes", "token", "window_start", "price_change", "oi_change",
        signals.position_label(F.col("price_change"), F.col("oi_change")).alias("label"),
        signals.position_label_compat(F.col("price_change"), F.col("oi_change")).alias("label_compat"),
    )


def position_sentiments(oi_messages: DataFrame, tick_messages: DataFrame, widths=config.OI_WIDTHS, zone: str = config.DEFAULT_ZONE) -> DataFrame:
    b = _changes(first_last_bars(oi_messages, tick_messages, widths, zone))
    return b.select(
        "minutes", "token", "window_start",
        signals.sentiment(F.col("price_change"), F.col("oi_change")).alias("sentiment"),
    )


def classified(bars: DataFrame, zone: str, compat: bool = False, *more: str) -> DataFrame:
    """First-and-last bars with their changes, labels and sentiment, as the
    open-interest jobs return them, before contract details."""
    b = _changes(bars)
    label = (signals.position_label_compat if compat else signals.position_label)(F.col("price_change"), F.col("oi_change"))
    interval = (F.col("minutes") * -1000) if compat else F.col("minutes")
    return b.select(
        local_text(F.col("window_start"), zone).alias("windowStart"),
        local_text(F.col("window_end"), zone).alias("windowEnd"),
        interval.cast("string").alias("windowInterval"),
        F.lit(config.WINDOW_TYPE).alias("windowType"),
        F.col("oi_change").alias("oiChange"),
        "token",
        F.col("old_oi").alias("oldOi"),
        F.col("old_price").alias("oldPrice"),
        F.col("new_oi").alias("newOi"),
        F.col("new_price").alias("newPrice"),
        F.col("price_change").alias("priceChange"),
        label.alias("oiInterpretation"),
        signals.sentiment(F.col("price_change"), F.col("oi_change")).alias("oiSentiment"),
        "volume",
        *more,
    )


def oi_analysis(
    oi_messages: DataFrame,
    tick_messages: DataFrame,
    symbol_messages: DataFrame,
    widths=config.OI_WIDTHS,
    zone: str = config.DEFAULT_ZONE,
    compat: bool = False,
    keep_match_flag: bool = False,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Classified, enriched open-interest changes at every width in one output.

    ``compat=True`` reproduces the original service's labels (zero changes as
    falls, short labels exchanged), its ``windowInterval`` of -1000 * N, and
    'null' for null contract parts in the symbol."""
    results = classified(first_last_bars(oi_messages, tick_messages, widths, zone, earlier), zone, compat)
    current = latest_contracts(D.decode_contracts(symbol_messages))
    enriched = with_contracts(results, current, compat=compat)
    cols = OI_COLUMNS + (["_matched"] if keep_match_flag else [])
    return enriched.select(*cols)


def oi_latest_board(results: DataFrame) -> DataFrame:
    """Latest window of every token at each width, from ``oi_analysis`` rows."""
    latest = results.groupBy("windowInterval", "token").agg(
        F.max("windowStart").alias("start"), *[F.max_by(c, "windowStart").alias(c) for c in ("oiInterpretation", "oiChange", "priceChange", "symbol")]
    )
    return latest.withColumnRenamed("start", "windowStart")


def oi_change_by_underlying(results: DataFrame) -> DataFrame:
    """Total open-interest change per underlying, contract type, width and window."""
    return results.groupBy("name", "instrumentType", "windowInterval", "windowStart").agg(
        F.sum("oiChange").cast("long").alias("total_oi_change"), F.count(F.lit(1)).alias("contracts")
    )


def oi_label_counts(results: DataFrame) -> DataFrame:
    return results.groupBy("windowInterval", "oiInterpretation").agg(F.count(F.lit(1)).alias("windows"))


def candle_oi_price_gap(oi_messages: DataFrame, tick_messages: DataFrame, minutes: int = 60, zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """For one width, windows having both a candle and an open-interest result:
    the candle's price change, the one the open-interest job saw, and the gap."""
    c = candle_bars(tick_messages, (minutes,), zone).select("token", "window_start", (F.col("close") - F.col("open")).alias("candle_change"))
    o = _changes(first_last_bars(oi_messages, tick_messages, (minutes,), zone)).select("token", "window_start", F.col("price_change").alias("oi_price_change"))
    return c.join(o, ["token", "window_start"]).select(
        "token", local_text(F.col("window_start"), zone).alias("window_start"), "candle_change", "oi_price_change",
        (F.col("oi_price_change") - F.col("candle_change")).alias("gap"),
    )
