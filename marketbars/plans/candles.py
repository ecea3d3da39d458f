"""Price-candle jobs: open, high, low and close of the traded price per token
and local-hour-aligned window, optionally enriched with contract details."""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars import config
from marketbars.functions import coerce as C
from marketbars.functions.ordering import record_order
from marketbars.functions.windows import MICROS_PER_MINUTE, _zone_offsets_minutes, local_text, micros_to_ts, validate_widths, window_start_micros
from marketbars.operators import bars as B
from marketbars.operators.enrich import with_contracts
from marketbars.operators.latest import latest_contracts, tick_points
from marketbars.sources import decode as D

CANDLE_COLUMNS = [
    "window_start", "window_end", "windowInterval", "windowType", "price_change", "token",
    "open", "close", "high", "low", "exchange", "expiry", "instrumentType", "name", "strike", "symbol",
]


def candle_bars(tick_messages: DataFrame, widths=config.CANDLE_WIDTHS, zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """Candles at every width from raw tick messages: ``minutes, token,
    window_start, window_end, open, close, low, high`` plus order keys.
    Every accepted tick counts; a tick without a price counts as 0."""
    widths = validate_widths(widths, zone)
    points = tick_points(D.decode_ticks(tick_messages))
    return B.multi_width_bars(points, widths, zone, B.CANDLE)


def ohlc_bars(tick_messages: DataFrame, widths=config.CANDLE_WIDTHS, zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """Candles with instant window bounds: ``minutes, token, window_start,
    window_end, open, high, low, close``."""
    b = candle_bars(tick_messages, widths, zone)
    return b.select("minutes", "token", "window_start", "window_end", "open", "high", "low", "close")


def rolled_up_candles(tick_messages: DataFrame, widths=(3, 5, 15, 30, 60), zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """Wider candles built only by combining one-minute candles."""
    widths = validate_widths(widths, zone)
    points = tick_points(D.decode_ticks(tick_messages))
    minute = B.base_bars(points, 1, zone, B.CANDLE)
    rolled = B.roll_up(minute, widths, zone, B.CANDLE)
    return rolled.select("minutes", "token", "window_start", "window_end", "open", "high", "low", "close")


def labelled_candles(b: DataFrame, zone: str, interval, *more: str) -> DataFrame:
    """Bars with local wall-clock labels."""
    return b.select(
        local_text(F.col("window_start"), zone).alias("window_start"),
        local_text(F.col("window_end"), zone).alias("window_end"),
        interval.alias("windowInterval"),
        F.lit(config.WINDOW_TYPE).alias("windowType"),
        (F.col("close") - F.col("open")).alias("price_change"),
        "token", "open", "close", "high", "low", *more,
    )


def candle_rows(b: DataFrame, zone: str, compat: bool = False, *more: str) -> DataFrame:
    """Bars as the candle jobs return them, before contract details."""
    interval = (F.col("minutes") * 1000) if compat else F.col("minutes")
    labelled = labelled_candles(b, zone, interval.cast("string"), *more)
    swap = {"high": "low", "low": "high"} if compat else {}
    return labelled.select(*[F.col(swap.get(c, c)).alias(c) for c in labelled.columns])


def hourly_candles(tick_messages: DataFrame, zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """Hourly candles straight from the raw tick feed, without contract details."""
    b = candle_bars(tick_messages, (60,), zone)
    out = labelled_candles(b, zone, F.lit("60"))
    return out.select(
        "window_start", "window_end", "windowInterval", "windowType", "token", "open", "close", "high", "low",
        "price_change",
    )


def price_candles(
    tick_messages: DataFrame,
    symbol_messages: DataFrame,
    widths=config.CANDLE_WIDTHS,
    zone: str = config.DEFAULT_ZONE,
    compat: bool = False,
    keep_match_flag: bool = False,
) -> DataFrame:
    """Enriched candles at every width in one output.

    ``compat=True`` reproduces the original service's published values: high
    holds the window minimum and low the maximum, ``windowInterval`` is
    1000 * N, and null contract parts appear as 'null' in the symbol."""
    b = candle_bars(tick_messages, widths, zone)
    labelled = candle_rows(b, zone, compat)
    current = latest_contracts(D.decode_contracts(symbol_messages))
    enriched = with_contracts(labelled, current, compat=compat)
    cols = CANDLE_COLUMNS + (["_matched"] if keep_match_flag else [])
    return enriched.select(*cols)


def candles_any_width(tick_messages: DataFrame, symbol_messages: DataFrame, widths=(2, 4, 10, 12, 20), zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """Enriched candles at widths of the caller's choosing; every width must
    divide an hour and stay on the zone's local hour, checked before any work."""
    widths = validate_widths(widths, zone)
    return price_candles(tick_messages, symbol_messages, widths, zone)


LOCAL_ZONE_WIDTHS = (("Asia/Kolkata", 60), ("Asia/Kathmandu", 10), ("Asia/Kathmandu", 30), ("Asia/Kathmandu", 60))


def candles_local_zone(tick_messages: DataFrame, zone_widths=LOCAL_ZONE_WIDTHS) -> DataFrame:
    """Candles aligned to the local hour of other zones, labelled in that zone's
    wall-clock time.  Ticks are folded once into bars that nest in the windows of
    every zone."""
    offsets = [o for z, w in zone_widths for o in (*_zone_offsets_minutes(z), *validate_widths([w], z))]
    shared = B.base_bars(tick_points(D.decode_ticks(tick_messages)), gcd(60, *offsets), "UTC", B.CANDLE)
    bars = B.roll_up_zones(shared, zone_widths, B.CANDLE)
    local = lambda c: F.coalesce(*[F.when(F.col("zone") == z, local_text(F.col(c), z)) for z in dict(zone_widths)]).alias(c)
    return bars.select("zone", "minutes", "token", local("window_start"), local("window_end"), "open", "high", "low", "close")


def latest_candle_per_token(tick_messages: DataFrame, widths=config.CANDLE_WIDTHS, zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """Most recent candle of every token at each width (a current-market board)."""
    b = candle_bars(tick_messages, widths, zone)
    latest = b.groupBy("minutes", "token").agg(
        F.max("window_start").alias("start"), *[F.max_by(c, "window_start").alias(c) for c in ("open", "high", "low", "close")]
    )
    return latest.select(
        "minutes", "token", local_text(F.col("start"), zone).alias("window_start"),
        "open", "high", "low", "close", (F.col("close") - F.col("open")).alias("price_change"),
    )


def zero_low_candles(tick_messages: DataFrame, zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """One-minute windows holding a tick sent without a price (counted as 0,
    so the candle's low is 0): how many such ticks and how many ticks in all."""
    from marketbars.functions.windows import micros_to_ts, window_start_micros

    parsed = D.parse_ticks(tick_messages).where(F.col("reason").isNull())
    recs = parsed.select(
        "topic", "partition", "offset", "ts", F.posexplode("entries").alias("pos", "kv")
    ).select(
        "topic", "partition", "offset", "pos", "ts",
        F.col("kv.value.instrument_token").alias("raw_token"),
        F.col("kv.value.last_price").isNull().alias("no_price"),
    )
    recs = D.distinct_records(recs)
    from marketbars.functions.coerce import to_int

    keyed = recs.select(
        to_int(F.col("raw_token")).alias("token"),
        window_start_micros(F.col("ts"), 1, zone).alias("start_us"),
        "no_price",
    )
    agg = keyed.groupBy("token", "start_us").agg(
        F.count_if("no_price").alias("zero_price_ticks"), F.count(F.lit(1)).alias("ticks")
    )
    return agg.where(F.col("zero_price_ticks") > 0).select(
        "token", local_text(micros_to_ts(F.col("start_us")), zone).alias("window_start"), "zero_price_ticks", "ticks"
    )


def volume_candles(tick_messages: DataFrame, widths=config.CANDLE_WIDTHS, zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """Quantity traded and volume-weighted average price per token and window.

    Ticks carry the day's running total; what it rose by since the token's
    previous reading was traded at the reading's price, and a fall means that
    counting began anew.  Differences are taken within a token's minute; the
    first reading of a minute is compared with the last of the minute before,
    on one row per minute, so no token's ticks gather in one task.  Replayed
    copies add nothing, since the total does not rise between them."""
    widths = validate_widths(widths, zone)
    sent = D.parse_ticks(tick_messages).select("ts", "partition", "offset", F.posexplode(F.when(F.col("reason").isNull(), F.col("entries"))).alias("pos", "e"))
    readings = sent.where(F.col("e.value.volume_traded").isNotNull() & F.col("e.value.last_price").isNotNull()).select(
        C.to_int(F.col("e.value.instrument_token")).alias("token"), window_start_micros(F.col("ts"), 1, zone).alias("minute"), record_order().alias("ord"),
        C.to_int(F.col("e.value.volume_traded")).cast("long").alias("total"), C.to_double(F.col("e.value.last_price")).alias("price"),
    )
    risen = lambda now, before: F.when(before.isNull(), 0).when(now < before, now).otherwise(now - before)
    within = F.lag("total").over(Window.partitionBy("token", "minute").orderBy("ord"))
    minutes = readings.withColumn("quantity", risen(F.col("total"), within)).groupBy("token", "minute").agg(
        F.sum("quantity").alias("volume"), F.sum(F.col("quantity") * F.col("price")).alias("value"),
        F.min_by("total", "ord").alias("first"), F.min_by("price", "ord").alias("first_price"), F.max_by("total", "ord").alias("last"),
    )
    opening = risen(F.col("first"), F.lag("last").over(Window.partitionBy("token").orderBy("minute")))
    whole = minutes.withColumn("opening", opening).select(
        "token", "minute", (F.col("volume") + F.col("opening")).alias("volume"), (F.col("value") + F.col("opening") * F.col("first_price")).alias("value")
    )
    starts = [F.struct(F.lit(w).alias("minutes"), window_start_micros(micros_to_ts(F.col("minute")), w, zone).alias("start")) for w in widths]
    bars = whole.select("token", "volume", "value", F.inline(F.array(*starts))).groupBy("minutes", "token", "start").agg(F.sum("volume").alias("volume"), F.sum("value").alias("value"))
    end = F.col("start") + F.col("minutes").cast("long") * MICROS_PER_MINUTE
    return bars.select(
        "minutes", "token", micros_to_ts(F.col("start")).alias("window_start"), micros_to_ts(end).alias("window_end"), "volume",
        F.when(F.col("volume") != 0, F.col("value") / F.col("volume")).alias("vwap"),
    )
