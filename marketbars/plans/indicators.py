"""What traders read off a series of candles or open-interest windows:
moving averages, relative strength, and phases of one position."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars import config
from marketbars.functions import coerce as C
from marketbars.functions.windows import micros_to_ts, validate_widths
from marketbars.operators import bars as B
from marketbars.plans.daily import sent_values
from marketbars.sources import decode as D

CLOSE = B.BarSpec(last={"close": "price"})
AVERAGED = 20  # closes in the plain moving average
FAST, SLOW = 12, 26  # spans of the exponential averages
STRENGTH = 14  # moves that relative strength starts from


def closing_prices(tick_messages: DataFrame, widths=config.CANDLE_WIDTHS, zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """The last price sent per token and window, as bars: ticks without a price
    are skipped, and a window with no other ticks has no row."""
    sent = sent_values(D.parse_ticks(tick_messages), zone, token=("instrument_token", C.to_int), price=("last_price", C.to_double))
    points = sent.where(F.col("price").isNotNull()).select(F.coalesce("token", F.lit(0)).alias("token"), "ts", "ord", "price")
    return B.multi_width_bars(points, validate_widths(widths, zone), zone, CLOSE)


def _averaged(values: np.ndarray, weight: float) -> np.ndarray:
    """Exponential average: the first value, which later ones enter with
    ``weight``.  Values that are not finite are skipped, and the average ages."""
    out, held, kept = [], math.nan, 1.0
    for value in values.tolist():
        kept *= 1 - weight
        if math.isfinite(value):
            if math.isnan(held):
                held = value
            elif held != value:
                held = (kept * held + weight * value) / (kept + weight)
            kept = 1.0
        out.append(held)
    return np.array(out)


def _smoothed(moves: np.ndarray) -> np.ndarray:
    """Wilder's average: the mean of the first moves, which later ones enter
    with a weight of one in ``STRENGTH``.  The first row has no move."""
    out = np.full(len(moves) + 1, np.nan)
    if len(moves) >= STRENGTH:
        out[STRENGTH:] = _averaged(np.append(moves[:STRENGTH].mean(), moves[STRENGTH:]), 1 / STRENGTH)
    return out


def _indicators(candles: pa.Table) -> pa.Table:
    rows = candles.sort_by("start")
    close = rows["close"].to_numpy()
    move = np.diff(close)
    gain, loss = _smoothed(np.maximum(move, 0)), _smoothed(np.maximum(-move, 0))
    moved = gain + loss
    strength = 100 * gain / np.where(moved > 0, moved, np.nan)
    found = {"sma20": pd.Series(close).rolling(AVERAGED).mean().to_numpy(), "ema12": _averaged(close, 2 / (FAST + 1)), "ema26": _averaged(close, 2 / (SLOW + 1)), "rsi14": strength}
    for name, values in found.items():
        rows = rows.append_column(name, pa.array(values, from_pandas=True))
    return rows


def candle_indicators(tick_messages: DataFrame, widths=config.CANDLE_WIDTHS, zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """Moving averages and relative strength per token at every width.

    The exponential averages build on the row before, which no window function
    can do, so each token's closes of one width go through one function call: one
    row per window, however many ticks it had.  Rows follow each other across
    gaps and nights."""
    closes = closing_prices(tick_messages, widths, zone).select("minutes", "token", F.unix_micros("window_start").alias("start"), "close")
    schema = "minutes int, token int, start long, close double, sma20 double, ema12 double, ema26 double, rsi14 double"
    rows = closes.groupBy("minutes", "token").applyInArrow(_indicators, schema)
    return rows.select("minutes", "token", micros_to_ts(F.col("start")).alias("window_start"), "close", "sma20", "ema12", "ema26", "rsi14")


def position_phases(results: DataFrame) -> DataFrame:
    """How long each build-up, covering or unwinding lasted per token and width,
    and how far price and open interest moved in it, from ``oi_analysis`` rows.

    A phase is a run of windows with one label; windows without a result, nights
    included, don't end it."""
    series = ["token", "windowInterval"]
    in_order = Window.partitionBy(*series).orderBy("windowStart")
    turned = ~F.col("oiInterpretation").eqNullSafe(F.lag("oiInterpretation").over(in_order))
    phases = results.withColumn("turned", turned.cast("long")).withColumn("phase", F.sum("turned").over(in_order))
    first, last = (lambda c: F.min_by(c, "windowStart")), (lambda c: F.max_by(c, "windowStart"))
    return phases.groupBy(*series, "phase").agg(
        F.min("windowStart").alias("phase_start"), last("windowEnd").alias("phase_end"), first("oiInterpretation").alias("label"), F.count(F.lit(1)).alias("windows"),
        (last("newOi").cast("long") - first("oldOi").cast("long")).alias("oi_change"), (last("newPrice") - first("oldPrice")).alias("price_change"), last("symbol").alias("symbol"),
    ).drop("phase")
