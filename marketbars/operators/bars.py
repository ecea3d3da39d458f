"""Windowed bars: first, last, lowest and highest value per token and window.

Bars for several widths share one pass over the records: records are first
folded into bars of the greatest common width (one minute for the default
widths), and those are rolled up into every wider width in a second, much
smaller aggregation.  Each base bar carries the order keys of its first and
last record, so the roll-up picks first and last values in record order
exactly as a direct aggregation would.

Both aggregations are hash aggregates with a map-side partial step: a token
with a large share of the records is folded locally in every map task before
anything is shuffled, so a hot token costs no more shuffle than any other.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.windows import (
    MICROS_PER_MINUTE,
    micros_to_ts,
    validate_widths,
    window_start_micros,
)


@dataclass(frozen=True)
class BarSpec:
    """Columns a bar keeps: values of its first and last record (in record
    order), minima, maxima and sums.  Output names map to input columns."""

    first: dict[str, str] = field(default_factory=dict)
    last: dict[str, str] = field(default_factory=dict)
    low: dict[str, str] = field(default_factory=dict)
    high: dict[str, str] = field(default_factory=dict)
    total: dict[str, str] = field(default_factory=dict)

    @property
    def outputs(self) -> list[str]:
        return [*self.first, *self.last, *self.low, *self.high, *self.total]


# Price candle: open and close by record order, high and low by value.
CANDLE = BarSpec(first={"open": "price"}, last={"close": "price"}, low={"low": "price"}, high={"high": "price"})

# Open-interest window: first and last snapshot's OI and price, last volume.
FIRST_LAST_OI = BarSpec(
    first={"old_oi": "oi", "old_price": "price"},
    last={"new_oi": "oi", "new_price": "price", "volume": "volume"},
)


def _base_aggs(spec: BarSpec) -> list[Column]:
    o = F.col("ord")
    return [
        F.min(o).alias("first_ord"),
        F.max(o).alias("last_ord"),
        *[F.min_by(F.col(src), o).alias(out) for out, src in spec.first.items()],
        *[F.max_by(F.col(src), o).alias(out) for out, src in spec.last.items()],
        *[F.min(F.col(src)).alias(out) for out, src in spec.low.items()],
        *[F.max(F.col(src)).alias(out) for out, src in spec.high.items()],
        *[F.sum(F.col(src)).alias(out) for out, src in spec.total.items()],
    ]


def roll_up_aggs(spec: BarSpec, start: str | None = None) -> list[Column]:
    """Aggregates that combine bars.  Bars that never share a window can be put
    in order by their ``start``, a long, which is cheaper than by order keys."""
    fo, lo = (F.col(start or c) for c in ("first_ord", "last_ord"))
    return [
        F.min("first_ord").alias("first_ord"),
        F.max("last_ord").alias("last_ord"),
        *[F.min_by(F.col(out), fo).alias(out) for out in spec.first],
        *[F.max_by(F.col(out), lo).alias(out) for out in spec.last],
        *[F.min(F.col(out)).alias(out) for out in spec.low],
        *[F.max(F.col(out)).alias(out) for out in spec.high],
        *[F.sum(F.col(out)).alias(out) for out in spec.total],
    ]


def finish(bars: DataFrame, spec: BarSpec, *more: str) -> DataFrame:
    """Aggregated bars with their windows' bounds as instants."""
    start = F.col("start_us")
    end = start + F.col("minutes").cast("long") * F.lit(MICROS_PER_MINUTE)
    return bars.select(
        *more,
        F.col("minutes").cast("int").alias("minutes"),
        "token",
        micros_to_ts(start).alias("window_start"),
        micros_to_ts(end).alias("window_end"),
        *spec.outputs,
        "first_ord",
        "last_ord",
    )


def base_bars(points: DataFrame, minutes: int, zone: str, spec: BarSpec, *apart: str) -> DataFrame:
    """Bars of one width straight from records ``token, ts, ord, <values>``,
    kept apart by the values of further columns if any are named."""
    validate_widths([minutes], zone)
    keyed = points.withColumn("start_us", window_start_micros(F.col("ts"), minutes, zone))
    bars = keyed.groupBy("token", "start_us", *apart).agg(*_base_aggs(spec)).withColumn("minutes", F.lit(minutes))
    return finish(bars, spec, *apart)


def roll_up(bars: DataFrame, widths, zone: str, spec: BarSpec) -> DataFrame:
    """Wider bars from finished narrower ones (``base_bars`` output).

    Every target width must be a multiple of the bars' width; the zone must be
    the one the bars were aligned with.  Bars kept apart by further columns
    still have these, and then count together."""
    return roll_up_zones(bars, [(zone, w) for w in validate_widths(widths, zone)], spec).drop("zone")


def roll_up_zones(bars: DataFrame, zone_widths, spec: BarSpec) -> DataFrame:
    """Wider bars for several pairs of zone and width at once, told apart by
    ``zone``.  The bars' own windows must nest in all of them."""
    start = F.col("window_start")
    per_width = F.explode(
        F.array(
            *[
                F.struct(F.lit(z).alias("zone"), F.lit(w).alias("minutes"), window_start_micros(start, w, z).alias("start_us"))
                for z, w in zone_widths
            ]
        )
    )
    apart = set(bars.columns) - {"minutes", "token", "window_start", "window_end", *spec.outputs, "first_ord", "last_ord"}
    expanded = bars.select("token", per_width.alias("w"), *spec.outputs, "first_ord", "last_ord", F.unix_micros(start).alias("bar_us")).select(
        "token", "w.zone", "w.minutes", "w.start_us", *spec.outputs, "first_ord", "last_ord", "bar_us"
    )
    rolled = expanded.groupBy("zone", "minutes", "token", "start_us").agg(*roll_up_aggs(spec, None if apart else "bar_us"))
    return finish(rolled, spec, "zone")


def multi_width_bars(points: DataFrame, widths, zone: str, spec: BarSpec) -> DataFrame:
    """Bars at every width in ``widths``: one aggregation over the records at
    the widths' greatest common divisor, then one roll-up for the rest."""
    widths = validate_widths(widths, zone)
    base_width = reduce(gcd, widths)
    base = base_bars(points, base_width, zone, spec)
    if widths == (base_width,):
        return base
    # Every width, the base one included, comes out of the one roll-up: the
    # base bars then have a single consumer, so the records are read and
    # decoded once (a union of the base bars with their own roll-up would
    # plan the whole input twice).
    return roll_up(base, widths, zone, spec)


def drop_order(bars: DataFrame) -> DataFrame:
    return bars.drop("first_ord", "last_ord")
