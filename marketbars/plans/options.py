"""Option chains and what they say about an expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars import config
from marketbars.functions.ordering import record_order
from marketbars.functions.symbols import expiry_code
from marketbars.functions.windows import micros_to_ts, window_start_micros
from marketbars.operators.latest import latest_contracts, tick_points
from marketbars.operators.overlay import overlay_latest_tick
from marketbars.plans.indicators import closing_prices
from marketbars.sources import decode as D

SIDES = {"call": "CE", "put": "PE"}
UNDERLYINGS = ["EQ", "IDX"]  # types of the contracts that have a spot price


def option_chain(oi_messages: DataFrame, tick_messages: DataFrame, symbol_messages: DataFrame) -> DataFrame:
    """Calls and puts side by side per underlying, expiry and strike.

    Each contract shows its last snapshot, priced from the latest tick at or
    before it; where contracts share a place, the later snapshot counts."""
    fields = ["ts", "oi", "volume", F.col("last_price").alias("price"), F.col("greeks_with_iv.iv").alias("iv")]
    snapshots = D.decode_snapshots(oi_messages).select("token", record_order().alias("ord"), *fields)
    last = snapshots.groupBy("token").agg(*[F.max_by(c, "ord").alias(c) for c in ("ts", "oi", "volume", "price", "iv")], F.max("ord").alias("ord"))
    priced = overlay_latest_tick(last, tick_points(D.decode_ticks(tick_messages)))
    options = latest_contracts(D.decode_contracts(symbol_messages)).where(F.col("instrument_type").isin(*SIDES.values())).select(
        "instrument_token", "name", "strike", "instrument_type", expiry_code(F.col("expiry")).alias("expiry_code")
    )
    held = options.join(priced, F.col("instrument_token") == F.col("token").cast("string"))
    values = []
    for side, kind in SIDES.items():
        at = F.when(F.col("instrument_type") == kind, F.col("ord"))
        values += [F.max_by(c, at).alias(f"{side}_{c}") for c in ("token", "oi", "volume", "price", "iv")]
    return held.groupBy("name", "expiry_code", "strike").agg(*values)


def expiry_max_pain(chain: DataFrame) -> DataFrame:
    """Per underlying and expiry: the strike at which option holders would be
    paid least, and the put-call ratio of open interest.

    The payout at every strike follows from running sums over the strikes, so
    no pairs of strikes are formed."""
    group = ["name", "expiry_code"]
    below = Window.partitionBy(*group).orderBy("strike").rowsBetween(Window.unboundedPreceding, -1)
    above = Window.partitionBy(*group).orderBy("strike").rowsBetween(1, Window.unboundedFollowing)
    whole = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(20,0)")
    calls, puts, strike = whole(F.col("call_oi")), whole(F.col("put_oi")), whole(F.col("strike"))
    total = lambda c, w: F.coalesce(F.sum(c.cast("decimal(28,0)")).over(w), F.lit(0)).cast("decimal(38,0)")
    at_strike = chain.select(
        *group, "strike", "call_oi", "put_oi",
        total(calls, below).alias("c"), total((calls * strike), below).alias("cs"), total(puts, above).alias("p"), total((puts * strike), above).alias("ps"),
    )
    price = F.col("strike").cast("decimal(10,0)")
    payout = ((F.col("c").cast("decimal(27,0)") - F.col("p").cast("decimal(27,0)")) * price).cast("decimal(38,0)") - F.col("cs") + F.col("ps")
    least = at_strike.withColumn("payout", payout.cast("decimal(38,0)")).groupBy(*group).agg(
        F.min(F.struct("payout", "strike")).alias("least"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("call_oi", "put_oi")],
    )
    ratio = F.when(F.col("call_oi") != 0, F.col("put_oi") / F.col("call_oi"))
    return least.select(*group, F.col("least.strike").alias("max_pain"), "least.payout", "call_oi", "put_oi", ratio.alias("put_call_ratio"))


def spot_volatility(oi_messages: DataFrame, tick_messages: DataFrame, symbol_messages: DataFrame, zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """Per underlying, expiry and hour: the spot price, the strike nearest to it
    that has both a call and a put, and their prices and implied volatilities.

    Ticks and snapshots are reduced to each token's last of the hour before they
    meet contracts.  Contracts share an underlying if their names agree but for
    case and surrounding spaces."""
    contracts = latest_contracts(D.decode_contracts(symbol_messages)).where(F.col("name").isNotNull()).select(
        "instrument_token", F.upper(F.trim("name")).alias("name"), "strike", "instrument_type", expiry_code(F.col("expiry")).alias("expiry_code")
    )
    own = F.col("token").cast("string") == F.col("instrument_token")
    spots = closing_prices(tick_messages, (60,), zone).join(contracts.where(F.col("instrument_type").isin(UNDERLYINGS)), own)
    spots = spots.groupBy("name", "window_start").agg(F.max_by("close", "last_ord").alias("spot"))

    hour = micros_to_ts(window_start_micros(F.col("ts"), 60, zone)).alias("window_start")
    held = ["ts", "volume", "price", "iv"]
    snapshots = D.decode_snapshots(oi_messages).select("token", hour, record_order().alias("ord"), "ts", "volume", F.col("last_price").alias("price"), F.col("greeks_with_iv.iv").alias("iv"))
    last = snapshots.groupBy("token", "window_start").agg(*[F.max_by(c, "ord").alias(c) for c in held], F.max("ord").alias("last_ord")).withColumnRenamed("last_ord", "ord")
    options = contracts.where(F.col("instrument_type").isin(*SIDES.values()) & (F.col("expiry_code") != ""))
    priced = overlay_latest_tick(last, tick_points(D.decode_ticks(tick_messages))).join(options, own)
    at = {side: F.when(F.col("instrument_type") == kind, F.col("ord")) for side, kind in SIDES.items()}
    values = [F.max_by(c, at[side]).alias(f"{side}_{c}") for c in ("price", "iv") for side in SIDES]
    strikes = priced.groupBy("name", "expiry_code", "window_start", "strike").agg(*values).where("call_price is not null and put_price is not null")

    found = ["strike", "spot", "call_price", "put_price", "call_iv", "put_iv"]
    distance = F.abs(F.col("strike") - F.col("spot")).alias("distance")
    nearest = strikes.join(spots, ["name", "window_start"]).groupBy("name", "expiry_code", "window_start").agg(F.min(F.struct(distance, *found)).alias("at"))
    return nearest.select(
        "name", "expiry_code", "window_start", "at.spot", "at.strike", "at.call_price", "at.put_price",
        (F.col("at.call_price") + F.col("at.put_price")).alias("straddle"), "at.call_iv", "at.put_iv",
    )
