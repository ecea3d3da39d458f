"""Latest-value tables: the last record per key in record order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.ordering import record_order


def tick_points(ticks: DataFrame, *more: str) -> DataFrame:
    """Decoded ticks reduced to what bars and lookups use, and ``more``."""
    return ticks.select(
        F.col("instrument_token").alias("token"),
        "ts",
        record_order().alias("ord"),
        F.col("last_price").alias("price"),
        F.col("volume_traded").alias("volume"),
        *more,
    )


def latest_ticks(ticks: DataFrame) -> DataFrame:
    """Last tick per token: ``token, ts, last_price, volume_traded``.

    Hash aggregation with a partial step; replayed copies are harmless since
    the last record of a token is the same whichever copy is seen."""
    p = tick_points(ticks)
    return p.groupBy("token").agg(
        F.max_by("ts", "ord").alias("ts"),
        F.max_by("price", "ord").alias("last_price"),
        F.max_by("volume", "ord").alias("volume_traded"),
    )


CONTRACT_FIELDS = [
    "exchange", "exchange_token", "expiry", "instrument_type", "name", "segment", "strike",
]


def latest_contracts(contracts: DataFrame) -> DataFrame:
    """Current record per contract token text (compared exactly), with the
    message timestamp it came in.  A token left out of a later list keeps its
    last record: nothing is ever deleted."""
    o = record_order()
    recs = contracts.select("instrument_token", "ts", o.alias("ord"), *CONTRACT_FIELDS)
    latest = recs.groupBy("instrument_token").agg(
        F.max_by(F.struct(*CONTRACT_FIELDS, "ts"), "ord").alias("r")
    )
    return latest.select("instrument_token", *[F.col("r")[c].alias(c) for c in CONTRACT_FIELDS], F.col("r.ts").alias("ts"))
