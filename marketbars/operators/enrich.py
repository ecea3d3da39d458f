"""Enrichment of results with current contract details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars import config
from marketbars.functions.symbols import trading_symbol, trading_symbol_compat


def sized_broadcast(small: DataFrame, max_bytes: int = config.BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``small``, a table of texts and numbers, for broadcast only after
    adding up its bytes: one within ``max_bytes`` is shipped to every executor,
    a larger one is left to a shuffle join (and to adaptive execution, which may
    still broadcast it when its materialised size turns out small)."""
    # A row takes 8 bytes for nulls and 8 a column, and pads each text to a multiple of 8.
    texts = [F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0)).cast("long") for name in small.columns]
    held = small.agg(F.sum(sum(texts, F.lit(16 * (len(texts) + 1))))).first()[0] or 0
    return F.broadcast(small) if held <= max_bytes else small


def with_contracts(results: DataFrame, current: DataFrame, compat: bool = False, broadcast_max_bytes: int = config.BROADCAST_MAX_BYTES) -> DataFrame:
    """Left join of results (with an int ``token``) to current contracts by
    token text.  Adds ``exchange, expiry, instrumentType, name, strike,
    symbol``: copied from a matched contract (its nulls stay null), or '' and
    strike 0 when no contract matches.  ``_matched`` tells which.

    Contracts may come in versions, each holding from batch ``since`` until
    before batch ``until``; a result then takes the one of its own ``batch``."""
    versions = [F.col(c).alias(f"_{c}") for c in ("since", "until") if c in current.columns]
    # Symbols are put together once for each contract, not for each result.
    symbol = (trading_symbol_compat if compat else trading_symbol)(*[F.col(c) for c in ("exchange", "name", "expiry", "strike", "instrument_type")])
    c = current.select(
        F.col("instrument_token").alias("_ctoken"),
        F.col("exchange").alias("_exchange"),
        F.col("expiry").alias("_expiry"),
        F.col("instrument_type").alias("_itype"),
        F.col("name").alias("_name"),
        F.col("strike").alias("_strike"),
        symbol.alias("_symbol"),
        *versions,
    )
    c = sized_broadcast(c, broadcast_max_bytes)
    same = F.col("token").cast("string") == F.col("_ctoken")
    if versions:
        same &= (F.col("batch") >= F.col("_since")) & (F.col("_until").isNull() | (F.col("batch") < F.col("_until")))
    joined = results.join(c, same, "left")
    matched = F.col("_ctoken").isNotNull()

    def pick(col: Column, default) -> Column:
        return F.when(matched, col).otherwise(F.lit(default))

    return joined.select(
        *results.columns,
        pick(F.col("_exchange"), "").alias("exchange"),
        pick(F.col("_expiry"), "").alias("expiry"),
        pick(F.col("_itype"), "").alias("instrumentType"),
        pick(F.col("_name"), "").alias("name"),
        pick(F.col("_strike"), 0).cast("int").alias("strike"),
        pick(F.col("_symbol"), "").alias("symbol"),
        matched.alias("_matched"),
    )
