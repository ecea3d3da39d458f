"""Reports over the contract feed and the contract lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from marketbars.functions.ordering import record_order
from marketbars.functions.symbols import expiry_code, trading_symbol, trading_symbol_compat
from marketbars.operators.latest import CONTRACT_FIELDS, latest_contracts
from marketbars.sources import decode as D


def latest_symbols(symbol_messages: DataFrame) -> DataFrame:
    """Current contract details per token text, the latest record winning."""
    return latest_contracts(D.decode_contracts(symbol_messages)).select(
        "instrument_token", "exchange", "exchange_token", "expiry", "instrument_type", "name", "segment", "strike", "ts"
    )


def expiry_codes(symbol_messages: DataFrame) -> DataFrame:
    cur = latest_symbols(symbol_messages)
    return cur.select("instrument_token", "expiry", expiry_code(F.col("expiry")).alias("expiry_code"))


def trading_symbols(symbol_messages: DataFrame) -> DataFrame:
    cur = latest_symbols(symbol_messages)
    parts = [F.col(c) for c in ("exchange", "name", "expiry", "strike", "instrument_type")]
    return cur.select(
        "instrument_token", trading_symbol(*parts).alias("symbol"), trading_symbol_compat(*parts).alias("symbol_compat")
    )


# Plain decimal text of an integer: optional minus, no leading zero, or "0".
PLAIN_INTEGER_PATTERN = r"^(0|-?[1-9][0-9]*)\z"


def padded_symbol_tokens(symbol_messages: DataFrame) -> DataFrame:
    """Token texts that cannot match any traded token because they are not the
    plain decimal form of a 32-bit integer, with their record counts."""
    recs = D.distinct_records(D.decode_contracts(symbol_messages))
    t = F.col("instrument_token")
    as_long = F.when(F.length(t) <= 11, t.try_cast("long"))
    plain = t.rlike(PLAIN_INTEGER_PATTERN) & as_long.between(-2147483648, 2147483647)
    return (
        recs.where(~F.coalesce(plain, F.lit(False)))
        .groupBy(t.alias("token_text"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def symbol_revisions(symbol_messages: DataFrame) -> DataFrame:
    """How often each contract was republished and how many distinct versions
    of its details appeared (null equal to null, text compared exactly)."""
    recs = D.distinct_records(D.decode_contracts(symbol_messages))
    return recs.groupBy("instrument_token").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.struct(*CONTRACT_FIELDS)).alias("versions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def unmatched_tokens(tick_messages: DataFrame, oi_messages: DataFrame, symbol_messages: DataFrame) -> DataFrame:
    """Traded tokens with no contract details, per feed, with record counts.
    Records are counted per token first, so the join sees one row per token."""
    t = D.distinct_records(D.decode_ticks(tick_messages)).groupBy(F.col("instrument_token").alias("token")).agg(
        F.count(F.lit(1)).alias("records")
    ).withColumn("feed", F.lit("ticks"))
    o = D.distinct_records(D.decode_snapshots(oi_messages)).groupBy("token").agg(
        F.count(F.lit(1)).alias("records")
    ).withColumn("feed", F.lit("oi"))
    known = latest_symbols(symbol_messages).select(F.col("instrument_token").alias("_t"))
    counts = t.unionByName(o)
    out = counts.join(known, F.col("token").cast("string") == F.col("_t"), "left_anti")
    return out.select("feed", "token", "records")


def observed_lookups(results: DataFrame, counts: Observation) -> DataFrame:
    """Counts an enriched job's results, and those without a contract, while
    the job runs.  ``results`` carry the ``_matched`` flag of the enrichment."""
    return results.observe(counts, F.count(F.lit(1)).alias("results"), F.count_if(~F.col("_matched")).alias("unmatched")).drop("_matched")


def symbol_lookup_counts(symbol_messages: DataFrame, observed: dict[str, dict[str, int]]) -> DataFrame:
    """Contract records, and the results and failed lookups observed in each job."""
    jobs = [F.struct(F.lit(job).alias("job"), F.col("symbol_records"), *[F.lit(c[k]).cast("long").alias(k) for k in ("results", "unmatched")]) for job, c in observed.items()]
    return D.distinct_records(D.decode_contracts(symbol_messages)).agg(F.count(F.lit(1)).alias("symbol_records")).select(F.inline(F.array(*jobs)))


def contract_history(symbol_messages: DataFrame) -> DataFrame:
    """Every version of each contract's details with its period of validity.

    A version lasts while consecutive records agree in all details (null equal
    to null).  Replayed copies follow their original and change nothing."""
    recs = D.decode_contracts(symbol_messages).select("instrument_token", "ts", record_order().alias("ord"), F.struct(*CONTRACT_FIELDS).alias("details"))
    in_order = Window.partitionBy("instrument_token").orderBy("ord")
    changed = (F.row_number().over(in_order) == 1) | ~F.col("details").eqNullSafe(F.lag("details").over(in_order))
    versions = recs.withColumn("changed", changed).where("changed")
    return versions.select(
        "instrument_token", F.row_number().over(in_order).alias("version"), F.col("ts").alias("valid_from"), F.lead("ts").over(in_order).alias("valid_to"), "details.*"
    )
