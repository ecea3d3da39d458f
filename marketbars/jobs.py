"""Ready-to-run jobs over a folder holding the three raw feed tables
(``tick_messages``, ``oi_messages``, ``symbol_messages``, as Parquet).

Each function takes ``(spark, folder)`` and returns the job's result as a
DataFrame; jobs that land or publish data write below the session's
``spark.checkpoint.dir`` and return what they wrote.  The functions are thin:
the work lives in ``marketbars.plans`` and ``marketbars.operators``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketbars import config
from marketbars.plans import candles as PC
from marketbars.plans import contracts as PK
from marketbars.plans import daily as PE
from marketbars.plans import deliveries as PD
from marketbars.plans import feed_quality as PQ
from marketbars.plans import indicators as PI
from marketbars.plans import landing as PL
from marketbars.plans import open_interest as PO
from marketbars.plans import options as PP
from marketbars.operators.latest import latest_ticks as _latest_ticks
from marketbars.plans import tables as PT
from marketbars.session import checkpoint_root, interim, interim_removed, job_dir
from marketbars.sources import decode as D
from marketbars.sources import feeds as FS
from marketbars.streaming import jobs as SJ
from marketbars.streaming import live as SL

BACKFILL_DAY = "2026-03-04"


def _feeds(spark: SparkSession, folder: str):
    return FS.ticks(spark, folder), FS.snapshots(spark, folder), FS.contracts(spark, folder)


# Decoding and feed quality -------------------------------------------------

def decode_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per tick of each accepted, distinct tick message."""
    return D.distinct_records(D.decode_ticks(FS.ticks(spark, folder)))


def decode_oi_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return D.distinct_records(D.decode_snapshots(FS.snapshots(spark, folder)))


def decode_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return D.distinct_records(D.decode_contracts(FS.contracts(spark, folder)))


def rejected_feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return PQ.rejected_feed_messages(*_feeds(spark, folder))


def feed_replay_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return PQ.feed_replay_dedup(*_feeds(spark, folder))


def feed_health_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    return PQ.feed_health_by_partition(*_feeds(spark, folder))


def out_of_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    return PQ.out_of_order_messages(*_feeds(spark, folder))


def token_partition_spread(spark: SparkSession, folder: str) -> DataFrame:
    t, o, _ = _feeds(spark, folder)
    return PQ.token_partition_spread(t, o)


def duplicate_map_keys(spark: SparkSession, folder: str) -> DataFrame:
    t, o, _ = _feeds(spark, folder)
    return PQ.duplicate_map_keys(t, o)


def defaulted_values(spark: SparkSession, folder: str) -> DataFrame:
    return PQ.defaulted_values(*_feeds(spark, folder))


# Candles -------------------------------------------------------------------

def ohlc_bars(spark: SparkSession, folder: str) -> DataFrame:
    return PC.ohlc_bars(FS.ticks(spark, folder))


def rolled_up_candles(spark: SparkSession, folder: str) -> DataFrame:
    return PC.rolled_up_candles(FS.ticks(spark, folder))


def hourly_candles(spark: SparkSession, folder: str) -> DataFrame:
    return PC.hourly_candles(FS.ticks(spark, folder))


def candles_local_zone(spark: SparkSession, folder: str) -> DataFrame:
    return PC.candles_local_zone(FS.ticks(spark, folder))


def latest_candle_per_token(spark: SparkSession, folder: str) -> DataFrame:
    return PC.latest_candle_per_token(FS.ticks(spark, folder))


def zero_low_candles(spark: SparkSession, folder: str) -> DataFrame:
    return PC.zero_low_candles(FS.ticks(spark, folder))


def _delivered(spark: SparkSession, folder: str, name: str, results: Callable[..., DataFrame], columns: list[str], *parsed: DataFrame) -> DataFrame:
    """Stores a main job's results, publishes them as token-keyed JSON
    messages, quarantines the messages that could not be decoded, and returns
    the stored rows.  ``results`` takes the ``parsed`` feeds.  The table ``lookups`` has the counts observed on the way."""
    out, counts = job_dir(spark, name, folder), Observation()
    with interim_removed(spark):
        PK.observed_lookups(results(*parsed), counts).write.mode("overwrite").parquet(os.path.join(out, "rows"))
    rejects = reduce(DataFrame.unionByName, [D.rejected(p) for p in parsed]).dropDuplicates(FS.MESSAGE_ID)
    rejects.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    spark.createDataFrame([counts.get]).coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "lookups"))
    rows = spark.read.parquet(os.path.join(out, "rows"))
    PT.publish(PT.to_messages(rows, columns), os.path.join(out, "messages"))
    return rows


def _parsed_ticks_and_contracts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Both feeds parsed and stored, within :func:`interim_removed`."""
    t, _, s = _feeds(spark, folder)
    return interim(D.parse_ticks(t)), interim(D.parse_contracts(s))


def _candles_delivered(spark: SparkSession, folder: str, name: str, compat: bool, ticks: DataFrame, contracts: DataFrame) -> DataFrame:
    return _delivered(spark, folder, name, lambda t, s: PC.price_candles(t, s, compat=compat, keep_match_flag=True), PC.CANDLE_COLUMNS, ticks, contracts)


def _candles(spark: SparkSession, folder: str, name: str, compat: bool) -> DataFrame:
    with interim_removed(spark):
        return _candles_delivered(spark, folder, name, compat, *_parsed_ticks_and_contracts(spark, folder))


def price_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched candles at all widths, stored and published."""
    return _candles(spark, folder, "price_candles", False)


def price_candles_compat(spark: SparkSession, folder: str) -> DataFrame:
    return _candles(spark, folder, "price_candles_compat", True)


def volume_candles(spark: SparkSession, folder: str) -> DataFrame:
    return PC.volume_candles(FS.ticks(spark, folder))


def candle_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return PI.candle_indicators(FS.ticks(spark, folder))


def candles_any_width(spark: SparkSession, folder: str) -> DataFrame:
    t, _, s = _feeds(spark, folder)
    return PC.candles_any_width(t, s, (2, 4, 10, 12, 20))


# Open interest -------------------------------------------------------------

def latest_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return _latest_ticks(D.decode_ticks(FS.ticks(spark, folder)))


def oi_overlay(spark: SparkSession, folder: str) -> DataFrame:
    t, o, _ = _feeds(spark, folder)
    return PO.oi_overlay(o, t)


def snapshots_without_tick(spark: SparkSession, folder: str) -> DataFrame:
    t, o, _ = _feeds(spark, folder)
    return PO.snapshots_without_tick(o, t)


def first_last_oi(spark: SparkSession, folder: str) -> DataFrame:
    t, o, _ = _feeds(spark, folder)
    return PO.first_last_oi(o, t)


def position_labels(spark: SparkSession, folder: str) -> DataFrame:
    t, o, _ = _feeds(spark, folder)
    return PO.position_labels(o, t)


def position_sentiments(spark: SparkSession, folder: str) -> DataFrame:
    t, o, _ = _feeds(spark, folder)
    return PO.position_sentiments(o, t)


def _oi_results(spark: SparkSession, folder: str) -> DataFrame:
    t, o, s = _feeds(spark, folder)
    return PO.oi_analysis(o, t, s)


def _oi_delivered(spark: SparkSession, folder: str, name: str, compat: bool, ticks: DataFrame, contracts: DataFrame) -> DataFrame:
    snapshots = interim(D.parse_snapshots(FS.snapshots(spark, folder)))
    return _delivered(spark, folder, name, lambda t, o, s: PO.oi_analysis(o, t, s, compat=compat, keep_match_flag=True), PO.OI_COLUMNS, ticks, snapshots, contracts)


def _oi_analysis(spark: SparkSession, folder: str, name: str, compat: bool) -> DataFrame:
    with interim_removed(spark):
        return _oi_delivered(spark, folder, name, compat, *_parsed_ticks_and_contracts(spark, folder))


def oi_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Classified open-interest changes at all widths, stored and published."""
    return _oi_analysis(spark, folder, "oi_analysis", False)


def oi_analysis_compat(spark: SparkSession, folder: str) -> DataFrame:
    return _oi_analysis(spark, folder, "oi_analysis_compat", True)


def oi_latest_board(spark: SparkSession, folder: str) -> DataFrame:
    return PO.oi_latest_board(_oi_results(spark, folder))


def oi_change_by_underlying(spark: SparkSession, folder: str) -> DataFrame:
    return PO.oi_change_by_underlying(_oi_results(spark, folder))


def oi_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    return PO.oi_label_counts(_oi_results(spark, folder))


def position_phases(spark: SparkSession, folder: str) -> DataFrame:
    return PI.position_phases(_oi_results(spark, folder))


def option_chain(spark: SparkSession, folder: str) -> DataFrame:
    t, o, s = _feeds(spark, folder)
    return PP.option_chain(o, t, s)


def expiry_max_pain(spark: SparkSession, folder: str) -> DataFrame:
    return PP.expiry_max_pain(option_chain(spark, folder))


def spot_volatility(spark: SparkSession, folder: str) -> DataFrame:
    t, o, s = _feeds(spark, folder)
    return PP.spot_volatility(o, t, s)


def candle_oi_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    t, o, _ = _feeds(spark, folder)
    return PO.candle_oi_price_gap(o, t, 60)


# Contracts -----------------------------------------------------------------

def latest_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return PK.latest_symbols(FS.contracts(spark, folder))


def expiry_codes(spark: SparkSession, folder: str) -> DataFrame:
    return PK.expiry_codes(FS.contracts(spark, folder))


def trading_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return PK.trading_symbols(FS.contracts(spark, folder))


def padded_symbol_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return PK.padded_symbol_tokens(FS.contracts(spark, folder))


def symbol_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return PK.symbol_revisions(FS.contracts(spark, folder))


def contract_history(spark: SparkSession, folder: str) -> DataFrame:
    return PK.contract_history(FS.contracts(spark, folder))


def unmatched_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return PK.unmatched_tokens(*_feeds(spark, folder))


def symbol_lookup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs both main jobs, on ticks and contracts parsed once for both; returns
    what they counted on the way."""
    observed = {}
    with interim_removed(spark):
        parsed = _parsed_ticks_and_contracts(spark, folder)
        for job, deliver in (("price_candles", _candles_delivered), ("oi_analysis", _oi_delivered)):
            deliver(spark, folder, job, False, *parsed)
            observed[job] = spark.read.parquet(os.path.join(job_dir(spark, job, folder), "lookups")).first().asDict()
    return PK.symbol_lookup_counts(FS.contracts(spark, folder), observed)


# Landing, publishing and maintained tables --------------------------------

def _land(spark: SparkSession, folder: str, feed: str, name: str) -> DataFrame:
    out = job_dir(spark, name, folder)
    table, quarantine = os.path.join(out, "records"), os.path.join(out, "quarantine")
    read = {"ticks": FS.ticks, "oi": FS.snapshots, "symbols": FS.contracts}[feed]
    PL.land_feed(read(spark, folder), feed, table, quarantine)
    return PL.read_landed(spark, table)


def land_tick_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Land the tick feed as a typed table partitioned by local trade date,
    with a quarantine of rejected messages; returns the landed records."""
    return _land(spark, folder, "ticks", "land_tick_feed")


def land_oi_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _land(spark, folder, "oi", "land_oi_feed")


def resumed_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Lands the feeds in one run per delivered batch; returns what each took."""
    t, o, s = _feeds(spark, folder)
    feeds = {"ticks": (config.TICK_TOPIC, t), "oi": (config.OI_TOPIC, o), "symbols": (config.SYMBOL_TOPIC, s)}
    return PL.land_deliveries(spark, feeds, _deliveries(spark, folder), job_dir(spark, "resumed_landing", folder))


def land_symbol_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _land(spark, folder, "symbols", "land_symbol_feed")


def publish_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every candle as a token-keyed JSON message; returns them."""
    target = os.path.join(job_dir(spark, "publish_candles", folder), "messages")
    t, _, s = _feeds(spark, folder)
    PT.publish(PT.to_messages(PC.price_candles(t, s), PC.CANDLE_COLUMNS), target)
    return spark.read.parquet(target)


def publish_oi_results(spark: SparkSession, folder: str) -> DataFrame:
    target = os.path.join(job_dir(spark, "publish_oi_results", folder), "messages")
    PT.publish(PT.to_messages(_oi_results(spark, folder), PO.OI_COLUMNS), target)
    return spark.read.parquet(target)


def candles_day_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute one local day of candles and replace that day in the candle
    table; returns the day as stored."""
    t, _, s = _feeds(spark, folder)
    table = os.path.join(job_dir(spark, "candles_day_backfill", folder), "candles")
    PT.backfill_day(PT.candles_for_day(t, s, BACKFILL_DAY), table, BACKFILL_DAY)
    return spark.read.parquet(table).where(F.col("day") == BACKFILL_DAY).drop("day")


def oi_day_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute one local day of open-interest results and replace that day.
    Of earlier days only the day-end table of ticks is read, once it has them."""
    t, o, s = _feeds(spark, folder)
    out = job_dir(spark, "oi_day_backfill", folder)
    table = os.path.join(out, "oi_results")
    earlier = PE.last_ticks_before(PE.keep_days(t, os.path.join(out, "day_ticks"), PE.day_ticks, before=BACKFILL_DAY), BACKFILL_DAY)
    with interim_removed(spark):
        PT.backfill_day(PT.oi_for_day(o, t, s, BACKFILL_DAY, earlier=earlier), table, BACKFILL_DAY)
    return spark.read.parquet(table).where(F.col("day") == BACKFILL_DAY).drop("day")


def end_of_day_report(spark: SparkSession, folder: str) -> DataFrame:
    """Brings the day-end tables up to date and writes the report by day; a
    rerun replaces the days it covers."""
    t, o, s = _feeds(spark, folder)
    out = job_dir(spark, "end_of_day_report", folder)
    ticks, interest = (PE.keep_days(m, os.path.join(out, name), summary) for m, name, summary in ((t, "day_ticks", PE.day_ticks), (o, "day_interest", PE.day_interest)))
    PT.overwrite_partitions(PE.end_of_day_report(ticks, interest, s), os.path.join(out, "report"), "trade_date")
    rejects = reduce(DataFrame.unionByName, [D.rejected(p) for p in (D.parse_ticks(t), D.parse_snapshots(o), D.parse_contracts(s))])
    rejects.dropDuplicates(FS.MESSAGE_ID).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "report")).select(*PE.REPORT_COLUMNS)


def symbol_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the contract feed to the maintained contracts table one local
    publication day at a time, in order; returns the table."""
    checkpoint_root(spark)
    table = os.path.join(job_dir(spark, "symbol_table_upsert", folder), "contracts")
    msgs = FS.contracts(spark, folder)
    days = sorted(r[0] for r in msgs.select(F.to_date(F.from_utc_timestamp("timestamp", config.DEFAULT_ZONE)).alias("d")).distinct().collect())
    for d in days:
        start, end = PT.day_bounds(d.isoformat(), config.DEFAULT_ZONE)
        batch = msgs.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
        PT.upsert_contracts(spark, table, batch)
    return PT.read_contracts_table(spark, table)


# Streams (run until the stored feeds are drained) ---------------------------

def _src(folder: str, feed: str) -> str:
    return FS.feed_path(folder, feed)


def land_tick_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return SJ.landed_stream_table(spark, _src(folder, config.TICK_FEED), "ticks", job_dir(spark, "land_tick_feed_stream", folder))


def land_oi_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return SJ.landed_stream_table(spark, _src(folder, config.OI_FEED), "oi", job_dir(spark, "land_oi_feed_stream", folder))


def latest_ticks_stream(spark: SparkSession, folder: str) -> DataFrame:
    return SJ.latest_ticks_stream(spark, _src(folder, config.TICK_FEED), job_dir(spark, "latest_ticks_stream", folder))


def symbol_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    return SJ.symbol_log_stream(spark, _src(folder, config.SYMBOL_FEED), job_dir(spark, "symbol_log_stream", folder))


def price_candles_stream(spark: SparkSession, folder: str) -> DataFrame:
    return SJ.price_candles_stream(
        spark, _src(folder, config.TICK_FEED), _src(folder, config.SYMBOL_FEED), job_dir(spark, "price_candles_stream", folder)
    )


def oi_analysis_stream(spark: SparkSession, folder: str) -> DataFrame:
    return SJ.oi_analysis_stream(
        spark, _src(folder, config.OI_FEED), _src(folder, config.TICK_FEED), _src(folder, config.SYMBOL_FEED),
        job_dir(spark, "oi_analysis_stream", folder),
    )


def oi_overlay_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots priced from the latest tick held in streaming state."""
    work = job_dir(spark, "oi_overlay_stream", folder)
    priced = SJ.priced_snapshots_stream(spark, _src(folder, config.OI_FEED), _src(folder, config.TICK_FEED), work)
    return priced.select("partition", "offset", "pos", "ts", "token", "oi", "price", "volume", "matched")


def _in_two_runs(spark: SparkSession, folder: str, name: str, feeds: tuple[str, ...], run: Callable[..., DataFrame]) -> DataFrame:
    """Runs a streaming job over the first half of the feeds' time, stops it
    with windows open, delivers the rest and starts it again from its
    checkpoint.  Each call works in a folder of its own."""
    work = os.path.join(job_dir(spark, name, folder), uuid.uuid4().hex)
    read = {feed: FS.read_feed(spark, _src(folder, feed)) for feed in feeds}
    first, last = read[config.TICK_FEED].agg(F.min("timestamp"), F.max("timestamp")).first()
    half = F.lit(first + (last - first) / 2)
    # Contracts are all there from the start, as results take the details known
    # when their window closes.
    early = {feed: F.lit(True) if feed == config.SYMBOL_FEED else F.col("timestamp") < half for feed in feeds}
    for now in (early, {feed: ~e for feed, e in early.items()}):
        for feed, messages in read.items():
            messages.where(now[feed]).write.mode("append").parquet(os.path.join(work, "feeds", feed))
        result = run(spark, *[os.path.join(work, "feeds", feed) for feed in feeds], os.path.join(work, "job"))
    return result


def price_candles_stream_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming candle job, stopped with windows open and resumed."""
    return _in_two_runs(spark, folder, "price_candles_stream_restart", (config.TICK_FEED, config.SYMBOL_FEED), SJ.price_candles_stream)


def oi_analysis_stream_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming open-interest job, stopped with windows open and resumed."""
    feeds = (config.OI_FEED, config.TICK_FEED, config.SYMBOL_FEED)
    return _in_two_runs(spark, folder, "oi_analysis_stream_restart", feeds, SJ.oi_analysis_stream)


# Services that follow the log of deliveries --------------------------------

def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(_src(folder, config.DELIVERY_LOG))


def _served(spark: SparkSession, folder: str, name: str, service: Callable[..., object], table: str = "results") -> DataFrame:
    """Runs a service over all logged deliveries; returns what it wrote."""
    t, o, _ = _feeds(spark, folder)
    work = job_dir(spark, name, folder)
    service(FS.delivered_stream(spark, SJ.stream_path(_src(folder, config.DELIVERY_LOG)), t, o), work, available_now=True)
    return SL.read_results(spark, work, table)


def live_price_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Candles as a running service publishes them, late messages and all."""
    return _served(spark, folder, "live_price_candles", SL.live_candles)


def live_oi_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Open-interest results as a running service publishes them."""
    return _served(spark, folder, "live_oi_analysis", SL.live_open_interest)


def oi_overlay_stream_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots priced on delivery, beside their price from the whole feed."""
    priced = _served(spark, folder, "oi_overlay_stream_batches", SL.live_prices, "priced")
    key = ["partition", "offset", "pos"]
    return SL.first_prices(priced).join(oi_overlay(spark, folder).select(*key, F.col("price").alias("overlay_price")), key)


def candle_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Candles that late ticks left wrong or missing in the live results,
    published in their corrected form."""
    t, _, s = _feeds(spark, folder)
    out = job_dir(spark, "candle_corrections", folder)
    PD.candle_corrections(t, s, _deliveries(spark, folder)).write.mode("overwrite").parquet(os.path.join(out, "rows"))
    rows = spark.read.parquet(os.path.join(out, "rows"))
    PT.publish(PT.to_messages(rows, PC.CANDLE_COLUMNS), os.path.join(out, "messages"))
    return rows.select("token", "windowInterval", "window_start", "status", "open", "high", "low", "close", "missed_ticks")


def grace_dropped_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks that came too late for a window of the live candle job."""
    return PD.dropped_ticks(FS.ticks(spark, folder), _deliveries(spark, folder))


def partition_clock_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks that the live candle job drops though their own partition was in time."""
    return PD.partition_clock_ticks(FS.ticks(spark, folder), _deliveries(spark, folder))
