"""The jobs as streams: landing, candles, open interest, latest ticks and the
contract log.

Each takes its feeds as folders of Parquet files or as streaming DataFrames,
and either drains them and returns the results, or runs on with
``available_now=False`` and returns its queries.  The windowed jobs are the
services of ``streaming.live`` with one feed per source.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.functions.ordering import ORDER_TYPE
from marketbars.operators.latest import latest_contracts, tick_points
from marketbars.plans.candles import CANDLE_COLUMNS
from marketbars.plans.open_interest import OI_COLUMNS
from marketbars.plans.landing import FEEDS, land_feed, read_landed
from marketbars.plans.tables import CONTRACT_TABLE_COLUMNS, make_folder, path_exists
from marketbars.sources import decode as D
from marketbars.sources.feeds import ENVELOPE_SCHEMA
from marketbars.streaming import live


def stream_path(path: str) -> str:
    """A file stream reads a folder; a single stored file is read through a
    glob that matches only itself."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_source(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """A feed to follow: a folder of Parquet files, or any streaming DataFrame
    with the envelope columns, such as one from ``read_kafka``."""
    return spark.readStream.schema(ENVELOPE_SCHEMA).parquet(stream_path(source)) if isinstance(source, str) else source


def together(spark: SparkSession, **sources: str | DataFrame) -> DataFrame:
    """Several feeds as one stream, told apart by ``feed``."""
    return reduce(DataFrame.unionByName, [read_source(spark, s).withColumn("feed", F.lit(feed)) for feed, s in sources.items()])


def land_feed_stream(
    spark: SparkSession, source: str | DataFrame, feed: str, table: str, quarantine: str, checkpoint: str, available_now: bool = True
):
    """Lands a raw feed continuously, as ``land_feed`` lands a stored one: only
    messages that the tables lack are added, so copies and repeated
    micro-batches change nothing, and no message ids are held in state."""
    def take(arrived: DataFrame, _: int) -> None:
        land_feed(arrived, feed, table, quarantine)

    writer = read_source(spark, source).writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    return live.started(writer, available_now)


def landed_stream_table(spark: SparkSession, source: str | DataFrame, feed: str, work: str) -> DataFrame:
    """Lands one feed by stream until drained; returns the landed records."""
    table = os.path.join(work, feed)
    land_feed_stream(spark, source, feed, table, f"{table}_quarantine", f"{table}_progress")
    make_folder(spark, table)
    records = FEEDS[feed][1](spark.createDataFrame([], ENVELOPE_SCHEMA)).schema
    return read_landed(spark, table, schema=T.StructType([*records.fields, T.StructField("trade_date", T.StringType()), T.StructField("run", T.LongType())]))


def symbol_log_stream(spark: SparkSession, symbol_source: str | DataFrame, work: str) -> DataFrame:
    """Appends contracts to a log as they arrive; returns the current ones."""
    return latest_contracts(landed_stream_table(spark, symbol_source, "symbols", work)).select(*CONTRACT_TABLE_COLUMNS)


def price_candles_stream(
    spark: SparkSession, tick_source: str | DataFrame, symbol_source: str | DataFrame, work: str, available_now: bool = True, **options
) -> DataFrame | list:
    """The candle job as a stream; ``options`` are those of ``live_candles``."""
    query = live.live_candles(together(spark, symbols=symbol_source, ticks=tick_source), work, available_now=available_now, **options)
    return live.read_results(spark, work).select(*CANDLE_COLUMNS) if available_now else [query]


def oi_analysis_stream(
    spark: SparkSession, oi_source: str | DataFrame, tick_source: str | DataFrame, symbol_source: str | DataFrame, work: str,
    available_now: bool = True, **options,
) -> DataFrame | list:
    """The open-interest job as a stream; ``options`` as in ``live_open_interest``."""
    feeds = together(spark, symbols=symbol_source, ticks=tick_source, oi=oi_source)
    query = live.live_open_interest(feeds, work, available_now=available_now, **options)
    return live.read_results(spark, work).select(*OI_COLUMNS) if available_now else [query]


def priced_snapshots_stream(spark: SparkSession, oi_source: str | DataFrame, tick_source: str | DataFrame, work: str) -> DataFrame:
    """Snapshots priced as they arrive, each as first delivered."""
    live.live_prices(together(spark, ticks=tick_source, oi=oi_source), work, available_now=True)
    return live.first_prices(live.read_results(spark, work, "priced"))


LATEST = {"ts": "timestamp", "price": "double", "volume": "int"}


def latest_ticks_stream(spark: SparkSession, tick_source: str | DataFrame, work: str, available_now: bool = True) -> DataFrame | list:
    """Keeps the latest tick of every token in Spark's own streaming state.

    A micro-batch writes the tokens that it changes, and Spark removes outdated
    files.  ``read_latest_ticks`` reads the table at any time."""
    points = tick_points(D.decode_ticks(read_source(spark, tick_source)))
    latest = points.groupBy("token").agg(*[F.max_by(c, "ord").alias(c) for c in LATEST])
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        writer = latest.writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{work}/latest_ticks")
        query = live.started(writer, available_now)
    finally:
        spark.conf.set(setting, before)
    return read_latest_ticks(spark, work) if available_now else [query]


def read_latest_ticks(spark: SparkSession, work: str) -> DataFrame:
    """``token, ts, last_price, volume_traded`` as of the last micro-batch."""
    if path_exists(spark, f"{work}/latest_ticks/state/0/0"):
        state = spark.read.format("statestore").load(f"{work}/latest_ticks")
        # For each value the state has the value and the order key it was chosen by.
        held = F.col("value").cast("struct<" + ",".join(f"{c}: {kind}, {c}_ord: {ORDER_TYPE}" for c, kind in LATEST.items()) + ">")
        rows = state.select(F.col("key.token").alias("token"), held.alias("held"))
    else:
        rows = spark.createDataFrame([], "token int, held struct<ts: timestamp, price: double, volume: int>")
    return rows.select("token", "held.ts", F.col("held.price").alias("last_price"), F.col("held.volume").alias("volume_traded"))
