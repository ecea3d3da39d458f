"""Jobs that write tables: publishing results as token-keyed JSON messages,
day backfills and the maintained contracts table.

Every write is idempotent: a rerun over the same input leaves the same table.
A backfill replaces the one day it computes (dynamic partition overwrite).
"""

from __future__ import annotations

import datetime as dt
import os
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars import config
from marketbars.operators.latest import CONTRACT_FIELDS
from marketbars.functions.ordering import record_order
from marketbars.plans import candles as PC
from marketbars.plans import open_interest as PO
from marketbars.sources import decode as D


def overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def to_messages(results: DataFrame, columns: list[str]) -> DataFrame:
    """Token-keyed JSON messages: ``key`` the token as decimal text, ``value``
    an object of the given columns in order, with nulls written."""
    value = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return results.select(F.col("token").cast("string").alias("key"), value.alias("value"))


FILES = ("parquet", "json", "orc", "csv", "text")


def publish(
    messages: DataFrame, target: str, sink_format: str = "parquet", options: dict | None = None
) -> None:
    """Write messages to the folder ``target`` (replaced on rerun) or, with
    ``sink_format='kafka'`` and a ``topic`` option, to a broker topic; then
    ``target`` keeps note of what was sent."""
    if sink_format not in FILES:
        send_once(messages, target, sink_format, options or {})
        return
    messages.write.mode("overwrite").format(sink_format).options(**(options or {})).save(target)


def send_once(messages: DataFrame, notes: str, sink_format: str, options: dict) -> None:
    """Send messages to a sink that cannot take them back.

    Notes from before and after sending tell a retry what became of the try
    before it.  What has gone out for certain is not sent again; what may have
    gone out goes with a header ``repeat``, so that consumers can tell."""
    spark = messages.sparkSession
    if path_exists(spark, f"{notes}/sent"):
        return
    if path_exists(spark, f"{notes}/begun"):
        mark = F.struct(F.lit("repeat").alias("key"), F.lit("true").cast("binary").alias("value"))
        messages = messages.withColumn("headers", F.array(mark))
    make_folder(spark, f"{notes}/begun")
    messages.write.mode("append").format(sink_format).options(**options).save()
    make_folder(spark, f"{notes}/sent")


def day_bounds(day: str, zone: str) -> tuple[dt.datetime, dt.datetime]:
    """UTC instants of the start of local day ``day`` and of the next day."""
    d = dt.date.fromisoformat(day)
    tz = ZoneInfo(zone)
    start = dt.datetime(d.year, d.month, d.day, tzinfo=tz)
    end = start + dt.timedelta(days=1)
    end = dt.datetime(end.year, end.month, end.day, tzinfo=tz)
    return start.astimezone(dt.timezone.utc), end.astimezone(dt.timezone.utc)


def candles_for_day(
    tick_messages: DataFrame, symbol_messages: DataFrame, day: str, zone: str = config.DEFAULT_ZONE, widths=config.CANDLE_WIDTHS
) -> DataFrame:
    """Candles whose window starts on local day ``day``.  Windows never cross
    a local midnight, so only that day's ticks are read (a filter Spark pushes
    into the scan); contracts come from the whole feed."""
    start, end = day_bounds(day, zone)
    ticks = tick_messages.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    out = PC.price_candles(ticks, symbol_messages, widths, zone)
    return out.where(F.col("window_start").startswith(day))


def oi_for_day(
    oi_messages: DataFrame, tick_messages: DataFrame, symbol_messages: DataFrame, day: str,
    zone: str = config.DEFAULT_ZONE, widths=config.OI_WIDTHS, earlier: DataFrame | None = None,
) -> DataFrame:
    """Open-interest results whose window starts on local day ``day``: that
    day's snapshots, priced from the day's ticks and, before its first, from
    ``earlier``, each token's latest tick of the days before."""
    start, end = day_bounds(day, zone)
    of_day = (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))
    ticks = tick_messages.where(of_day if earlier is not None else F.col("timestamp") < F.lit(end))
    out = PO.oi_analysis(oi_messages.where(of_day), ticks, symbol_messages, widths, zone, earlier=earlier)
    return out.where(F.col("windowStart").startswith(day))


def backfill_day(results: DataFrame, table: str, day: str) -> None:
    """Replace day ``day`` of a result table partitioned by ``day``."""
    overwrite_partitions(results.withColumn("day", F.lit(day)), table, "day")


CONTRACT_TABLE_COLUMNS = ["instrument_token", *CONTRACT_FIELDS, "ts"]


def upsert_contracts(spark: SparkSession, table: str, contract_messages: DataFrame) -> None:
    """Merge a batch of contract messages into the contracts table keyed by
    token text: new tokens are inserted, a newer record replaces the current
    one, nothing is deleted.  Re-applying a batch changes nothing, since the
    record order key decides which record is current.

    Each merge writes a new version of the table beside the others; readers
    take the newest complete one, so a crash leaves the last version in use."""
    recs = D.decode_contracts(contract_messages).select(*CONTRACT_TABLE_COLUMNS, record_order().alias("ord"))
    merged, version = recs, newest_version(spark, table)
    if version is not None:
        merged = spark.read.parquet(f"{table}/version-{version}").select(*CONTRACT_TABLE_COLUMNS, "ord").unionByName(recs)
    latest = merged.groupBy("instrument_token").agg(*[F.max_by(c, "ord").alias(c) for c in (*CONTRACT_FIELDS, "ts")], F.max("ord").alias("ord"))
    latest.write.mode("overwrite").parquet(f"{table}/version-{(version or 0) + 1}")


def newest_version(spark: SparkSession, table: str) -> int | None:
    """Number of the last version written to its end, None without any."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/version-*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return max((int(f.getPath().getParent().getName().removeprefix("version-")) for f in found), default=None)


def make_folder(spark: SparkSession, path: str) -> None:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_contracts_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(f"{table}/version-{newest_version(spark, table)}").select(*CONTRACT_TABLE_COLUMNS)
