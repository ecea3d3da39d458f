"""Raw feed tables.

Each feed is a table of broker records with the envelope columns
``key, value, topic, partition, offset, timestamp``; ``value`` holds the JSON
payload.  ``(topic, partition, offset)`` names a message, and a replayed
stretch of the log may repeat a message as an exact copy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars import config

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

MESSAGE_ID = ["topic", "partition", "offset"]


def feed_path(folder: str, feed: str) -> str:
    """Location of a feed table inside a folder of Parquet tables."""
    return os.path.join(folder, f"{feed}.parquet")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored feed with the fixed envelope schema (no inference)."""
    return spread(spark.read.schema(ENVELOPE_SCHEMA).parquet(path))


def spread(messages: DataFrame) -> DataFrame:
    """Stored messages dealt to all cores.

    JSON decoding is the heaviest step of every job, so it must run on all
    cores.  A large feed already scans as many splits; a feed that scans as
    fewer splits than the cluster has cores (one small file) is spread by
    hashing the message id, which also puts replayed copies of a message in
    the same partition so that removing them later needs no second shuffle."""
    cores = messages.sparkSession.sparkContext.defaultParallelism
    return messages.repartition(cores, *MESSAGE_ID) if messages.rdd.getNumPartitions() < cores else messages


def read_kafka(spark: SparkSession, brokers: str, topic: str, starting: str = "earliest", streaming: bool = True) -> DataFrame:
    """Read a feed straight from a Kafka topic.  Needs the Kafka connector on
    the classpath; the envelope columns match the stored tables."""
    reader = spark.readStream if streaming else spark.read
    df = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return df.select("key", "value", "topic", "partition", "offset", "timestamp")


def ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, feed_path(folder, config.TICK_FEED))


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, feed_path(folder, config.OI_FEED))


def contracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, feed_path(folder, config.SYMBOL_FEED))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message: replayed copies are identical, so any copy serves.

    Callers that only feed order-insensitive, idempotent aggregates (minimum,
    maximum, first/last by record order) can skip this shuffle; anything that
    counts records needs it."""
    return messages.dropDuplicates(MESSAGE_ID)


def replay_dedup(*feeds: DataFrame) -> DataFrame:
    """All feeds as one table with each broker message once."""
    out = None
    for f in feeds:
        f = f.select(*ENVELOPE_SCHEMA.fieldNames())
        out = f if out is None else out.unionByName(f)
    return distinct_messages(out)


def delivered_stream(spark: SparkSession, log: str, *feeds: DataFrame) -> DataFrame:
    """Follows a consumer's log of deliveries: the messages it names, each with
    the ``batch`` that brought it.  Payloads come from the stored feeds, except
    those that the log holds itself."""
    schema = T.StructType([f for f in ENVELOPE_SCHEMA if f.name != "key"] + [T.StructField("batch", T.LongType())])
    stored = replay_dedup(*feeds).select(*MESSAGE_ID, F.col("value").alias("stored"))
    named = spark.readStream.schema(schema).parquet(log).join(stored, MESSAGE_ID, "left")
    return named.select(F.coalesce("value", "stored").alias("value"), *MESSAGE_ID, "timestamp", "batch")
