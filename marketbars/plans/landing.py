"""Landing of raw feeds in runs that each go on where the last one stopped.

A ledger beside each landed table holds the offsets taken so far, as intervals
per topic and partition.  It takes little room where offsets follow each other,
knows messages that gave no records, and is looked up without reading the table.

A run writes its records and rejects below folders of its own and its part of
the ledger last.  That commits it: readers leave out what an unfinished run
wrote, and the next try replaces it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars import config
from marketbars.functions.windows import local_date_text
from marketbars.session import interim, interim_removed
from marketbars.sources import decode as D
from marketbars.sources.feeds import MESSAGE_ID, distinct_messages, spread

FEEDS = {
    "ticks": (D.parse_ticks, D.decode_ticks),
    "oi": (D.parse_snapshots, D.decode_snapshots),
    "symbols": (D.parse_contracts, D.decode_contracts),
}
STRETCH = 10_000  # offsets whose intervals share a row of the ledger
LEDGER = "topic string, partition int, stretch long, intervals array<struct<first: long, last: long>>, messages long, repeated long, last_offset long, run long"


def ledger_of(table: str) -> str:
    return f"{table}_offsets"


def committed_runs(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the runs that ended, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{ledger_of(table)}/run=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(int(f.getPath().getParent().getName().removeprefix("run=")) for f in found)


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """A row per run and stretch of offsets: the intervals taken, the messages
    handed over, how many of them had been taken before, and the last offset."""
    runs = committed_runs(spark, table)
    if not runs:
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).option("basePath", ledger_of(table)).parquet(*[f"{ledger_of(table)}/run={r}" for r in runs])


def intervals(offsets: Column) -> Column:
    """Sorted offsets as intervals without gaps."""
    first = F.filter(offsets, lambda x, i: (i == 0) | (F.get(offsets, i - 1) < x - 1))
    last = F.filter(offsets, lambda x, i: F.coalesce(F.get(offsets, i + 1) > x + 1, F.lit(True)))
    return F.transform(F.arrays_zip(first.alias("first"), last.alias("last")), lambda i: F.struct(i["first"].alias("first"), i["last"].alias("last")))


def stretch() -> Column:
    return F.floor(F.col("offset") / STRETCH).cast("long").alias("stretch")


def look_up(ids: DataFrame, ledger: DataFrame) -> DataFrame:
    """Adds ``repeated``: whether a message was taken by an earlier run."""
    taken = ledger.groupBy("topic", "partition", "stretch").agg(F.flatten(F.collect_list("intervals")).alias("taken"))
    known = F.exists("taken", lambda i: F.col("offset").between(i["first"], i["last"]))
    return ids.select("*", stretch()).join(taken, ["topic", "partition", "stretch"], "left").select(*ids.columns, F.coalesce(known, F.lit(False)).alias("repeated"))


def land_feed(
    messages: DataFrame, feed: str, table: str, quarantine: str, zone: str = config.DEFAULT_ZONE, handed: DataFrame | None = None, run: int | None = None
) -> None:
    """Lands the messages of a feed that no earlier run took: records in a
    typed table partitioned by local trade date, and rejected messages, with
    their reason, in a quarantine table.

    ``handed`` names the messages handed over, with their ``timestamp``, where
    ``messages`` has more than those; payloads are read only of the new ones.
    ``run`` numbers the run, by default on from the last; one that has ended is
    not done again.  Nothing is removed, and repeats change nothing."""
    spark = messages.sparkSession
    runs = committed_runs(spark, table)
    run = (runs[-1] + 1 if runs else 0) if run is None else run
    if run in runs:
        return
    with interim_removed(spark):
        ids = interim(look_up((messages if handed is None else handed).select(*MESSAGE_ID, "timestamp").dropDuplicates(MESSAGE_ID), read_ledger(spark, table)))
        new = ids.where("not repeated")
        first, last = new.agg(F.min("timestamp"), F.max("timestamp")).first()
        asked = messages.where(F.col("timestamp").between(F.lit(first), F.lit(last))) if first else messages.limit(0)
        fresh = spread(interim(distinct_messages(asked.join(new.select(*MESSAGE_ID), MESSAGE_ID, "left_semi"))))
        parse, decode = FEEDS[feed]
        parsed = interim(parse(fresh))
        day = local_date_text(F.col("ts"), zone)
        for rows, place in ((D.rejected(parsed), quarantine), (decode(parsed), table)):
            rows.withColumn("trade_date", day).write.mode("overwrite").partitionBy("trade_date").parquet(f"{place}/run={run}")
        seen = fresh.select(*MESSAGE_ID, F.lit(False).alias("repeated")).unionByName(ids.where("repeated").drop("timestamp"))
        offsets = F.array_sort(F.collect_list(F.when(~F.col("repeated"), F.col("offset"))))
        counts = [F.count("*").alias("messages"), F.count_if("repeated").alias("repeated"), F.max("offset").alias("last_offset")]
        part = seen.select("*", stretch()).groupBy("topic", "partition", "stretch").agg(offsets.alias("offsets"), *counts)
        part.withColumn("intervals", intervals(F.col("offsets"))).drop("offsets").write.mode("overwrite").parquet(f"{ledger_of(table)}/run={run}")


def read_landed(spark: SparkSession, table: str, of: str | None = None, schema: str | None = None) -> DataFrame:
    """What ended runs have landed; ``of`` is the records' table where
    ``table`` is its quarantine."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table).where(F.col("run").isin(committed_runs(spark, of or table))).drop("trade_date", "run")


def landing_report(spark: SparkSession, table: str, quarantine: str) -> DataFrame:
    """What each run took from each topic and partition: ``run, topic,
    partition, messages, repeated, rejected, records, last_offset``."""
    group = ["run", "topic", "partition"]
    handed = read_ledger(spark, table).groupBy(*group).agg(F.sum("messages").alias("messages"), F.sum("repeated").alias("repeated"), F.max("last_offset").alias("highest"))
    for name, place in (("rejected", quarantine), ("records", table)):
        counts = spark.read.schema("topic string, partition int, run long").parquet(place).groupBy(*group).agg(F.count("*").alias(name))
        handed = handed.join(counts, group, "left").fillna(0, name)
    so_far = F.max("highest").over(Window.partitionBy("topic", "partition").orderBy("run"))
    return handed.select(*group, "messages", "repeated", "rejected", "records", so_far.alias("last_offset"))


def land_deliveries(spark: SparkSession, feeds: dict[str, tuple[str, DataFrame]], deliveries: DataFrame, place: str) -> DataFrame:
    """One landing run for each batch of a log of deliveries, in order.

    ``feeds`` gives each feed's topic and messages.  The feeds of a batch land
    side by side.  Returns the report of all runs, with ``batch`` for the run;
    the tables lie below ``place``."""
    log = deliveries.select(*MESSAGE_ID, "timestamp", "batch")
    where = {feed: (f"{place}/{feed}", f"{place}/{feed}_quarantine") for feed in feeds}
    batches = log.groupBy("batch").agg(F.collect_set("topic").alias("topics")).orderBy("batch").collect()

    def run(batch: int, feed: str) -> None:
        topic, messages = feeds[feed]
        land_feed(messages, feed, *where[feed], handed=log.where((F.col("batch") == batch) & (F.col("topic") == topic)), run=batch)

    with ThreadPoolExecutor(len(feeds)) as pool:
        for batch, topics in batches:
            list(pool.map(lambda feed: run(batch, feed), [f for f, (topic, _) in feeds.items() if topic in topics]))
    reports = [landing_report(spark, *where[feed]) for feed in feeds if committed_runs(spark, where[feed][0])]
    return reduce(DataFrame.unionByName, reports).withColumnRenamed("run", "batch")
