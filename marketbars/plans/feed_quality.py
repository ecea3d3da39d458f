"""Health reports over the raw feeds: rejected messages, replayed copies,
out-of-order arrivals, repeated JSON keys and defaulted fields."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.sequence import max_before
from marketbars.sources import decode as D
from marketbars.sources.feeds import MESSAGE_ID, distinct_messages, replay_dedup

# (feed label, parse function, layout) of each raw feed.
_FEEDS = {
    "ticks": (D.parse_ticks, D.TICK),
    "oi": (D.parse_snapshots, D.SNAPSHOT),
    "symbols": (D.parse_contracts, D.CONTRACT),
}


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def feed_replay_dedup(*feeds: DataFrame) -> DataFrame:
    """Every broker message of the feeds once, with its envelope columns."""
    return replay_dedup(*feeds)


def rejected_feed_messages(tick_messages: DataFrame, oi_messages: DataFrame, symbol_messages: DataFrame) -> DataFrame:
    """Quarantine list: messages that cannot be decoded, with the first reason
    that applies."""
    parts = [
        D.rejected(D.parse_ticks(tick_messages)),
        D.rejected(D.parse_snapshots(oi_messages)),
        D.rejected(D.parse_contracts(symbol_messages)),
    ]
    return _union(parts).dropDuplicates(MESSAGE_ID)


def out_of_order_messages(*feeds: DataFrame) -> DataFrame:
    """Messages older than something delivered before them in their partition,
    and by how many whole milliseconds."""
    msgs = _union([distinct_messages(f.select(*MESSAGE_ID, "timestamp")) for f in feeds])
    msgs = msgs.withColumn("_us", F.unix_micros("timestamp"))
    seq = max_before(msgs, ["topic", "partition"], "offset", "_us", "_prev_us")
    late = seq.where(F.col("_us") < F.col("_prev_us"))
    return late.select(
        *MESSAGE_ID,
        F.col("timestamp").alias("ts"),
        F.floor((F.col("_prev_us") - F.col("_us")) / F.lit(1000)).cast("long").alias("behind_ms"),
    )


def feed_health_by_partition(tick_messages: DataFrame, oi_messages: DataFrame, symbol_messages: DataFrame) -> DataFrame:
    """Per topic and partition: table rows, distinct messages, replayed copies,
    rejected messages, decoded records, out-of-order messages and the
    timestamp range."""
    feeds = {"ticks": tick_messages, "oi": oi_messages, "symbols": symbol_messages}
    env = _union([f.select(*MESSAGE_ID, "timestamp") for f in feeds.values()])
    base = env.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("offset").alias("messages"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
    )
    decoded = []
    for label, f in feeds.items():
        parse, _ = _FEEDS[label]
        p = parse(distinct_messages(f))
        if label == "symbols":
            n = F.size(F.filter("entries", lambda e: e["instrument_token"].isNotNull()))
        else:
            n = F.size("entries")
        decoded.append(
            p.select("topic", "partition", F.col("reason").isNotNull().alias("rej"), F.when(F.col("reason").isNull(), n).otherwise(0).alias("n"))
        )
    dec = _union(decoded).groupBy("topic", "partition").agg(
        F.count_if("rej").alias("rejected"), F.sum("n").cast("long").alias("records")
    )
    ooo = out_of_order_messages(*feeds.values()).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("out_of_order"))
    out = base.join(dec, ["topic", "partition"], "left").join(ooo, ["topic", "partition"], "left")
    return out.select(
        "topic", "partition", "rows", "messages", (F.col("rows") - F.col("messages")).alias("copies"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("out_of_order", F.lit(0)).cast("long").alias("out_of_order"),
        "min_ts", "max_ts",
    )


def duplicate_map_keys(*object_feeds: DataFrame) -> DataFrame:
    """Messages whose top-level JSON object repeats a key, one row per repeated
    key with its number of occurrences.  Only messages that repeat some key
    are exploded, so the common case costs one key listing per message."""
    parts = []
    for f in object_feeds:
        text = F.col("value").cast("string")
        m = f.select(*MESSAGE_ID, text.alias("text"), F.json_object_keys(text).alias("keys")).where(
            F.col("keys").isNotNull() & (F.size("keys") != F.size(F.array_distinct("keys")))
        )
        # The key listing is lenient: it takes single quotes and text after the object.
        parts.append(m.where(F.is_valid_utf8("text") & ~D.not_json(F.col("text"), F.lit(None))).drop("text"))
    m = _union(parts).dropDuplicates(MESSAGE_ID)
    k = m.select(*MESSAGE_ID, F.explode("keys").alias("map_key"))
    counted = k.groupBy(*MESSAGE_ID, "map_key").agg(F.count(F.lit(1)).cast("int").alias("occurrences"))
    return counted.where(F.col("occurrences") > 1)


def defaulted_values(tick_messages: DataFrame, oi_messages: DataFrame, symbol_messages: DataFrame) -> DataFrame:
    """Per feed and top-level number or boolean field: accepted records in
    which the field was absent or null and so became 0 or false."""
    feeds = {"ticks": tick_messages, "oi": oi_messages, "symbols": symbol_messages}
    parts = []
    for label, f in feeds.items():
        parse, layout = _FEEDS[label]
        # Counted within each message, then over messages with copies dropped.
        per_message = D.defaulted_fields(parse(f), layout).dropDuplicates(MESSAGE_ID)
        totals = per_message.agg(*[F.sum(n.name).alias(n.name) for n in layout.scalar_fields])
        pairs = F.array(*[F.struct(F.lit(n.name).alias("field"), F.col(n.name).alias("records")) for n in layout.scalar_fields])
        parts.append(totals.select(F.lit(label).alias("feed"), F.inline(pairs)).where("records > 0"))
    return _union(parts)


def token_partition_spread(tick_messages: DataFrame, oi_messages: DataFrame) -> DataFrame:
    """Tokens whose records arrive through two or more partitions."""
    t = D.distinct_records(D.decode_ticks(tick_messages)).select(
        F.lit("ticks").alias("feed"), F.col("instrument_token").alias("token"), "partition"
    )
    o = D.distinct_records(D.decode_snapshots(oi_messages)).select(F.lit("oi").alias("feed"), "token", "partition")
    agg = t.unionByName(o).groupBy("feed", "token").agg(
        F.count_distinct("partition").alias("partitions"), F.count(F.lit(1)).alias("records")
    )
    return agg.where(F.col("partitions") >= 2)
