"""Day-end tables: each token's last tick and prices per local trade date.

Jobs that work on one day take what they need of earlier days from here
instead of reading their ticks again.  A day is written once, and again only
when asked for.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars import config
from marketbars.functions import coerce as C
from marketbars.functions import signals
from marketbars.functions.ordering import record_order
from marketbars.functions.windows import local_date_text
from marketbars.operators.enrich import with_contracts
from marketbars.plans.deliveries import contract_records, contract_versions
from marketbars.plans.tables import day_bounds, make_folder, overwrite_partitions, path_exists
from marketbars.sources import decode as D

REPORT_COLUMNS = ["trade_date", "token", "symbol", "open", "high", "low", "close", "volume", "open_interest", "price_change", "oi_change", "label"]


def sent_values(parsed: DataFrame, zone: str, **fields: tuple[str, Column]) -> DataFrame:
    """One row per accepted record: ``trade_date, ts, ord`` and the given
    fields, null where none was sent.  A field names its place in the record
    and its conversion."""
    records = parsed.select("ts", "partition", "offset", F.posexplode(F.when(F.col("reason").isNull(), F.col("entries"))).alias("pos", "e"))
    values = [F.when(F.col("e.value")[name].isNotNull(), convert(F.col("e.value")[name])).alias(alias) for alias, (name, convert) in fields.items()]
    return records.select(local_date_text(F.col("ts"), zone).alias("trade_date"), "ts", record_order().alias("ord"), *values)


def last_sent(name: str) -> Column:
    return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("ord")))


def day_ticks(tick_messages: DataFrame, zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """Per day and token: the last tick, priced or not (``ts, ord, last_price,
    last_volume``), and the day's ``open, high, low, close, volume`` from the
    prices and volumes that were sent."""
    ticks = sent_values(D.parse_ticks(tick_messages), zone, token=("instrument_token", C.to_int), price=("last_price", C.to_double), sold=("volume_traded", C.to_int))
    return ticks.groupBy("trade_date", F.coalesce("token", F.lit(0)).alias("token")).agg(
        F.max_by("ts", "ord").alias("ts"), F.max("ord").alias("last_ord"),
        F.coalesce(F.max_by("price", "ord"), F.lit(0.0)).alias("last_price"), F.coalesce(F.max_by("sold", "ord"), F.lit(0)).alias("last_volume"),
        F.min_by("price", F.when(F.col("price").isNotNull(), F.col("ord"))).alias("open"),
        F.max("price").alias("high"), F.min("price").alias("low"), last_sent("price").alias("close"), last_sent("sold").alias("volume"),
    ).withColumnRenamed("last_ord", "ord")


def day_interest(oi_messages: DataFrame, zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """Per day and token, the last open interest that was sent."""
    snapshots = sent_values(D.parse_snapshots(oi_messages), zone, token=("token", C.to_int), oi=("oi", C.to_int))
    return snapshots.groupBy("trade_date", F.coalesce("token", F.lit(0)).alias("token")).agg(last_sent("oi").alias("open_interest"))


def keep_days(messages: DataFrame, table: str, summary, before: str | None = None, again: Iterable[str] = (), zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """Adds the days that a day-end table lacks and returns the table.

    Only messages of these days are read.  The newest day may still grow and is
    written anew, as are the days ``again``; ``before`` leaves out a day and all
    later ones."""
    spark = messages.sparkSession
    if before:
        messages = messages.where(F.col("timestamp") < F.lit(day_bounds(before, zone)[0]))
    ends = messages.agg(*[f(F.unix_micros("timestamp")) for f in (F.min, F.max)]).first()
    first, last = [dt.datetime.fromtimestamp(e / 1e6, ZoneInfo(zone)).date() for e in ends] if ends[0] is not None else (dt.date.max, dt.date.min)
    days = [(first + dt.timedelta(n)).isoformat() for n in range((last - first).days + 1)]
    wanted = [d for d in days if d in again or (d == days[-1] and not before) or not path_exists(spark, f"{table}/trade_date={d}")]
    if wanted:
        start, end = day_bounds(wanted[0], zone)[0], day_bounds(wanted[-1], zone)[1]
        rows = summary(messages.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))), zone)
        overwrite_partitions(rows.where(F.col("trade_date").isin(wanted)), table, "trade_date")
        for day in wanted:
            make_folder(spark, f"{table}/trade_date={day}")  # a day without records is known too
    schema = summary(messages.limit(0), zone).schema
    make_folder(spark, table)
    return spark.read.schema(schema).parquet(table)


def last_ticks_before(days: DataFrame, day: str) -> DataFrame:
    """Each token's latest tick of all days before one: ``token, ts, ord,
    price, volume``."""
    earlier = days.where(F.col("trade_date") < day).groupBy("token")
    held = {"ts": "ts", "last_price": "price", "last_volume": "volume"}
    return earlier.agg(*[F.max_by(c, "ord").alias(alias) for c, alias in held.items()], F.max("ord").alias("last_ord")).select("token", "ts", F.col("last_ord").alias("ord"), "price", "volume")


def end_of_day_report(ticks: DataFrame, interest: DataFrame, symbol_messages: DataFrame, zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """One line per day and token with a price: the day's prices, volume and
    open interest, their change since the token's day before, and the position
    that these suggest.  Contract details are those known at the day's end.

    Takes the day-end tables, so a token has one row per day."""
    earlier = Window.partitionBy("token").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    since = lambda c: F.col(c) - F.last(c, ignorenulls=True).over(earlier)
    days = ticks.join(interest.withColumn("open_interest", F.col("open_interest").cast("long")), ["trade_date", "token"], "full")
    changed = days.withColumns({"price_change": since("close"), "oi_change": since("open_interest")}).where("close is not null")
    both = F.col("price_change").isNotNull() & F.col("oi_change").isNotNull()
    number = lambda day: F.unix_date(day.cast("date")).cast("long").alias("batch")
    lines = changed.select(
        F.col("trade_date").cast("date").alias("trade_date"), "token", "open", "high", "low", "close", "volume", F.col("open_interest").cast("int").alias("open_interest"),
        "price_change", "oi_change", F.when(both, signals.position_label(F.col("price_change"), F.col("oi_change"))).alias("label"), number(F.col("trade_date")),
    )
    by_day = symbol_messages.withColumn("batch", number(local_date_text(F.col("timestamp"), zone)))
    return with_contracts(lines, contract_versions(contract_records(by_day))).select(*REPORT_COLUMNS)
