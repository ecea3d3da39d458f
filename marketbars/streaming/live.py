"""Services that follow one stream of all feeds and publish each window once.

The stream carries the messages of every feed, told apart by topic, as a broker
subscription to several topics does, or by a column ``feed``.  A ``batch`` column numbers the batches
they came in; without one each micro-batch counts as a batch.

A service takes a batch once a later one has begun, so that it is whole, and
results do not depend on how micro-batches cut it or put batches together.
Until then its messages wait as they came.  A run that ends with its source
also shows what the newest batch gives as far as it has come; the next run
replaces that.

What must outlast a turn (bars of open windows, contract details, each token's
latest tick, the clock) is written as a version of its own, read by the next
one.  Its size follows the open windows and the tokens, not the time the
service has run, and older versions are removed.  A repeated micro-batch starts
from the same version and replaces its own output, so a restart neither loses
nor repeats a window.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars import config
from marketbars.functions.windows import validate_widths
from marketbars.operators import bars as B
from marketbars.operators.enrich import with_contracts
from marketbars.operators.latest import tick_points
from marketbars.plans import deliveries as PD
from marketbars.plans.candles import CANDLE_COLUMNS, candle_rows
from marketbars.plans.open_interest import OI_COLUMNS, classified, snapshot_points
from marketbars.plans.tables import FILES, publish, to_messages
from marketbars.session import checkpoint_root, interim, interim_removed, remove
from marketbars.sources import decode as D
from marketbars.sources.feeds import spread

# Every field of a message is checked; of its records, services store what they use.
PARSERS = {
    "ticks": lambda messages: D.only_fields(D.parse_ticks(messages), "instrument_token", "last_price", "volume_traded"),
    "oi": lambda messages: D.only_fields(D.parse_snapshots(messages), "token", "last_price", "oi", "volume"),
    "symbols": D.parse_contracts,
}
TOPICS = {config.TICK_TOPIC: "ticks", config.OI_TOPIC: "oi", config.SYMBOL_TOPIC: "symbols"}


class Versions:
    """Tables of a service as one turn of its work sees them."""

    def __init__(self, spark: SparkSession, work: str, turn: int, made: dict[str, list[int]], settled: bool = True):
        self.spark, self.work, self.turn, self.made, self.settled = spark, work, turn, made, settled

    def put(self, name: str, rows: DataFrame) -> DataFrame:
        """Writes this turn's part of a table that stays; returns it as stored."""
        path = f"{self.work}/{name}/turn={self.turn}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def hold(self, name: str, rows: DataFrame) -> DataFrame:
        """Writes this turn's version of a table that only the next turn reads.
        Of the versions written in this run, those before the last one go."""
        stored, own = self.put(name, rows), self.made.setdefault(name, [])
        while own and own[0] < self.turn - 1:
            remove(self.spark, f"{self.work}/{name}/turn={own.pop(0)}")
        if self.turn not in own:
            own.append(self.turn)
        return stored

    def last(self, name: str) -> DataFrame | None:
        """The version before this turn's, None at the start."""
        return self.spark.read.parquet(f"{self.work}/{name}/turn={self.turn - 1}") if self.turn else None

    def grown(self, name: str, fresh: DataFrame) -> DataFrame:
        last = self.last(name)
        return fresh if last is None else fresh.unionByName(last)


def of(messages: DataFrame, feed: str) -> DataFrame:
    return messages.where(F.col("feed") == feed)


def close_windows(tables: Versions, points: DataFrame, widths, zone: str, spec: B.BarSpec, grace_seconds: int) -> DataFrame:
    """Windows that this turn closes; keeps the bars of the others."""
    last = tables.last("clock")
    before = [tuple(r) for r in last.collect()] if last is not None else []
    fresh = tables.hold("fresh", PD.small_bars(points, widths, zone, spec))
    clock = PD.read_clock(fresh, before)
    tables.hold("clock", tables.spark.createDataFrame((clock or before)[-1:], "batch long, high long").coalesce(1))
    bars = tables.grown("open", fresh)
    tables.hold("open", PD.still_open(bars, widths, zone, clock or before, grace_seconds))
    return PD.closed_windows(bars, widths, zone, spec, clock, before, grace_seconds)


def current_contracts(tables: Versions, messages: dict[str, DataFrame]) -> DataFrame:
    """Contract details by batch; the next turn starts from the newest."""
    known = PD.contract_records(messages["symbols"])
    last = tables.last("contracts")
    if last is not None:
        known = known.unionByName(last.where("until is null").withColumnRenamed("since", "batch").drop("until"))
    return tables.hold("contracts", PD.contract_versions(known))


def keep_latest_ticks(tables: Versions, ticks: DataFrame) -> DataFrame | None:
    """Brings the latest tick per token up to date, however old it is; returns
    what it was before."""
    held, known = tables.last("latest_ticks"), ticks.select("token", "price", "volume", "ord", "ts")
    if held is not None:
        known = known.unionByName(held)
    tables.hold("latest_ticks", PD.latest_by_batch(known.withColumn("batch", F.lit(0))).drop("batch"))
    return held


def price_snapshots(tables: Versions, messages: dict[str, DataFrame]) -> DataFrame:
    """Snapshots with the price known on delivery."""
    ticks = tables.hold("ticks", tick_points(D.decode_ticks(messages["ticks"]), "batch"))
    held = keep_latest_ticks(tables, ticks)
    snapshots = snapshot_points(D.decode_snapshots(messages["oi"]), "batch")
    return tables.put("priced", PD.price_on_delivery(snapshots, ticks, held))


def started(writer, available_now: bool, every: str = "2 seconds"):
    """Starts a query and, if it is to drain its source, waits for its end."""
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()
    if available_now:
        query.awaitTermination()
    return query


class Intake:
    """Messages as they arrive, and how far the service has taken them.

    After each micro-batch, ``progress`` has the number of turns taken, the last
    batch that they took, and the first micro-batch with messages since then."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark, self.work, self.made, self.waiting = spark, work, {}, []

    def progress(self, epoch: int) -> tuple[int, int, int]:
        if epoch < 0:
            return 0, PD.BEFORE_ALL, 0
        return tuple(self.spark.read.parquet(f"{self.work}/progress/epoch={epoch}").select("turns", "batch", "since").first())

    def add(self, arrived: DataFrame, epoch: int) -> int | None:
        """Keeps a micro-batch; returns the newest batch known to be whole."""
        numbered = "batch" in arrived.columns
        if "feed" not in arrived.columns:
            arrived = arrived.withColumn("feed", F.coalesce(*[F.when(F.col("topic") == topic, feed) for topic, feed in TOPICS.items()]))
        # What comes under the number of a batch already taken counts with the next.
        batch = F.greatest("batch", F.lit(self.progress(epoch - 1)[1] + 1)) if numbered else F.lit(epoch)
        path = f"{self.work}/arrived/epoch={epoch}"
        arrived.withColumn("batch", batch.cast("long")).write.mode("overwrite").parquet(path)
        self.waiting.append(epoch)
        newest = self.spark.read.parquet(path).agg(F.max("batch")).first()[0]
        return newest if newest is None or not numbered else newest - 1

    def since(self, first: int, after: int, upto: int | None = None) -> DataFrame:
        """Messages of the batches after one and up to another."""
        kept = self.spark.read.option("basePath", f"{self.work}/arrived").parquet(f"{self.work}/arrived").where((F.col("epoch") >= first) & (F.col("batch") > after))
        return kept if upto is None else kept.where(F.col("batch") <= upto)

    def done(self, epoch: int, turns: int, batch: int, since: int) -> None:
        """Notes the progress; messages of this run that were taken go."""
        self.spark.createDataFrame([(turns, batch, since)], "turns long, batch long, since long").coalesce(1).write.mode("overwrite").parquet(f"{self.work}/progress/epoch={epoch}")
        while self.waiting and self.waiting[0] < min(since, epoch):
            remove(self.spark, f"{self.work}/arrived/epoch={self.waiting.pop(0)}")


def follow(messages: DataFrame, work: str, step: Callable[[Versions, dict[str, DataFrame]], None], available_now: bool, every: str):
    """Hands whole batches to ``step``, parsed and by feed, after putting their
    undecodable messages in quarantine."""
    spark = messages.sparkSession
    checkpoint_root(spark)
    intake = Intake(spark, work)

    def turn(arrived: DataFrame, number: int, settled: bool = True) -> None:
        tables = Versions(spark, work, number, intake.made, settled)
        with interim_removed(spark):
            arrived = spread(arrived)
            parsed = {feed: interim(parse(of(arrived, feed))) for feed, parse in PARSERS.items()}
            tables.put("quarantine", reduce(DataFrame.unionByName, map(D.rejected, parsed.values())))
            step(tables, parsed)

    def take(arrived: DataFrame, epoch: int) -> None:
        turns, taken, since = intake.progress(epoch - 1)
        whole = intake.add(arrived, epoch)
        if whole is not None and whole > taken:
            ready = intake.since(since, taken, whole)
            if not ready.isEmpty():
                turn(ready, turns)
                turns, taken = turns + 1, whole
                since = intake.since(since, taken).agg(F.min("epoch")).first()[0]
        intake.done(epoch, turns, taken, epoch + 1 if since is None else since)

    query = started(messages.writeStream.foreachBatch(take).option("checkpointLocation", f"{work}/offsets"), available_now, every)
    if available_now and (epoch := newest_epoch(spark, work)) is not None:
        turns, taken, since = intake.progress(epoch)
        newest = intake.since(since, taken)
        if not turns or not newest.isEmpty():
            turn(newest, turns, settled=False)
    return query


def newest_epoch(spark: SparkSession, work: str) -> int | None:
    """The last micro-batch that the service has finished, None without any."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{work}/progress/epoch=*/_SUCCESS")
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place) or []
    return max((int(f.getPath().getParent().getName().removeprefix("epoch=")) for f in found), default=None)


def published(tables: Versions, rows: DataFrame, columns: list[str], sink_format: str, sink_options: dict | None) -> None:
    """Stores a turn's results and publishes them.  A broker cannot take
    messages back, so it gets none of a batch that may still grow."""
    stored = tables.put("results", rows.select(*columns, "batch"))
    if tables.settled or sink_format in FILES:
        publish(to_messages(stored, columns), f"{tables.work}/messages/turn={tables.turn}", sink_format, sink_options)


def read_results(spark: SparkSession, work: str, name: str = "results") -> DataFrame:
    """All that a service has written to one of its tables so far."""
    return spark.read.option("basePath", f"{work}/{name}").parquet(f"{work}/{name}/turn=*").drop("turn")


def first_prices(priced: DataFrame) -> DataFrame:
    """Each snapshot once, with the price of its first delivery."""
    values = ["ts", "token", "oi", "price", "volume", "matched"]
    return priced.groupBy("partition", "offset", "pos").agg(F.min("batch").alias("batch"), *[F.min_by(c, "batch").alias(c) for c in values])


def live_candles(
    messages: DataFrame, work: str, widths=config.CANDLE_WIDTHS, zone: str = config.DEFAULT_ZONE, grace_seconds: int = config.GRACE_SECONDS,
    available_now: bool = False, every: str = "2 seconds", sink_format: str = "parquet", sink_options: dict | None = None, compat: bool = False,
):
    """Candle service over a stream of tick and contract messages.

    Runs until stopped, or with ``available_now`` to the end of what is there.
    Returns the query; ``read_results`` reads what it published, which also
    goes out as token-keyed JSON messages."""
    widths = validate_widths(widths, zone)

    def step(tables: Versions, arrived: dict[str, DataFrame]) -> None:
        points = tick_points(D.decode_ticks(arrived["ticks"]), "batch")
        closed = close_windows(tables, points, widths, zone, B.CANDLE, grace_seconds)
        rows = with_contracts(candle_rows(closed, zone, compat, "batch"), current_contracts(tables, arrived), compat)
        published(tables, rows, CANDLE_COLUMNS, sink_format, sink_options)

    return follow(messages, work, step, available_now, every)


def live_open_interest(
    messages: DataFrame, work: str, widths=config.OI_WIDTHS, zone: str = config.DEFAULT_ZONE, grace_seconds: int = config.GRACE_SECONDS,
    available_now: bool = False, every: str = "2 seconds", sink_format: str = "parquet", sink_options: dict | None = None, compat: bool = False,
):
    """Open-interest service over a stream of all three feeds; runs, returns
    and publishes as :func:`live_candles` does.  Only snapshots close windows."""
    widths = validate_widths(widths, zone)

    def step(tables: Versions, arrived: dict[str, DataFrame]) -> None:
        closed = close_windows(tables, price_snapshots(tables, arrived), widths, zone, B.FIRST_LAST_OI, grace_seconds)
        rows = with_contracts(classified(closed, zone, compat, "batch"), current_contracts(tables, arrived), compat)
        published(tables, rows, OI_COLUMNS, sink_format, sink_options)

    return follow(messages, work, step, available_now, every)


def live_prices(messages: DataFrame, work: str, available_now: bool = False, every: str = "2 seconds"):
    """Prices each snapshot as it arrives, into the table ``priced``."""
    return follow(messages, work, lambda tables, arrived: price_snapshots(tables, arrived), available_now, every)
