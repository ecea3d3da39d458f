"""What a running service knows, batch by batch.

Messages reach a service in numbered batches, some of them late and some more
than once.  After each batch the latest timestamp seen so far closes the
windows that ended a grace period before it; records that come later no longer
count for them.  The functions here work that out for any number of batches in
one pass: records are folded into small bars kept apart by batch, and each
window takes the bars delivered by the time it closed.

Repeated deliveries need no memory of message ids.  Lowest, highest, first and
last values stay the same when a record comes again, and a window that has
closed takes nothing more.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from itertools import accumulate
from math import gcd, lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars import config
from marketbars.functions.ordering import record_order
from marketbars.functions.windows import MICROS_PER_MINUTE, validate_widths, window_start_micros
from marketbars.operators import bars as B
from marketbars.operators.enrich import sized_broadcast, with_contracts
from marketbars.operators.latest import CONTRACT_FIELDS, latest_contracts, tick_points
from marketbars.operators.overlay import overlay_latest_tick
from marketbars.plans.candles import CANDLE_COLUMNS, candle_rows
from marketbars.session import interim
from marketbars.sources import decode as D
from marketbars.sources.feeds import MESSAGE_ID, distinct_messages

Clock = list[tuple[int, int]]  # batch, and the latest timestamp after it in microseconds

COUNTED_CANDLE = B.BarSpec(**{k: getattr(B.CANDLE, k) for k in ("first", "last", "low", "high")}, total={"ticks": "one"})
BEFORE_ALL = -(1 << 62)  # a batch before every other


def first_delivered(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each message once, with the first ``batch`` that delivered it (null if
    none did)."""
    first = deliveries.groupBy(*MESSAGE_ID).agg(F.min("batch").alias("batch"))
    return distinct_messages(messages).join(first, MESSAGE_ID, "left")


def small_bars(points: DataFrame, widths, zone: str, spec: B.BarSpec) -> DataFrame:
    """Records folded into bars that nest in the windows of every width, apart
    by batch."""
    return B.base_bars(points, reduce(gcd, validate_widths(widths, zone)), zone, spec, "batch")


def read_clock(bars: DataFrame, before: Clock = ()) -> Clock:
    """Latest timestamp after each batch, going on from the last of ``before``.
    One row per batch comes to the driver."""
    micros = (F.max("last_ord") / F.lit(Decimal(10**22))).cast("long")  # the order key starts with the timestamp
    rows = bars.where("batch is not null").groupBy("batch").agg(micros.alias("high")).orderBy("batch").collect()
    seen = [(-1, before[-1][1])] if before else []
    return list(accumulate([*seen, *map(tuple, rows)], lambda a, b: (b[0], max(a[1], b[1]))))[len(seen):]


def closing_batch(end: Column, clock: Clock, before: Clock = (), grace_seconds: int = config.GRACE_SECONDS) -> Column:
    """Batch that closes a window ending at ``end`` (microseconds): null while
    it is open, and for one closed before this clock starts."""
    if not clock:
        return F.lit(None).cast("long")
    due = end + F.lit(grace_seconds * 1_000_000)
    ticks = F.array(*[F.struct(F.lit(b).cast("long").alias("batch"), F.lit(h).cast("long").alias("high")) for b, h in clock])
    closes = F.get(F.filter(ticks, lambda t: t["high"] >= due), F.lit(0))["batch"]
    return F.when(due > before[-1][1], closes) if before else closes


def with_closing_batch(rows: DataFrame, name: str, clock: Clock, before: Clock = (), grace_seconds: int = config.GRACE_SECONDS) -> DataFrame:
    """Adds column ``name``, the batch that closes the window of each row
    (``end_us``), and leaves out rows of windows that none closes.  The clock is
    searched once for each end, not for each row."""
    ends = rows.select("end_us").distinct().withColumn(name, closing_batch(F.col("end_us"), clock, before, grace_seconds))
    return rows.join(ends.where(F.col(name).isNotNull()), "end_us").drop("end_us")


def bars_so_far(bars: DataFrame, spec: B.BarSpec, *keys: str) -> DataFrame:
    """Bars as they stood after each batch that brought some: from batch
    ``delivered`` until before batch ``until`` (null: still).  Bars that agree in
    ``keys``, their token and their window count together.

    A record that comes again may carry another price; as first or last value,
    the one of its first batch stays."""
    by_batch = Window.partitionBy(*keys, "token", "window_start").orderBy("batch")
    held = by_batch.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first, last = F.struct("first_ord", "batch"), F.struct("last_ord", -F.col("batch"))
    values = {c: F.min_by(c, first) for c in spec.first} | {c: F.max_by(c, last) for c in spec.last}
    values |= {c: F.min(c) for c in spec.low} | {c: F.max(c) for c in spec.high} | {c: F.sum(c) for c in spec.total}
    return bars.where("batch is not null").select(
        *keys, "token", "window_start", *[value.over(held).alias(c) for c, value in values.items()],
        F.col("batch").alias("delivered"), F.lead("batch").over(by_batch).alias("until"),
    )


def closed_windows(
    bars: DataFrame, widths, zone: str, spec: B.BarSpec, clock: Clock, before: Clock = (), grace_seconds: int = config.GRACE_SECONDS
) -> DataFrame:
    """Windows of every width that close within the clock, from the bars
    delivered by then; ``batch`` is the closing one.

    Which windows a bar counts for depends on its start alone, so that is worked
    out once for each start.  Bars are dealt by the span in which the windows of
    every width nest, so that they move once, before they are taken for each width."""
    starts = [F.struct(F.lit(w).alias("minutes"), window_start_micros(F.col("window_start"), w, zone).alias("start_us")) for w in widths]
    windows = bars.select("window_start").distinct().select("window_start", F.inline(F.array(*starts)))
    end = F.col("start_us") + F.col("minutes").cast("long") * F.lit(MICROS_PER_MINUTE)
    closing = interim(with_closing_batch(windows.withColumn("end_us", end), "batch", clock, before, grace_seconds))
    dealt = bars.withColumn("span", window_start_micros(F.col("window_start"), lcm(*widths), zone)).repartition("token", "span")
    timely = (F.col("delivered") <= F.col("batch")) & (F.col("until").isNull() | (F.col("until") > F.col("batch")))
    # A window has one bar for each start, so these put its bars in order.
    order = {c: F.unix_micros("window_start") for c in ("first_ord", "last_ord")}
    taken = bars_so_far(dealt, spec, "span").join(sized_broadcast(closing), "window_start").where(timely).withColumns(order)
    return B.finish(taken.groupBy("span", "minutes", "token", "start_us", "batch").agg(*B.roll_up_aggs(spec)), spec, "batch")


def still_open(bars: DataFrame, widths, zone: str, clock: Clock, grace_seconds: int = config.GRACE_SECONDS) -> DataFrame:
    """Bars that a window of some width still waits for after the clock."""
    widest = [w for w in widths if not any(v > w and v % w == 0 for v in widths)]  # the others nest in these
    ends = [window_start_micros(F.col("window_start"), w, zone) + F.lit(w * MICROS_PER_MINUTE) for w in widest]
    return bars.where(F.greatest(*ends, ends[0]) + F.lit(grace_seconds * 1_000_000) > clock[-1][1]) if clock else bars


def contract_versions(records: DataFrame) -> DataFrame:
    """Current details per contract token after each batch that brought some:
    they hold from batch ``since`` until before ``until`` (null: still).

    ``records``: ``instrument_token``, the contract fields, ``ts``, ``ord`` and
    ``batch``.  Versions with a null ``until`` are all that later batches need."""
    fields = [*CONTRACT_FIELDS, "ts"]
    newest = records.groupBy("instrument_token", "batch").agg(*[F.max_by(c, "ord").alias(c) for c in fields], F.max("ord").alias("ord"))
    by_batch = Window.partitionBy("instrument_token").orderBy("batch")
    held = F.max_by(F.struct(*fields, "ord"), "ord").over(by_batch.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return newest.select("instrument_token", held.alias("held"), F.col("batch").alias("since"), F.lead("batch").over(by_batch).alias("until")).select(
        "instrument_token", "held.*", "since", "until"
    )


def contract_records(messages: DataFrame) -> DataFrame:
    return D.decode_contracts(messages).select("instrument_token", *CONTRACT_FIELDS, "ts", record_order().alias("ord"), "batch")


def latest_by_batch(ticks: DataFrame) -> DataFrame:
    """Last tick of each token in each batch."""
    return ticks.groupBy("token", "batch").agg(F.max_by("price", "ord").alias("price"), F.max_by("volume", "ord").alias("volume"), F.max("ord").alias("ord"), F.max("ts").alias("ts"))


def price_on_delivery(snapshots: DataFrame, ticks: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Prices snapshots from the ticks known when they were delivered.

    A snapshot takes the last tick in record order among those of earlier
    batches, whatever their time, and those of its own batch at or before it.
    Both inputs carry ``batch``; ``held`` has the latest tick per token from
    before all of them."""
    in_batch = F.struct("token", "batch")
    near = overlay_latest_tick(snapshots.withColumn("token", in_batch), ticks.withColumn("token", in_batch)).withColumn("token", F.col("token.token"))
    near = interim(near)
    known = latest_by_batch(ticks)
    if held is not None:
        known = known.unionByName(held.withColumn("batch", F.lit(BEFORE_ALL)))
    # One row per token and batch, so a busy token has as many as there are batches.
    asked = near.select("token", "batch").distinct().withColumn("asked", F.lit(True))
    earlier = Window.partitionBy("token").orderBy("batch").rangeBetween(Window.unboundedPreceding, -1)
    seeds = known.unionByName(asked, allowMissingColumns=True).withColumn("seed", F.max_by(F.struct("ord", "price", "volume"), "ord").over(earlier))
    joined = near.join(seeds.where("asked").select("token", "batch", "seed"), ["token", "batch"], "left")
    newer = F.col("seed.ord").isNotNull() & (F.col("tick_ord").isNull() | (F.col("seed.ord") > F.col("tick_ord")))
    return joined.select(
        "token", "ts", "ord", "partition", "offset", "pos", "batch", "oi",
        *[F.when(newer, F.col("seed")[c]).otherwise(F.col(c)).alias(c) for c in ("price", "volume")],
        (newer | F.col("matched")).alias("matched"),
    )


def candle_corrections(
    tick_messages: DataFrame, symbol_messages: DataFrame, deliveries: DataFrame, widths=config.CANDLE_WIDTHS, zone: str = config.DEFAULT_ZONE
) -> DataFrame:
    """Candles that a running service got wrong or never closed, in their
    corrected form: the candle columns, ``status`` ('missing' or 'changed') and
    ``missed_ticks``, the window's ticks that the service did not use."""
    points = tick_points(D.decode_ticks(first_delivered(tick_messages, deliveries)), "batch").withColumn("one", F.lit(1))
    bars = interim(small_bars(points, widths, zone, COUNTED_CANDLE))
    prices, key = ["open", "high", "low", "close"], ["minutes", "token", "window_start"]
    live = closed_windows(bars, widths, zone, COUNTED_CANDLE, read_clock(bars)).select(*key, *[F.col(c).alias(f"live_{c}") for c in (*prices, "ticks")])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"live_{c}")) for c in prices])
    found = B.roll_up(bars, widths, zone, COUNTED_CANDLE).join(live, key, "left").withColumns({
        "status": F.when(F.col("live_ticks").isNull(), "missing").when(~same, "changed"),
        "missed_ticks": F.col("ticks") - F.coalesce("live_ticks", F.lit(0)),
    }).where("status is not null")
    rows = candle_rows(found, zone, False, "status", "missed_ticks")
    return with_contracts(rows, latest_contracts(D.decode_contracts(symbol_messages))).select(*CANDLE_COLUMNS, "status", "missed_ticks")


def dropped_ticks(tick_messages: DataFrame, deliveries: DataFrame, widths=config.CANDLE_WIDTHS, zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """Ticks that came after their window had closed, a row for each width:
    ``minutes, window_start, token, ts, partition, offset, pos, price, batch,
    closed_in``."""
    points = tick_points(D.decode_ticks(first_delivered(tick_messages, deliveries).where("batch is not null")), "batch", "partition", "offset", "pos")
    points = interim(points)  # read for the clock and again for the late ones
    clock = read_clock(small_bars(points, widths, zone, B.BarSpec()))
    # A tick is late for a window that was due by the end of the batch before the tick's own.
    earlier = [(b, high) for (b, _), (_, high) in zip(clock[1:], clock)]
    known = F.broadcast(points.sparkSession.createDataFrame(earlier, "batch long, known_us long"))
    starts = [F.struct(F.lit(w).alias("minutes"), window_start_micros(F.col("ts"), w, zone).alias("start_us")) for w in validate_widths(widths, zone)]
    windows = points.join(known, "batch").select("*", F.inline(F.array(*starts))).withColumn("end_us", F.col("start_us") + F.col("minutes").cast("long") * MICROS_PER_MINUTE)
    late = with_closing_batch(windows.where(F.col("end_us") + config.GRACE_SECONDS * 1_000_000 <= F.col("known_us")), "closed_in", clock)
    late = late.withColumn("window_start", F.timestamp_micros("start_us"))
    return late.select("minutes", "window_start", "token", "ts", "partition", "offset", "pos", "price", "batch", "closed_in")


def partition_clock_ticks(tick_messages: DataFrame, deliveries: DataFrame, widths=config.CANDLE_WIDTHS, zone: str = config.DEFAULT_ZONE, grace_seconds: int = config.GRACE_SECONDS) -> DataFrame:
    """Ticks that a service drops only because other partitions ran ahead.

    One clock follows the whole feed, as the services' does, and one each
    partition: the latest timestamp delivered before a tick's own batch.  Listed
    are the ticks that come past the end of their window and its grace by the
    first clock but not by the second, a row for each width.  The clocks come
    from one row per partition and batch."""
    points = interim(tick_points(D.decode_ticks(first_delivered(tick_messages, deliveries).where("batch is not null")), "batch", "partition", "offset", "pos"))
    highs = points.groupBy("partition", "batch").agg(F.max("ts").alias("high"))
    before = lambda *keys: F.max("high").over(Window.partitionBy(*keys).orderBy("batch").rangeBetween(Window.unboundedPreceding, -1))
    clocks = highs.select("partition", "batch", before().alias("feed_clock"), before("partition").alias("partition_clock"))
    starts = [F.struct(F.lit(w).alias("minutes"), window_start_micros(F.col("ts"), w, zone).alias("start")) for w in validate_widths(widths, zone)]
    due = F.col("start") + F.col("minutes").cast("long") * F.lit(MICROS_PER_MINUTE) + F.lit(grace_seconds * 1_000_000)
    late = lambda clock: F.coalesce(F.unix_micros(clock) >= due, F.lit(False))
    ahead = points.join(clocks, ["partition", "batch"]).where(F.col("partition_clock").isNull() | (F.col("feed_clock") > F.col("partition_clock")))
    found = ahead.select("*", F.inline(F.array(*starts))).where(late(F.col("feed_clock")) & ~late(F.col("partition_clock")))
    return found.dropDuplicates(["minutes", "partition", "offset", "pos"]).select(
        "minutes", "partition", "offset", "pos", "token", "ts", F.timestamp_micros("start").alias("window_start"), "batch", "feed_clock", "partition_clock"
    )
