"""Live services against a plain-Python account of what they should publish.

Messages are made up: some come late, some come again in a later batch."""

from __future__ import annotations

import json
import random
from functools import reduce
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conftest import BASE, envelope
from marketbars import config
from marketbars.operators import bars as B
from marketbars.operators.latest import tick_points
from marketbars.plans import deliveries as PD
from marketbars.plans import tables as PT
from marketbars.session import checkpoint_root
from marketbars.sources import decode as D
from marketbars.streaming import live

WIDTHS, GRACE, BATCHES, MINUTE = (1, 3), 5_000, 6, 60_000
NAMES = {0: "first", 3: "renamed"}  # batch that brings a contract list: name in it


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark, tmp_path_factory):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))


def history(seed: int):
    """(offset, ms, token, value, batches that deliver it), two minutes a batch."""
    draw = random.Random(seed)
    rows = []
    for offset in range(90):
        ms = draw.randrange(BATCHES * 2 * MINUTE)
        first = min(ms // (2 * MINUTE) + draw.choice([0, 0, 0, 0, 1, 2]), BATCHES - 1)
        again = [first + draw.randrange(1, 3)] if draw.random() < 0.2 else []
        rows.append((offset, ms, draw.choice([7, 8]), float(draw.randrange(1, 100)), [first, *[b for b in again if b < BATCHES]]))
    return rows


TICKS, SNAPSHOTS = history(1), history(2)


def deliveries(spark, batch: int) -> DataFrame:
    ticks = [(0, o, ms, {"x": {"instrument_token": t, "last_price": v, "volume_traded": o}}) for o, ms, t, v, b in TICKS if batch in b]
    snaps = [(0, o, ms, {"x": {"token": t, "oi": int(v), "last_price": 0.5, "volume": o}}) for o, ms, t, v, b in SNAPSHOTS if batch in b]
    lists = [(0, batch, batch, [{"instrument_token": "7", "name": NAMES[batch]}])] if batch in NAMES else []
    bad = [(1, batch, batch, "{cut")]
    feeds = [envelope(spark, rows, topic) for rows, topic in ((ticks + bad, config.TICK_TOPIC), (snaps, config.OI_TOPIC), (lists, config.SYMBOL_TOPIC))]
    return reduce(DataFrame.unionAll, feeds).withColumn("batch", F.lit(batch).cast("long"))


def run(spark, folder, groups, service) -> str:
    """Delivers groups of batches, starting the service anew for each."""
    source, work = str(folder / "source"), str(folder / "work")
    for group in groups:
        reduce(DataFrame.unionAll, [deliveries(spark, b) for b in group]).coalesce(1).write.mode("append").parquet(source)
        service(spark.readStream.schema(spark.read.parquet(source).schema).parquet(source), work, available_now=True)
    return work


def run_in_pieces(spark, folder, cuts, service) -> str:
    """Delivers all batches as one row of messages, cut at the given shares of
    it, wherever in a batch that is; the service starts anew for each piece."""
    source, work = str(folder / "source"), str(folder / "work")
    log = reduce(DataFrame.unionAll, [deliveries(spark, b) for b in range(BATCHES)]).toPandas()
    log = log.sample(frac=1, random_state=3).sort_values("batch", kind="stable")
    places = [0, *[int(len(log) * c) for c in cuts], len(log)]
    for a, b in zip(places, places[1:]):
        spark.createDataFrame(log[a:b], deliveries(spark, 0).schema).coalesce(1).write.mode("append").parquet(source)
        service(spark.readStream.schema(spark.read.parquet(source).schema).option("maxFilesPerTrigger", 1).parquet(source), work, available_now=True)
    return work


@pytest.mark.parametrize("service, columns", [(live.live_candles, ["token", "windowInterval", "window_start", "batch", "open", "high", "low", "close", "name"]), (live.live_open_interest, ["token", "windowInterval", "windowStart", "batch", "oldOi", "newOi", "oldPrice", "newPrice", "name"])])
def test_results_do_not_depend_on_how_batches_are_cut(spark, tmp_path, service, columns):
    run_service = lambda *a, **k: service(*a, widths=WIDTHS, **k)
    read = lambda work: sorted(tuple(r) for r in live.read_results(spark, work).select(*columns).collect())
    whole = read(run(spark, tmp_path / "whole", ALL_AT_ONCE, run_service))
    assert read(run_in_pieces(spark, tmp_path / "pieces", [0.13, 0.6], run_service)) == whole


def test_a_service_keeps_no_old_versions(spark, tmp_path):
    """Ten micro-batches in one run leave two versions of each state table."""
    source, work = tmp_path / "source", tmp_path / "work"
    for batch in range(10):
        deliveries(spark, batch % BATCHES).withColumn("batch", F.lit(batch).cast("long")).coalesce(1).write.mode("append").parquet(str(source))
    before = {*Path(checkpoint_root(spark)).rglob("*.parquet")}
    stream = spark.readStream.schema(spark.read.parquet(str(source)).schema).option("maxFilesPerTrigger", 1).parquet(str(source))
    live.live_prices(stream, str(work), available_now=True)
    versions = {table.name: len([*table.glob("turn=*")]) for table in work.iterdir()}
    assert all(versions[name] <= 2 for name in ("latest_ticks", "ticks")) and versions["priced"] == 10
    assert len([*(work / "arrived").glob("epoch=*")]) <= 2
    assert {*Path(checkpoint_root(spark)).rglob("*.parquet")} == before


def test_messages_reach_a_broker_once_or_marked(spark, tmp_path, monkeypatch):
    """The sink is a folder that only grows, as a topic does; the job is made
    to fail just after sending."""
    topic, notes = str(tmp_path / "topic"), str(tmp_path / "notes")
    messages = spark.createDataFrame([("7", "{}"), ("8", "{}")], "key string, value string")
    make = PT.make_folder

    def fail(spark, path):
        if path.endswith("sent"):
            raise OSError("lost")
        make(spark, path)

    send = lambda: PT.send_once(messages, notes, "json", {"path": topic})
    monkeypatch.setattr(PT, "make_folder", fail)
    with pytest.raises(OSError):
        send()
    monkeypatch.setattr(PT, "make_folder", make)
    send()
    send()
    rows = spark.read.json(topic).collect()
    assert sorted((r.key, r.headers is not None) for r in rows) == [("7", False), ("7", True), ("8", False), ("8", True)]


def closings(rows):
    """Batch after which each window end is due, by width and start."""
    high, closed = -1, {}
    for batch in range(BATCHES):
        high = max([high, *[r[1] for r in rows if r[4][0] == batch]])
        for width in WIDTHS:
            for start in range(0, BATCHES * 2 * MINUTE, width * MINUTE):
                if start + width * MINUTE + GRACE <= high:
                    closed.setdefault((width, start), batch)
    return closed


def used(rows):
    """Rows that count for each closed window and token, in record order."""
    found = {}
    for (width, start), closing in closings(rows).items():
        for r in sorted(rows, key=lambda r: (r[1], r[0])):
            if start <= r[1] < start + width * MINUTE and r[4][0] <= closing:
                found.setdefault((r[2], str(width), start, closing), []).append(r)
    return found


def price(snapshot):
    """Price known when a snapshot was first delivered, None without a tick."""
    batch = snapshot[4][0]
    known = [t for t in TICKS if t[2] == snapshot[2] and (t[4][0] < batch or (t[4][0] == batch and t[1] <= snapshot[1]))]
    return max(known, key=lambda t: (t[1], t[0]))[3] if known else None


def since_base(text: str) -> int:
    hours, minutes, seconds = map(int, text[11:].split(":"))
    return ((hours - 9) * 60 + minutes) * MINUTE + seconds * 1000


ALL_AT_ONCE, PIECEMEAL = [range(BATCHES)], [[0], [1, 2], [3, 4, 5]]


@pytest.mark.parametrize("groups", [ALL_AT_ONCE, PIECEMEAL], ids=["one run", "restarts"])
def test_live_candles(spark, tmp_path, groups):
    assert BASE.hour == 1  # 09:00 in the default zone
    work = run(spark, tmp_path, groups, lambda *a, **k: live.live_candles(*a, widths=WIDTHS, **k))
    rows = live.read_results(spark, work).collect()
    name = lambda token, batch: (NAMES[3] if batch >= 3 else NAMES[0]) if token == 7 else ""
    expected = {
        (token, width, start, batch, v[0], max(v), min(v), v[-1], name(token, batch))
        for (token, width, start, batch), ticks in used(TICKS).items() for v in [[t[3] for t in ticks]]
    }
    found = [(r.token, r.windowInterval, since_base(r.window_start), r.batch, r.open, r.high, r.low, r.close, r.name) for r in rows]
    assert len(found) == len(expected) and set(found) == expected
    messages = [json.loads(m.value) for m in live.read_results(spark, work, "messages").collect()]
    assert sorted((m["token"], m["windowInterval"], m["window_start"]) for m in messages) == sorted((r.token, r.windowInterval, r.window_start) for r in rows)
    assert {r.reason for r in live.read_results(spark, work, "quarantine").collect()} == {"invalid_json"}


@pytest.mark.parametrize("groups", [ALL_AT_ONCE, PIECEMEAL], ids=["one run", "restarts"])
def test_live_open_interest(spark, tmp_path, groups):
    work = run(spark, tmp_path, groups, lambda *a, **k: live.live_open_interest(*a, widths=WIDTHS, **k))
    priced = {}
    for r in sorted(live.read_results(spark, work, "priced").collect(), key=lambda r: -r.batch):
        priced[r.offset] = (r.batch, r.price if r.matched else None)  # the first delivery comes last
    assert priced == {s[0]: (s[4][0], price(s)) for s in SNAPSHOTS}
    own = lambda s: 0.5 if price(s) is None else price(s)
    expected = {
        (token, width, start, batch, int(s[0][3]), int(s[-1][3]), own(s[0]), own(s[-1])) for (token, width, start, batch), s in used(SNAPSHOTS).items()
    }
    found = [(r.token, r.windowInterval, since_base(r.windowStart), r.batch, r.oldOi, r.newOi, r.oldPrice, r.newPrice) for r in live.read_results(spark, work).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_corrections_and_dropped_ticks(spark):
    log = reduce(DataFrame.unionAll, [deliveries(spark, b) for b in range(BATCHES)])
    feed = log.where(F.col("topic") == config.TICK_TOPIC).drop("batch")
    contracts = log.where(F.col("topic") == config.SYMBOL_TOPIC).drop("batch")
    live_rows = {k[:3]: v for k, v in used(TICKS).items()}
    prices = lambda v: (v[0], max(v), min(v), v[-1])
    expected, late = set(), set()
    for token in (7, 8):
        for width in WIDTHS:
            for start in range(0, BATCHES * 2 * MINUTE, width * MINUTE):
                whole = sorted((r for r in TICKS if r[2] == token and start <= r[1] < start + width * MINUTE), key=lambda r: (r[1], r[0]))
                had = live_rows.get((token, str(width), start), [])
                if whole and (not had or prices([r[3] for r in had]) != prices([r[3] for r in whole])):
                    expected.add((token, str(width), start, "changed" if had else "missing", *prices([r[3] for r in whole]), len(whole) - len(had)))
                closing = closings(TICKS).get((width, start), BATCHES)
                late |= {(width, r[0], r[4][0], closing) for r in whole if r[4][0] > closing}
    rows = PD.candle_corrections(feed, contracts, log, WIDTHS).collect()
    assert {(r.token, r.windowInterval, since_base(r.window_start), r.status, r.open, r.high, r.low, r.close, r.missed_ticks) for r in rows} == expected
    # Late ticks form a partition of their own, whose clock lags behind.
    stalled = {t[0] for t in TICKS if t[4][0] > t[1] // (2 * MINUTE)}
    apart = lambda df: df.where("partition = 0").withColumn("partition", F.col("offset").isin(*stalled).cast("int")).coalesce(2)
    clock = lambda batch, rows: max((r[1] for r in rows if r[4][0] < batch), default=-1)
    listed = set()
    for width in WIDTHS:
        for r in TICKS:
            due = r[1] - r[1] % (width * MINUTE) + width * MINUTE + GRACE
            own = clock(r[4][0], [t for t in TICKS if (t[0] in stalled) == (r[0] in stalled)])
            if clock(r[4][0], TICKS) >= due > own:
                listed.add((width, int(r[0] in stalled), r[0], r[4][0]))
    rows = PD.partition_clock_ticks(apart(feed), apart(log.where(F.col("topic") == config.TICK_TOPIC)), WIDTHS).collect()
    assert listed and len(rows) == len(listed) and {(r.minutes, r.partition, r.offset, r.batch) for r in rows} == listed
    assert PD.partition_clock_ticks(feed.where("partition = 0"), log, WIDTHS).isEmpty()
    dropped = PD.dropped_ticks(feed, log, WIDTHS).collect()
    assert late and {(r.minutes, r.offset, r.batch, r.closed_in) for r in dropped} == late and len(dropped) == len(late)


def test_clock_is_searched_once_for_each_window_end(spark, monkeypatch):
    log = reduce(DataFrame.unionAll, [deliveries(spark, b) for b in range(BATCHES)])
    feed = log.where(F.col("topic") == config.TICK_TOPIC).drop("batch")
    searches, search = spark.sparkContext.accumulator(0), PD.closing_batch

    def counted(batch):
        searches.add(1)
        return batch

    monkeypatch.setattr(PD, "closing_batch", lambda *a, **k: F.udf(counted, "long")(search(*a, **k)))
    PD.dropped_ticks(feed, log, WIDTHS).collect()
    ends = sum(BATCHES * 2 // width for width in WIDTHS)
    assert 0 < searches.value <= 2 * ends  # Spark may work a filtered column out twice


def test_windows_are_closed_without_sorting_their_bars(spark):
    """A repeated record counts with the price of its first batch, and picking
    it needs no sort of the bars of every width."""
    order = F.lit(5).cast("decimal(38,0)")
    rows = spark.createDataFrame([(1, 2, 9.0), (1, 1, 7.0)], "token int, batch long, price double")
    points = rows.select("token", "batch", "price", F.lit(BASE).alias("ts"), order.alias("ord"))
    bars = PD.small_bars(points, (1, 60), "UTC", B.CANDLE)
    closed = PD.closed_windows(bars, (1, 60), "UTC", B.CANDLE, [(2, int(BASE.timestamp() * 1e6) + 7_200_000_000)])
    assert "SortAggregate" not in closed._jdf.queryExecution().executedPlan().toString()
    assert {(r.minutes, r.open, r.close, r.high) for r in closed.collect()} == {(1, 7.0, 7.0, 9.0), (60, 7.0, 7.0, 9.0)}


def made_up_bars(spark, widths) -> DataFrame:
    rows = spark.createDataFrame([(1, 1, 7.0), (1, 2, 9.0), (2, 2, 5.0)], "token int, batch long, price double")
    points = rows.select("token", "batch", "price", F.lit(BASE).alias("ts"), F.col("batch").cast("decimal(38,0)").alias("ord"))
    return PD.interim(PD.small_bars(points, widths, "UTC", B.CANDLE))


def test_bars_move_once_to_be_closed(spark):
    widths, base = (1, 3, 60), int(BASE.timestamp() * 1e6)
    clock = [(1, base + 120_000_000), (2, base + 7_200_000_000)]
    closed = PD.closed_windows(made_up_bars(spark, widths), widths, "UTC", B.CANDLE, clock)
    assert closed._jdf.queryExecution().sparkPlan().toString().count("Repartition") + closed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = {(r.minutes, r.token, r.batch, r.open, r.close) for r in closed.collect()}
    assert found >= {(1, 1, 1, 7.0, 7.0), (60, 1, 2, 7.0, 9.0), (60, 2, 2, 5.0, 5.0)}


def test_open_windows_are_looked_up_by_the_widest_alone(spark):
    widths = (1, 3, 5, 15, 30, 60)
    bars, base = made_up_bars(spark, widths), int(BASE.timestamp() * 1e6)
    held = PD.still_open(bars, widths, "Asia/Kolkata", [(1, base + 60_000_000)])
    assert held.count() == 3
    assert held._jdf.queryExecution().optimizedPlan().toString().count("from_utc_timestamp") <= 2
    assert PD.still_open(bars, widths, "Asia/Kolkata", [(1, base + 7_200_000_000)]).isEmpty()


def test_services_store_only_the_fields_they_use(spark):
    ticks = deliveries(spark, 0).where(F.col("topic") == config.TICK_TOPIC)
    stored, full = live.PARSERS["ticks"](ticks), D.parse_ticks(ticks)
    assert stored.schema["entries"].dataType.elementType["value"].dataType.names == ["instrument_token", "last_price", "volume_traded"]
    assert D.rejected(stored).collect() == D.rejected(full).collect() != []
    assert tick_points(D.decode_ticks(stored)).collect() == tick_points(D.decode_ticks(full)).collect() != []
