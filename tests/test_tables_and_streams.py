"""Landing, publishing and streaming against small feeds built here."""

from __future__ import annotations

import json
import time

import pytest

from conftest import envelope
from marketbars.operators.latest import latest_ticks
from marketbars.plans import landing as PL
from marketbars.plans import tables as PT
from marketbars.sources import decode as D
from marketbars.streaming import jobs as SJ
from marketbars.streaming.live import read_results

MINUTE = 60_000


@pytest.fixture(autouse=True)
def checkpoints(spark, tmp_path_factory):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))


def tick(offset, ms, price, token=7):
    return (0, offset, ms, {"x": {"instrument_token": token, "last_price": price, "volume_traded": offset}})


def test_landing_adds_and_never_removes(spark, tmp_path):
    table, bad = str(tmp_path / "ticks"), str(tmp_path / "bad")
    day = [tick(i, i * 1000, float(i)) for i in range(5)] + [(0, 9, 0, "{cut")]
    PL.land_feed(envelope(spark, day), "ticks", table, bad)
    PL.land_feed(envelope(spark, day[1:3] + day[5:]), "ticks", table, bad)  # part of the day again
    PL.land_feed(envelope(spark, [tick(5, 6000, 5.0)]), "ticks", table, bad)  # more of the same day
    assert sorted(r.offset for r in PL.read_landed(spark, table).collect()) == [0, 1, 2, 3, 4, 5]
    assert [(r.offset, r.reason) for r in PL.read_landed(spark, bad, of=table).collect()] == [(9, "invalid_json")]


def test_contract_log_keeps_both_batches_of_a_day(spark, tmp_path):
    table, bad = str(tmp_path / "symbols"), str(tmp_path / "bad")
    for offset in (1, 2):
        PL.land_feed(envelope(spark, [(0, offset, offset, [{"instrument_token": str(offset)}])]), "symbols", table, bad)
    assert sorted(r.instrument_token for r in PL.read_landed(spark, table).collect()) == ["1", "2"]


def test_runs_resume_and_report(spark, tmp_path, monkeypatch):
    """Three batches: a repeat and a late message, an id that names no message,
    and a run that stops just before it ends."""
    feed = envelope(spark, [tick(0, 0, 1.0), (0, 1, 1000, {}), (0, 2, 2000, "{cut"), tick(4, 4000, 4.0), tick(5, 5000, 5.0), tick(10_000, 6000, 6.0), tick(7, 7000, 7.0)])
    named = {0: [0, 1, 4], 1: [1, 2, 5, 99], 2: [0, 10_000, 1, 1]}
    log = feed.select("topic", "partition", "offset", "timestamp").unionByName(envelope(spark, [tick(99, 2500, 0.0)]).select("topic", "partition", "offset", "timestamp"))
    batches = spark.createDataFrame([(o, b) for b, offsets in named.items() for o in offsets], "offset long, batch long")
    land = lambda: PL.land_deliveries(spark, {"ticks": ("t", feed)}, log.join(batches, "offset"), str(tmp_path))
    commit = PL.intervals
    monkeypatch.setattr(PL, "intervals", lambda offsets: commit(offsets) if PL.committed_runs(spark, f"{tmp_path}/ticks") != [0] else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        land()
    assert PL.committed_runs(spark, f"{tmp_path}/ticks") == [0]
    monkeypatch.setattr(PL, "intervals", commit)
    for _ in range(2):
        report = sorted(tuple(r) for r in land().select("batch", "partition", "messages", "repeated", "rejected", "records", "last_offset").collect())
        assert report == [(0, 0, 3, 0, 0, 2, 4), (1, 0, 3, 1, 1, 1, 5), (2, 0, 3, 2, 0, 1, 10_000)]
        assert sorted(r.offset for r in PL.read_landed(spark, f"{tmp_path}/ticks").collect()) == [0, 4, 5, 10_000]
    held = PL.read_ledger(spark, f"{tmp_path}/ticks").where("run = 1").first()
    assert [tuple(i) for i in held.intervals] == [(2, 2), (5, 5)]


def test_latest_ticks_stay_in_streaming_state(spark, tmp_path):
    """The second run brings an older tick of token 7 and a new token."""
    source, work = str(tmp_path / "ticks"), str(tmp_path / "work")
    assert SJ.latest_ticks_stream(spark, spark.readStream.schema(envelope(spark, []).schema).parquet(str(tmp_path)), str(tmp_path / "none")).count() == 0
    for step, expected in (([tick(1, 5000, 5.0), tick(2, 9000, 6.0)], {(7, 6.0, 2)}), ([tick(3, 7000, 7.0), tick(4, 0, 8.0, token=8)], {(7, 6.0, 2), (8, 8.0, 4)})):
        envelope(spark, step).coalesce(1).write.mode("append").parquet(source)
        found = SJ.latest_ticks_stream(spark, source, work).collect()
        assert {(r.token, r.last_price, r.volume_traded) for r in found} == expected
    everything = latest_ticks(D.decode_ticks(spark.read.parquet(source)))
    assert sorted(everything.collect()) == sorted(found)


def test_contracts_table_keeps_newer_records(spark, tmp_path):
    table = str(tmp_path / "contracts")
    batch = lambda offset, ms, name, token="1": envelope(spark, [(0, offset, ms, [{"instrument_token": token, "name": name}])])
    for b in (batch(2, 2000, "new"), batch(1, 1000, "old"), batch(3, 3000, "other", "2"), batch(2, 2000, "new")):
        PT.upsert_contracts(spark, table, b)
    assert {r.instrument_token: r.name for r in PT.read_contracts_table(spark, table).collect()} == {"1": "new", "2": "other"}


def test_late_tick_does_not_replace_a_newer_one(spark, tmp_path):
    """Four micro-batches; the second brings a tick older than the one held."""
    ticks, oi = str(tmp_path / "t"), str(tmp_path / "o")
    snap = lambda offset, ms: (0, offset, ms, {"x": {"token": 7, "oi": 1, "last_price": 1.0}})
    steps = [([tick(1, 100_000, 50.0)], [snap(1, 101_000)]), ([tick(2, 90_000, 40.0)], [snap(2, 102_000)]), ([], [snap(3, 110_000)]), ([tick(3, 111_000, 60.0)], [snap(4, 112_000)])]
    for ticks_now, snaps_now in steps:
        envelope(spark, ticks_now).write.mode("append").parquet(ticks)
        envelope(spark, snaps_now).write.mode("append").parquet(oi)
        envelope(spark, []).write.mode("append").parquet(str(tmp_path / "s"))
        SJ.oi_analysis_stream(spark, oi, ticks, str(tmp_path / "s"), str(tmp_path / "work"), widths=(5,))
    priced = read_results(spark, str(tmp_path / "work"), "priced").collect()
    assert {r.offset: r.price for r in priced} == {1: 50.0, 2: 50.0, 3: 50.0, 4: 60.0}


def test_candle_stream_runs_on_and_publishes(spark, tmp_path):
    ticks, symbols, work = (str(tmp_path / n) for n in ("t", "s", "work"))
    envelope(spark, [(0, 1, 0, [{"instrument_token": "7", "name": "N"}])]).write.parquet(symbols)
    envelope(spark, [tick(1, 0, 5.0), tick(2, 1000, 7.0)]).write.parquet(ticks)
    queries = SJ.price_candles_stream(spark, ticks, symbols, work, widths=(1,), available_now=False)
    try:
        envelope(spark, [tick(3, 2 * MINUTE, 9.0)]).write.mode("append").parquet(ticks)  # closes the first window
        rows, until = [], time.time() + 90
        while not rows and time.time() < until and all(q.isActive for q in queries):
            time.sleep(1)
            if PT.path_exists(spark, f"{work}/messages/turn=1/_SUCCESS"):
                rows = read_results(spark, work, "messages").collect()
        assert all(q.isActive for q in queries)
    finally:
        for q in queries:
            q.stop()
    (row,) = rows
    value = json.loads(row.value)
    assert row.key == "7" and (value["open"], value["high"], value["low"], value["close"], value["name"]) == (5.0, 7.0, 5.0, 7.0, "N")


def test_candle_stream_resumes_an_open_window(spark, tmp_path):
    ticks, symbols, work = (str(tmp_path / n) for n in ("t", "s", "work"))
    envelope(spark, []).write.parquet(symbols)
    envelope(spark, [tick(1, 0, 5.0)]).write.parquet(ticks)
    run = lambda: SJ.price_candles_stream(spark, ticks, symbols, work, widths=(1,))
    run()
    envelope(spark, [tick(2, 30_000, 8.0), tick(3, 3 * MINUTE, 1.0)]).write.mode("append").parquet(ticks)
    assert [(r.open, r.close) for r in run().collect()] == [(5.0, 8.0)]


def test_landing_stream_takes_copies_once(spark, tmp_path):
    source, work = str(tmp_path / "t"), str(tmp_path / "work")
    for rows in ([tick(1, 0, 5.0), tick(1, 0, 5.0), (0, 9, 0, "{cut")], [tick(1, 0, 5.0), tick(2, 1000, 7.0), (0, 9, 0, "{cut")]):
        envelope(spark, rows).write.mode("append").parquet(source)
        landed = SJ.landed_stream_table(spark, source, "ticks", work)
    assert sorted((r.offset, r.last_price) for r in landed.collect()) == [(1, 5.0), (2, 7.0)]
    assert spark.read.parquet(f"{work}/ticks_quarantine").count() == 1


def test_latest_ticks_stream_keeps_the_newest(spark, tmp_path):
    source, work = str(tmp_path / "t"), str(tmp_path / "work")
    for rows in ([tick(1, 2000, 5.0), tick(2, 0, 1.0, 8)], [tick(3, 1000, 7.0), tick(4, 3000, 2.0, 8)]):
        envelope(spark, rows).write.mode("append").parquet(source)
        latest = SJ.latest_ticks_stream(spark, source, work)
    assert {r.token: r.last_price for r in latest.collect()} == {7: 5.0, 8: 2.0}
