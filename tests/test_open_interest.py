"""Open-interest jobs on small hand-built feeds (invented rows)."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import at, envelope
from marketbars.functions import signals
from marketbars.operators.enrich import sized_broadcast, with_contracts
from marketbars.operators.latest import latest_contracts
from marketbars.operators.overlay import overlay_latest_tick
from marketbars.plans import open_interest as PO
from marketbars.plans.tables import to_messages
from marketbars.sources.decode import decode_contracts
from test_candles import symbol_feed, tick_feed

# (seq, ms, token, oi, last_price, volume)
SNAPS = [
    (1, 1000, 101, 5000, 99.0, 7),
    (2, 10000, 303, 800, 10.0, 3),
    (3, 45000, 101, 5400, 1.0, 8),
    (4, 50000, 303, 900, 12.0, 4),
    (5, 55000, 202, 70, 1.0, 1),
    (6, 61000, 101, 5400, 1.0, 9),
    (7, 110000, 101, 5100, 1.0, 9),
]


def oi_feed(spark, snaps=SNAPS):
    rows = [
        (0, seq, ms, {str(tok): {"token": tok, "oi": oi, "last_price": p, "volume": v}})
        for seq, ms, tok, oi, p, v in snaps
    ]
    return envelope(spark, rows, "oi")


def test_overlay_worked_example(spark):
    out = {r.offset: r for r in PO.oi_overlay(oi_feed(spark), tick_feed(spark)).collect()}
    assert (out[1].price, out[1].volume, out[1].matched) == (99.0, 7, False)
    assert (out[2].price, out[2].matched) == (10.0, False)
    assert (out[3].price, out[3].volume, out[3].matched) == (98.0, 1500, True)
    assert (out[5].price, out[5].volume) == (50.0, 10)
    assert (out[6].price, out[6].volume) == (103.0, 1700)


def test_oi_analysis_worked_example(spark):
    d = {(r.token, r.windowStart): r for r in PO.oi_analysis(oi_feed(spark), tick_feed(spark), symbol_feed(spark), widths=(1,)).collect()}
    r = d[(101, "2024-01-02 09:00:00")]
    assert (r.oldOi, r.newOi, r.oiChange, r.oldPrice, r.newPrice, r.priceChange, r.volume) == (5000, 5400, 400, 99.0, 98.0, -1.0, 1500)
    assert r.oiInterpretation == "SHORT_BUILDUP" and r.oiSentiment == signals.SENTIMENT_PRICE_DOWN_OI_UP
    r = d[(101, "2024-01-02 09:01:00")]
    assert (r.oldOi, r.newOi, r.oiChange, r.oldPrice, r.newPrice, r.priceChange, r.volume) == (5400, 5100, -300, 103.0, 106.0, 3.0, 1900)
    assert r.oiInterpretation == "SHORT_COVERING"
    r = d[(202, "2024-01-02 09:00:00")]
    assert (r.oiChange, r.priceChange, r.oiInterpretation, r.oiSentiment) == (0, 0.0, "NEUTRAL", signals.SENTIMENT_UNCLEAR)
    r = d[(303, "2024-01-02 09:00:00")]
    assert (r.oldOi, r.newOi, r.oldPrice, r.newPrice, r.volume, r.oiInterpretation, r.symbol, r.strike) == (
        800, 900, 10.0, 12.0, 4, "LONG_BUILDUP", "", 0,
    )
    assert r.windowInterval == "1"

    c = {(r.token, r.windowStart): r for r in PO.oi_analysis(oi_feed(spark), tick_feed(spark), symbol_feed(spark), widths=(1,), compat=True).collect()}
    assert c[(101, "2024-01-02 09:00:00")].oiInterpretation == "SHORT_COVERING"
    assert c[(101, "2024-01-02 09:01:00")].oiInterpretation == "SHORT_BUILDUP"
    assert c[(202, "2024-01-02 09:00:00")].oiInterpretation == "LONG_UNWINDING"
    assert c[(101, "2024-01-02 09:00:00")].windowInterval == "-1000"


@pytest.mark.parametrize(
    "p,o,label,compat,sentence",
    [
        (1.0, 1, "LONG_BUILDUP", "LONG_BUILDUP", signals.SENTIMENT_BOTH_UP),
        (1.0, -1, "SHORT_COVERING", "SHORT_BUILDUP", signals.SENTIMENT_PRICE_UP_OI_DOWN),
        (-1.0, 1, "SHORT_BUILDUP", "SHORT_COVERING", signals.SENTIMENT_PRICE_DOWN_OI_UP),
        (-1.0, -1, "LONG_UNWINDING", "LONG_UNWINDING", signals.SENTIMENT_BOTH_DOWN),
        (0.0, 1, "NEUTRAL", "SHORT_COVERING", signals.SENTIMENT_FLAT_PRICE_OI_UP),
        (0.0, -1, "NEUTRAL", "LONG_UNWINDING", signals.SENTIMENT_FLAT_PRICE_OI_DOWN),
        (1.0, 0, "NEUTRAL", "SHORT_BUILDUP", signals.SENTIMENT_UNCLEAR),
        (-1.0, 0, "NEUTRAL", "LONG_UNWINDING", signals.SENTIMENT_UNCLEAR),
        (0.0, 0, "NEUTRAL", "LONG_UNWINDING", signals.SENTIMENT_UNCLEAR),
    ],
)
def test_classification_table(spark, p, o, label, compat, sentence):
    df = spark.createDataFrame([(p, o)], "p double, o bigint")
    r = df.select(
        signals.position_label(F.col("p"), F.col("o")).alias("a"),
        signals.position_label_compat(F.col("p"), F.col("o")).alias("b"),
        signals.sentiment(F.col("p"), F.col("o")).alias("c"),
    ).collect()[0]
    assert (r.a, r.b, r.c) == (label, compat, sentence)


def _brute_force_overlay(snaps, ticks):
    out = {}
    for s in snaps:
        best = None
        for t in ticks:
            if t["token"] == s["token"] and t["ts"] <= s["ts"] and (best is None or t["ord"] > best["ord"]):
                best = t
        out[s["ord"]] = (best["price"], best["volume"], True) if best else (s["price"], s["volume"], False)
    return out


def test_overlay_matches_brute_force_across_buckets(spark):
    rnd = random.Random(7)
    ticks, snaps = [], []
    for i in range(300):
        ticks.append({"token": rnd.randint(1, 4), "ts": rnd.randint(0, 600), "ord": 2 * i, "price": float(i), "volume": i})
    for i in range(200):
        snaps.append({"token": rnd.randint(1, 5), "ts": rnd.randint(0, 600), "ord": 2 * i + 1, "price": -1.0, "volume": -1})
    # order keys must follow timestamps, as packed record order does
    ticks.sort(key=lambda r: r["ts"])
    snaps.sort(key=lambda r: r["ts"])
    for i, r in enumerate(ticks):
        r["ord"] = r["ts"] * 10_000 + 2 * i
    for i, r in enumerate(snaps):
        r["ord"] = r["ts"] * 10_000 + 2 * i + 1
    schema = "token int, ts timestamp, ord decimal(38,0), price double, volume int"

    def df(rows):
        import datetime as dt

        base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
        return spark.createDataFrame(
            [(r["token"], base + dt.timedelta(seconds=r["ts"]), Decimal(r["ord"]), r["price"], r["volume"]) for r in rows], schema
        )

    got = {int(r.ord): (r.price, r.volume, r.matched) for r in overlay_latest_tick(df(snaps), df(ticks), bucket_seconds=30).collect()}
    assert got == _brute_force_overlay(snaps, ticks)


def test_first_last_oi_lone_snapshot(spark):
    feed = oi_feed(spark, [(1, 1000, 9, 500, 3.0, 2)])
    r = PO.first_last_oi(feed, tick_feed(spark, [(1, 0, 1, 1.0, 1)]), widths=(5,)).collect()[0]
    assert (r.old_oi, r.new_oi, r.old_price, r.new_price, r.volume) == (500, 500, 3.0, 3.0, 2)


def test_snapshots_that_no_tick_came_before(spark):
    found = PO.snapshots_without_tick(oi_feed(spark), tick_feed(spark)).collect()
    assert sorted(map(tuple, found)) == [(101, 1, at(1000).replace(tzinfo=None)), (303, 2, at(10000).replace(tzinfo=None))]


def test_gap_between_candle_and_open_interest_prices(spark):
    """Token 303 has no candles.  The first snapshot of 101 keeps its own price, 99."""
    found = PO.candle_oi_price_gap(oi_feed(spark), tick_feed(spark), 1).collect()
    assert sorted(map(tuple, found)) == [(101, "2024-01-02 09:00:00", 2.0, -1.0, -3.0), (101, "2024-01-02 09:01:00", 3.0, 3.0, 0.0), (202, "2024-01-02 09:00:00", 0.0, 0.0, 0.0)]


def test_board_of_latest_windows(spark):
    results = spark.createDataFrame(
        [("5", 1, "09:05", "NEUTRAL", 0, None, "S"), ("5", 1, "09:00", "LONG_BUILDUP", 4, 1.0, "S"), ("15", 1, "09:00", "SHORT_BUILDUP", 4, -1.0, "S"), ("5", 2, "09:00", "NEUTRAL", 9, 0.0, "")],
        "windowInterval string, token int, windowStart string, oiInterpretation string, oiChange long, priceChange double, symbol string",
    )
    found = PO.oi_latest_board(results).select(*results.columns).collect()
    assert {tuple(r) for r in found} == {tuple(r) for r in results.collect() if r.oiInterpretation != "LONG_BUILDUP"}


def test_results_as_messages(spark):
    results = PO.oi_analysis(oi_feed(spark), tick_feed(spark), symbol_feed(spark), widths=(1,)).where("token = 303")
    (row,), (message,) = results.collect(), to_messages(results, PO.OI_COLUMNS).collect()
    sent = json.loads(message.value)
    assert str(message.key) == "303" and list(sent) == PO.OI_COLUMNS and sent == row.asDict()


def test_contract_lookup_beyond_the_broadcast_bound(spark):
    tokens, current = spark.createDataFrame([(101,), (202,), (303,)], "token int"), latest_contracts(decode_contracts(symbol_feed(spark)))
    joined = [sorted(map(str, with_contracts(tokens, current, broadcast_max_bytes=most).collect())) for most in (0, 10**6)]
    assert joined[0] == joined[1] and len(joined[0]) == 3
    table = spark.createDataFrame([("x" * 1000, None), (None, 5)], "a string, b long")  # 1001 bytes of values, 48 a row
    hinted = lambda most: "ResolvedHint" in sized_broadcast(table, most)._jdf.queryExecution().analyzed().toString()
    assert hinted(1097) and not hinted(1096) and hinted(10**9)
    assert sized_broadcast(table.limit(0), 0).count() == 0
