"""Candles on a small hand-built tick feed (invented rows)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import BASE, envelope
from marketbars.functions.windows import WidthError
from marketbars.plans import candles as PC

# (seq, ms, token, last_price, volume_traded); rows 5 and 6 straddle a minute.
TICKS = [
    (1, 5000, 101, 100.0, 1000),
    (2, 20000, 101, 104.0, 1200),
    (3, 30000, 202, 50.0, 10),
    (4, 40000, 101, 98.0, 1500),
    (5, 59999, 101, 102.0, 1600),
    (6, 60000, 101, 103.0, 1700),
    (7, 100000, 101, 106.0, 1900),
]

SYMBOLS = [
    {"instrument_token": "101", "exchange": "NFO", "name": "OLD", "expiry": "2024-02-29T00:00:00Z", "strike": 21000, "instrument_type": "PE"},
    {"instrument_token": "101", "exchange": "NFO", "name": "NIFTY", "expiry": "2024-03-28T00:00:00Z", "strike": 22000, "instrument_type": "CE"},
    {"instrument_token": "202", "exchange": "NSE", "name": None, "expiry": None, "strike": 0, "instrument_type": "EQ"},
    {"instrument_token": "0303", "exchange": "NFO", "name": "PADDED", "expiry": "2024-03-28T00:00:00Z", "strike": 100, "instrument_type": "CE"},
]


def tick_feed(spark, ticks=TICKS):
    rows = [
        (0, seq, ms, {str(tok): {"instrument_token": tok, "last_price": p, "volume_traded": v}})
        for seq, ms, tok, p, v in ticks
    ]
    return envelope(spark, rows, "ticks")


def symbol_feed(spark):
    rows = [(0, i + 1, -3_600_000 + i, [rec]) for i, rec in enumerate(SYMBOLS)]
    return envelope(spark, rows, "contracts")


def bars(df):
    return {
        (r["minutes"], r["token"], r["window_start"].strftime("%H:%M")): (r["open"], r["close"], r["high"], r["low"])
        for r in df.collect()
    }


def test_ohlc_worked_example(spark):
    out = bars(PC.ohlc_bars(tick_feed(spark), widths=(1, 3)))
    # window_start is an instant; 01:00 UTC is 09:00 in Singapore.
    assert out == {
        (1, 101, "01:00"): (100.0, 102.0, 104.0, 98.0),
        (1, 101, "01:01"): (103.0, 106.0, 106.0, 103.0),
        (1, 202, "01:00"): (50.0, 50.0, 50.0, 50.0),
        (3, 101, "01:00"): (100.0, 106.0, 106.0, 98.0),
        (3, 202, "01:00"): (50.0, 50.0, 50.0, 50.0),
    }


def test_rollup_equals_direct(spark):
    feed = tick_feed(spark)
    rolled = PC.rolled_up_candles(feed, widths=(3, 5, 60))
    direct = None
    for w in (3, 5, 60):
        d = PC.ohlc_bars(feed, widths=(w,))
        direct = d if direct is None else direct.unionByName(d)
    assert sorted(rolled.collect()) == sorted(direct.collect())


def test_price_candles_default_and_compat(spark):
    t, s = tick_feed(spark), symbol_feed(spark)
    d = {(r.windowInterval, r.token, r.window_start): r for r in PC.price_candles(t, s, widths=(1, 3)).collect()}
    r = d[("1", 101, "2024-01-02 09:00:00")]
    assert (r.open, r.close, r.high, r.low, r.price_change) == (100.0, 102.0, 104.0, 98.0, 2.0)
    assert r.window_end == "2024-01-02 09:01:00" and r.windowType == "minutes"
    assert (r.exchange, r.name, r.expiry, r.strike, r.instrumentType) == ("NFO", "NIFTY", "2024-03-28T00:00:00Z", 22000, "CE")
    assert r.symbol == "NFONIFTY2024032822000CE"
    r202 = d[("1", 202, "2024-01-02 09:00:00")]
    assert r202.symbol == "NSE0EQ" and r202.name is None and r202.expiry is None

    c = {(r.windowInterval, r.token, r.window_start): r for r in PC.price_candles(t, s, widths=(1, 3), compat=True).collect()}
    rc = c[("1000", 101, "2024-01-02 09:00:00")]
    assert (rc.high, rc.low) == (98.0, 104.0)
    assert c[("1000", 202, "2024-01-02 09:00:00")].symbol == "NSEnull0EQ"
    assert ("3000", 101, "2024-01-02 09:00:00") in c


def test_unmatched_token_gets_blanks(spark):
    t = tick_feed(spark, [(1, 5000, 303, 10.0, 1)])
    r = PC.price_candles(t, symbol_feed(spark), widths=(1,)).collect()[0]
    assert (r.exchange, r.expiry, r.instrumentType, r.name, r.strike, r.symbol) == ("", "", "", "", 0, "")


def test_hourly_candles_columns(spark):
    df = PC.hourly_candles(tick_feed(spark))
    assert df.columns == [
        "window_start", "window_end", "windowInterval", "windowType", "token", "open", "close", "high", "low",
        "price_change",
    ]
    r = {x.token: x for x in df.collect()}[101]
    assert (r.window_start, r.window_end, r.windowInterval, r.open, r.close, r.high, r.low) == (
        "2024-01-02 09:00:00", "2024-01-02 10:00:00", "60", 100.0, 106.0, 106.0, 98.0,
    )


def test_missing_price_counts_as_zero(spark):
    rows = [(0, 1, 1000, {"a": {"instrument_token": 7, "last_price": 5.0}}), (0, 2, 2000, {"a": {"instrument_token": 7}})]
    feed = envelope(spark, rows)
    r = PC.ohlc_bars(feed, widths=(1,)).collect()[0]
    assert (r.open, r.close, r.high, r.low) == (5.0, 0.0, 5.0, 0.0)
    z = PC.zero_low_candles(feed).collect()
    assert [(x.token, x.window_start, x.zero_price_ticks, x.ticks) for x in z] == [(7, "2024-01-02 09:00:00", 1, 2)]


def test_replayed_copies_do_not_change_bars(spark):
    rows = [(0, seq, ms, {"k": {"instrument_token": tok, "last_price": p}}) for seq, ms, tok, p, _ in TICKS]
    once = PC.ohlc_bars(envelope(spark, rows), widths=(1, 3))
    twice = PC.ohlc_bars(envelope(spark, rows + rows[2:5]), widths=(1, 3))
    assert sorted(once.collect()) == sorted(twice.collect())


@pytest.mark.parametrize(
    "zone,minutes,start",
    [
        ("Asia/Singapore", 60, "2024-01-02 11:00:00"),
        ("Asia/Kolkata", 60, "2024-01-02 09:00:00"),
        ("Asia/Kathmandu", 60, "2024-01-02 09:00:00"),
        ("Asia/Kathmandu", 30, "2024-01-02 09:30:00"),
        ("Asia/Kathmandu", 10, "2024-01-02 09:30:00"),
    ],
)
def test_window_alignment(spark, zone, minutes, start):
    # 2024-01-02T03:47:10Z
    feed = envelope(spark, [(0, 1, 2 * 3_600_000 + 47 * 60_000 + 10_000, {"a": {"instrument_token": 1, "last_price": 1}})])
    r = PC.candles_local_zone(feed, ((zone, minutes),)).collect()[0]
    assert r.window_start == start


def test_daylight_saving_repeats_labels_but_not_windows(spark):
    # 2024-11-03 05:30Z and 06:30Z are both 01:30 local in New York.
    base_ms = int((dt.datetime(2024, 11, 3, 5, 30, tzinfo=dt.timezone.utc) - BASE).total_seconds() * 1000)
    rows = [(0, 1, base_ms, {"a": {"instrument_token": 1, "last_price": 1}}),
            (0, 2, base_ms + 3_600_000, {"a": {"instrument_token": 1, "last_price": 2}})]
    out = PC.candles_local_zone(envelope(spark, rows), (("America/New_York", 60),)).collect()
    assert sorted(r.window_start for r in out) == ["2024-11-03 01:00:00", "2024-11-03 01:00:00"]


def test_width_validation(spark):
    feed = tick_feed(spark)
    with pytest.raises(WidthError):
        PC.candles_any_width(feed, symbol_feed(spark), (7,))
    with pytest.raises(WidthError):
        PC.ohlc_bars(feed, widths=(60,), zone="Australia/Lord_Howe")
    PC.ohlc_bars(feed, widths=(30,), zone="Australia/Lord_Howe")


def test_latest_candle_per_token(spark):
    out = {(r.minutes, r.token): r for r in PC.latest_candle_per_token(tick_feed(spark), widths=(1,)).collect()}
    assert out[(1, 101)].window_start == "2024-01-02 09:01:00"
    assert out[(1, 101)].price_change == 3.0


def test_laws_low_le_open_close_le_high(spark):
    out = PC.ohlc_bars(tick_feed(spark)).where(
        (F.col("low") > F.col("open")) | (F.col("low") > F.col("close"))
        | (F.col("high") < F.col("open")) | (F.col("high") < F.col("close"))
    )
    assert out.count() == 0
