"""Indicators and position phases against plain Python, on small feeds made up
here and on the stored ones."""

from __future__ import annotations

import random
import time
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import at, data_dir, envelope
from marketbars import jobs
from marketbars.plans import indicators

MINUTE = 60_000


def expected(closes: list[float]) -> list[tuple]:
    """(close, sma20, ema12, ema26, rsi14) of each row, by their definitions."""
    rows, fast, slow, gain, loss = [], None, None, None, None
    moves = [b - a for a, b in zip(closes, closes[1:])]
    for i, close in enumerate(closes):
        fast = close if i == 0 else 2 / 13 * close + 11 / 13 * fast
        slow = close if i == 0 else 2 / 27 * close + 25 / 27 * slow
        if i == 14:
            gain, loss = sum(m for m in moves[:14] if m > 0) / 14, -sum(m for m in moves[:14] if m < 0) / 14
        elif i > 14:
            gain, loss = gain * 13 / 14 + max(moves[i - 1], 0) / 14, loss * 13 / 14 + max(-moves[i - 1], 0) / 14
        strength = 100 * gain / (gain + loss) if i >= 14 and gain + loss else None
        rows.append((close, sum(closes[i - 19 : i + 1]) / 20 if i >= 19 else None, fast, slow, strength))
    return rows


def test_indicators_of_each_token(spark):
    draw = random.Random(3)
    closes = {1: [round(draw.uniform(90, 110), 2) for _ in range(45)], 2: [5.0] * 16, 3: [1.0, 2.0]}
    messages, starts = [], {}
    for token, own in closes.items():
        minutes = sorted(draw.sample(range(3000), len(own)))  # gaps and a night between
        starts[token] = [at(m * MINUTE).replace(tzinfo=None) for m in minutes]
        for minute, close in zip(minutes, own):
            for second, price in ((1, 1.0), (30, close), (50, None)):  # an earlier price, the close, no price
                messages.append((token, minute * 60 + second, minute * MINUTE + second * 1000, {"x": {"instrument_token": token, "last_price": price}}))
    messages.append((4, 1, 0, {"x": {"instrument_token": 4}}))  # never has a price
    found = indicators.candle_indicators(envelope(spark, messages + messages[:9]), (1,)).orderBy("token", "window_start").collect()
    by_token = {token: list(rows) for token, rows in groupby(found, key=lambda r: r.token)}
    assert by_token.keys() == closes.keys()
    for token, rows in by_token.items():
        assert [r.window_start for r in rows] == starts[token]
        for row, want in zip(rows, expected(closes[token])):
            assert tuple(row[3:]) == tuple(None if w is None else pytest.approx(w, rel=1e-9) for w in want)


def test_short_series_cost_little():
    series = pa.table({"minutes": pa.array([1] * 30, "int32"), "token": pa.array([7] * 30, "int32"), "start": range(30), "close": [float(i % 7) for i in range(30)]})
    began = time.process_time()
    for _ in range(200):
        found = indicators._indicators(series)
    assert time.process_time() - began < 0.8  # 4 ms a series; a feed has one for each token and width
    assert found["sma20"].null_count == 19 and found["rsi14"].null_count == 14


def test_indicators_of_no_ticks(spark):
    assert indicators.candle_indicators(envelope(spark, [])).collect() == []


def test_phases_run_across_gaps(spark):
    row = lambda start, label, old, new, price, token=1: (token, "60", f"2024-01-0{start}:00:00", f"2024-01-0{start}:59:59", label, old, new, price, price + 1, f"S{token}")
    results = [
        row("1 09", "A", 5, 7, 1.0), row("1 10", "A", 7, 2_000_000_000, 2.0), row("2 09", "A", -2_000_000_000, 4, 3.0),
        row("2 10", "B", 4, 5, 4.0), row("2 11", "A", 5, 5, 5.0), row("2 12", "A", 6, 1, 6.0, token=2),
    ]
    schema = "token int, windowInterval string, windowStart string, windowEnd string, oiInterpretation string, oldOi int, newOi int, oldPrice double, newPrice double, symbol string"
    found = indicators.position_phases(spark.createDataFrame(results, schema))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "60", "2024-01-01 09:00:00", "2024-01-02 09:59:59", "A", 3, -1, 3.0, "S1"),
        (1, "60", "2024-01-02 10:00:00", "2024-01-02 10:59:59", "B", 1, 1, 1.0, "S1"),
        (1, "60", "2024-01-02 11:00:00", "2024-01-02 11:59:59", "A", 1, 0, 1.0, "S1"),
        (2, "60", "2024-01-02 12:00:00", "2024-01-02 12:59:59", "A", 1, -5, 1.0, "S2"),
    ]


def test_phases_of_stored_feeds_hold_every_window_once(spark):
    phases = jobs.position_phases(spark, data_dir("sf0.001")).collect()
    results = jobs._oi_results(spark, data_dir("sf0.001")).groupBy("token", "windowInterval").agg(F.count(F.lit(1)).alias("n")).collect()
    windows = {(r.token, r.windowInterval): r.n for r in results}
    series = {}
    for p in sorted(phases, key=lambda p: (p.token, p.windowInterval, p.phase_start)):
        series.setdefault((p.token, p.windowInterval), []).append(p)
    assert {k: sum(p.windows for p in own) for k, own in series.items()} == windows
    assert all(a.label != b.label and a.phase_end <= b.phase_start for own in series.values() for a, b in zip(own, own[1:]))
