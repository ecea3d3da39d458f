"""Day-end tables, the daily report and day backfills against plain Python.

The feeds are made up: four days, some values missing, a name that changes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from conftest import envelope
from marketbars.plans import candles, daily, open_interest
from marketbars.plans import tables as PT

HOUR, DAY = 3_600_000, 86_400_000
DAYS = ["2024-01-02", "2024-01-03", "2024-01-04", "2024-01-05"]


def history(seed: int, fields: dict) -> list[tuple]:
    """(day, ms, offset, token, values), token 9 only on the first and last day."""
    draw = random.Random(seed)
    rows = []
    for offset in range(120):
        token = draw.choice([7, 8, 9])
        day = draw.choice([0, 3] if token == 9 else [0, 1, 2, 3])
        rows.append((day, day * DAY + draw.randrange(6 * HOUR), offset, token, {f: draw.choice([None, *values]) for f, values in fields.items()}))
    return rows


TICKS = history(1, {"last_price": [1.5, 2.0, 9.0], "volume_traded": [5, 6]}) + [(1, DAY + 7 * HOUR, 500, 6, {"last_price": None, "volume_traded": 3})]
SNAPSHOTS = history(2, {"oi": [100, 250, 400], "last_price": [3.0]})
CONTRACTS = {0: "old", 2: "new"}  # day that brings a contract list: name of token 7 in it


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    ticks = envelope(spark, [(0, o, ms, {"x": {"instrument_token": t, **v}}) for _, ms, o, t, v in TICKS]).coalesce(2)
    snapshots = envelope(spark, [(0, o, ms, {"x": {"token": t, **v}}) for _, ms, o, t, v in SNAPSHOTS]).coalesce(2)
    lists = envelope(spark, [(0, d, d * DAY + 8 * HOUR, [{"instrument_token": "7", "name": n}]) for d, n in CONTRACTS.items()]).coalesce(1)
    return ticks, snapshots, lists


def sent(rows, day, token, field):
    return [v[field] for d, _, _, t, v in sorted(rows, key=lambda r: (r[1], r[2])) if d == day and t == token and v[field] is not None]


def label(price, oi):
    if price is None or oi is None:
        return None
    return {(1, 1): "LONG_BUILDUP", (1, -1): "SHORT_COVERING", (-1, 1): "SHORT_BUILDUP", (-1, -1): "LONG_UNWINDING"}.get(((price > 0) - (price < 0), (oi > 0) - (oi < 0)), "NEUTRAL")


def expected_report():
    lines = []
    for token in (6, 7, 8, 9):
        close = interest = None
        for day, date in enumerate(DAYS):
            prices, sold, oi = sent(TICKS, day, token, "last_price"), sent(TICKS, day, token, "volume_traded"), sent(SNAPSHOTS, day, token, "oi")
            if prices:
                moved = prices[-1] - close if close is not None else None
                grown = oi[-1] - interest if oi and interest is not None else None
                name = max((d, n) for d, n in CONTRACTS.items() if d <= day)[1] + "0" if token == 7 else ""
                lines.append((date, token, name, prices[0], max(prices), min(prices), prices[-1], sold[-1] if sold else None, oi[-1] if oi else None, moved, grown, label(moved, grown)))
                close = prices[-1]
            interest = oi[-1] if oi else interest
    return sorted(lines)


def test_end_of_day_report(spark, tmp_path, feeds):
    ticks, snapshots, lists = feeds
    report = lambda t, o: daily.end_of_day_report(daily.keep_days(t, str(tmp_path / "t"), daily.day_ticks), daily.keep_days(o, str(tmp_path / "o"), daily.day_interest), lists)
    rows = lambda df: sorted((str(r.trade_date), *r[1:]) for r in df.collect())
    assert rows(report(ticks, snapshots)) == expected_report()
    # Once the tables have a day, its messages are no longer needed, but for the last day.
    recent = lambda df: df.where(F.col("timestamp") >= F.lit(PT.day_bounds(DAYS[3], "Asia/Singapore")[0]))
    assert rows(report(recent(ticks), recent(snapshots))) == expected_report()


def test_backfills_equal_the_whole_jobs(spark, tmp_path, feeds):
    ticks, snapshots, lists = feeds
    rows = lambda df: sorted(map(str, df.collect()))
    whole = open_interest.oi_analysis(snapshots, ticks, lists, (5, 60)).where(F.col("windowStart").startswith(DAYS[3]))
    table = daily.keep_days(ticks, str(tmp_path / "t"), daily.day_ticks, before=DAYS[3])
    day = PT.oi_for_day(snapshots, ticks, lists, DAYS[3], widths=(5, 60), earlier=daily.last_ticks_before(table, DAYS[3]))
    assert rows(day) == rows(whole)
    day = PT.candles_for_day(ticks, lists, DAYS[1], widths=(5, 60))
    assert rows(day) == rows(candles.price_candles(ticks, lists, (5, 60)).where(F.col("window_start").startswith(DAYS[1])))
    for _ in range(2):
        PT.backfill_day(day, str(tmp_path / "candles"), DAYS[1])
    PT.backfill_day(day.limit(1), str(tmp_path / "candles"), DAYS[0])
    stored = spark.read.parquet(str(tmp_path / "candles"))
    assert rows(stored.where(F.col("day") == DAYS[1]).select(*day.columns)) == rows(day)
