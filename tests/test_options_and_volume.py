"""Option chains, traded volume and contract versions on small feeds built here,
and against plain Python on the stored ones."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from conftest import at, data_dir, envelope
from marketbars import jobs
from marketbars.plans import candles, contracts, options

EXPIRY = "2024-01-25T10:00:00Z"


def test_option_chain_and_max_pain(spark):
    contract = lambda token, kind, strike, name="N": {"instrument_token": token, "name": name, "strike": strike, "instrument_type": kind, "expiry": EXPIRY}
    symbols = envelope(spark, [(0, 1, 0, [contract("1", "CE", 100), contract("2", "PE", 100), contract("3", "PE", 120), contract("4", "CE", 120), contract("5", "CE", 100), contract("06", "CE", 90), contract("7", "EQ", 0)])])
    snap = lambda token, oi, **more: {"token": token, "oi": oi, "last_price": 1.0, "volume": 3, **more}
    oi = envelope(spark, [(0, 1, 1000, {"a": snap(1, 5), "b": snap(2, 10, greeks_with_iv={"iv": 0.5}), "c": snap(3, 30), "d": snap(6, 9)}), (0, 2, 2000, {"a": snap(5, 7)})])
    ticks = envelope(spark, [(0, 1, 1500, {"x": {"instrument_token": 5, "last_price": 8.5, "volume_traded": 40}})])
    chain = options.option_chain(oi, ticks, symbols)
    assert {tuple(r) for r in chain.collect()} == {
        ("N", "20240125", 100, 5, 7, 40, 8.5, None, 2, 10, 3, 1.0, 0.5),
        ("N", "20240125", 120, None, None, None, None, None, 3, 30, 3, 1.0, None),
    }
    # At 100 the puts at 120 are paid 30 * 20; at 120 the calls at 100 are paid 7 * 20.
    (pain,) = options.expiry_max_pain(chain).collect()
    assert (pain.max_pain, int(pain.payout), pain.call_oi, pain.put_oi) == (120, 140, 7, 40) and pain.put_call_ratio == pytest.approx(40 / 7)


def test_volatility_at_the_strike_nearest_to_spot(spark):
    """Hour 0 has a tie between strikes, hour 1 takes the later underlying, hour 2 has no spot."""
    contract = lambda token, kind, strike, name=" abc", expiry=EXPIRY: {"instrument_token": str(token), "name": name, "strike": strike, "instrument_type": kind, "expiry": expiry}
    sides = [contract(10 + i, kind, strike) for i, (strike, kind) in enumerate((s, k) for s in (100, 110, 120) for k in ("CE", "PE"))]
    others = [contract(1, "EQ", 0, "Abc ", None), contract(2, "IDX", 0, "ABC", None), contract(3, "CE", 105), contract(4, "PE", 105, expiry="2024-01-25"), contract(5, "EQ", 0, None)]
    symbols = envelope(spark, [(0, 1, 0, sides + others)])
    hour = 3_600_000
    tick = lambda offset, ms, token, price: (0, offset, ms, {"x": {"instrument_token": token, "last_price": price, "volume_traded": 1}})
    ticks = envelope(spark, [tick(1, 10, 1, 105.0), tick(2, 20, 2, None), tick(3, 30, 5, 120.0), tick(4, hour + 1, 1, 99.0), tick(5, hour + 2, 2, 119.0), tick(6, hour + 5, 14, 7.5)])
    snap = lambda token, price, **more: {"token": token, "oi": 1, "last_price": price, "volume": 1, **more}
    every = {str(t): snap(t, float(t), greeks_with_iv={"iv": t / 100}) for t in (3, 4, *range(10, 16))}
    oi = envelope(spark, [(0, 1, 40, every), (0, 2, 50, {"a": snap(10, 20.0)}), (0, 3, hour + 9, every), (0, 4, 2 * hour, every)])
    start = lambda n: at(n * hour).replace(tzinfo=None)
    assert {tuple(r) for r in options.spot_volatility(oi, ticks, symbols).collect()} == {
        ("ABC", "20240125", start(0), 105.0, 100, 20.0, 11.0, 31.0, None, 0.11),
        ("ABC", "20240125", start(1), 119.0, 120, 7.5, 15.0, 22.5, 0.14, 0.15),
    }


def test_contract_versions(spark):
    record = lambda offset, ms, name: (0, offset, ms, [{"instrument_token": "1", "name": name}])
    feed = envelope(spark, [record(1, 0, "a"), record(2, 1000, "a"), record(3, 2000, None), record(3, 2000, None), record(4, 3000, "a")])
    found = contracts.contract_history(feed).orderBy("version").collect()
    assert [(r.version, r.name) for r in found] == [(1, "a"), (2, None), (3, "a")]
    assert [r.valid_from for r in found[1:]] == [r.valid_to for r in found[:-1]] and found[-1].valid_to is None


def test_volume_restarts_and_gaps(spark):
    tick = lambda offset, ms, total, price: (0, offset, ms, {"x": {"instrument_token": 7, "last_price": price, "volume_traded": total}})
    feed = envelope(spark, [tick(1, 0, 100, 1.0), tick(2, 1000, 110, 2.0), tick(3, 2000, None, 9.0), tick(4, 70_000, 130, 3.0), tick(4, 70_000, 130, 3.0), tick(5, 250_000, 6, 4.0)])
    found = {(r.minutes, r.window_start): (r.volume, r.vwap) for r in candles.volume_candles(feed, (1, 5), "UTC").collect()}
    start = lambda minutes: at(minutes * 60_000).replace(tzinfo=None)
    assert found == {(1, start(0)): (10, 2.0), (1, start(1)): (20, 3.0), (1, start(4)): (6, 4.0), (5, start(0)): (36, pytest.approx(104 / 36))}


def test_volume_of_stored_ticks(spark):
    seen = {}
    for m in jobs.FS.ticks(spark, data_dir("sf0.001")).collect():
        seen[m.topic, m.partition, m.offset] = m
    accepted = {(r.partition, r.offset) for r in jobs.decode_ticks(spark, data_dir("sf0.001")).collect()}
    readings = defaultdict(list)
    for m in seen.values():
        if (m.partition, m.offset) in accepted:
            for pos, t in enumerate(json.loads(m.value).values()):
                if t.get("volume_traded") is not None and t.get("last_price") is not None:
                    readings[int(t["instrument_token"])].append(((m.timestamp, m.partition, m.offset, pos), int(float(t["volume_traded"]))))
    traded = {}
    for token, own in readings.items():
        totals = [v for _, v in sorted(own)]
        traded[token] = sum(b - a if b >= a else b for a, b in zip(totals, totals[1:]))
    for minutes in (1, 60):
        found = jobs.volume_candles(spark, data_dir("sf0.001")).where(f"minutes = {minutes}").groupBy("token").sum("volume").collect()
        assert {r.token: r[1] for r in found} == traded
