"""Candles and the open-interest overlay on stored feeds against plain-Python
versions built from the brute-force decoder."""

from __future__ import annotations

import datetime as dt
import os
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from marketbars.plans import candles as PC
from marketbars.plans import open_interest as PO
from marketbars.sources import decode as D
from marketbars.sources import feeds as FS
from test_decode_brute_force import Reject, _decode

ZONE = ZoneInfo("Asia/Singapore")


def _records(path, layout):
    out = {}
    for row in pq.read_table(path).to_pylist():
        try:
            for pos, rec in _decode(row["value"], layout, False):
                out[(row["timestamp"], row["partition"], row["offset"], pos)] = rec
        except Reject:
            pass
    return out


def _window_start(ts: dt.datetime, minutes: int) -> dt.datetime:
    local = ts.astimezone(ZONE)
    start = local.replace(minute=local.minute - local.minute % minutes, second=0, microsecond=0)
    return start.astimezone(dt.timezone.utc)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_ohlc_matches_brute_force(spark, scale):
    ticks = _records(os.path.join(data_dir(scale), "tick_messages.parquet"), D.TICK)
    want = {}
    for minutes in (1, 15, 60):
        for order in sorted(ticks):
            r = ticks[order]
            key = (minutes, r["instrument_token"], _window_start(order[0], minutes))
            p = r["last_price"]
            if key not in want:
                want[key] = [p, p, p, p]
            else:
                b = want[key]
                want[key] = [b[0], max(b[1], p), min(b[2], p), p]
    got = {
        (r.minutes, r.token, r.window_start.replace(tzinfo=dt.timezone.utc)): [r.open, r.high, r.low, r.close]
        for r in PC.ohlc_bars(FS.ticks(spark, data_dir(scale)), widths=(1, 15, 60)).collect()
    }
    assert got == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_overlay_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    ticks = _records(os.path.join(folder, "tick_messages.parquet"), D.TICK)
    snaps = _records(os.path.join(folder, "oi_messages.parquet"), D.SNAPSHOT)
    by_token: dict[int, list] = {}
    for order in sorted(ticks):
        by_token.setdefault(ticks[order]["instrument_token"], []).append((order, ticks[order]))
    want = {}
    for order, s in snaps.items():
        best = None
        for t_order, t in by_token.get(s["token"], []):
            if t_order[0] <= order[0]:
                best = t
            else:
                break
        key = (order[1], order[2], order[3])
        want[key] = (best["last_price"], best["volume_traded"], True) if best else (s["last_price"], s["volume"], False)
    got = {
        (r.partition, r.offset, r.pos): (r.price, r.volume, r.matched)
        for r in PO.oi_overlay(FS.snapshots(spark, folder), FS.ticks(spark, folder)).collect()
    }
    assert got == want
