"""The Spark decoders against a plain-Python decoder of the same rules, over
the stored feed tables (including the copy with odd rows)."""

from __future__ import annotations

import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from marketbars.sources import decode as D
from marketbars.sources import feeds as FS

NUMBER = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$")


class Reject(Exception):
    def __init__(self, reason):
        self.reason = reason


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def _num(v, integer):
    t = _text(v)
    if t is None:
        return 0
    if not NUMBER.match(t):
        raise Reject("bad_field")
    d = float(t)
    if not integer:
        return d
    if math.isinf(d) or not (-2147483648 <= math.trunc(d) <= 2147483647):
        raise Reject("bad_field")
    return math.trunc(d)


def _bool(v):
    t = _text(v)
    if t is None:
        return False
    if t not in ("true", "false"):
        raise Reject("bad_field")
    return t == "true"


def _record(obj, layout):
    out = {}
    for f in layout.fields:
        v = obj.get(f.name)
        if f.kind == D.INT:
            out[f.name] = _num(v, True)
        elif f.kind == D.DOUBLE:
            out[f.name] = _num(v, False)
        elif f.kind == D.BOOL:
            out[f.name] = _bool(v)
        elif f.kind == D.TEXT:
            out[f.name] = _text(v)
        elif f.kind == D.TEXT_LIST:
            if v is not None and not isinstance(v, list):
                raise Reject("bad_field")
            out[f.name] = None if v is None else [_text(x) for x in v]
        else:
            if v is not None and not isinstance(v, dict):
                raise Reject("bad_field")
            out[f.name] = None if v is None else tuple(float(_num(v.get(m), False)) for m in f.members)
    return out


def _pairs(pairs):
    return ("__pairs__", pairs)


def _decode(value, layout, is_array):
    if value is None:
        raise Reject("null_value")
    try:
        text = value.decode("utf-8")
        doc = json.loads(text, object_pairs_hook=_pairs, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (UnicodeDecodeError, ValueError):
        raise Reject("invalid_json")

    def plain(x):
        if isinstance(x, tuple) and x and x[0] == "__pairs__":
            d = {}
            for k, v in x[1]:
                d[k] = plain(v)
            return d
        if isinstance(x, list):
            return [plain(i) for i in x]
        return x

    if is_array:
        if not isinstance(doc, list):
            raise Reject("wrong_shape")
        items = [plain(x) for x in doc]
        if any(not isinstance(x, dict) for x in items):
            raise Reject("wrong_shape")
        return [(i, _record(x, layout)) for i, x in enumerate(items)]
    if not (isinstance(doc, tuple) and doc[0] == "__pairs__"):
        raise Reject("wrong_shape")
    order, last = [], {}
    for k, v in doc[1]:
        if k not in last:
            order.append(k)
        last[k] = v
    entries = [plain(last[k]) for k in order]
    if any(not isinstance(e, dict) for e in entries):
        raise Reject("wrong_shape")
    return [(i, _record(e, layout)) for i, e in enumerate(entries)]


def _brute(path, layout, is_array):
    t = pq.read_table(path).to_pylist()
    records, reasons = {}, {}
    for row in t:
        key = (row["partition"], row["offset"])
        try:
            for pos, rec in _decode(row["value"], layout, is_array):
                records[key + (pos,)] = rec
        except Reject as r:
            reasons[key] = r.reason
    return records, reasons


CASES = [
    ("tick_messages", D.TICK, False, D.parse_ticks, D.decode_ticks, "instrument_token"),
    ("oi_messages", D.SNAPSHOT, False, D.parse_snapshots, D.decode_snapshots, "token"),
    ("symbol_messages", D.CONTRACT, True, D.parse_contracts, D.decode_contracts, "instrument_token"),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("feed,layout,is_array,parse,decode,token", CASES)
def test_decoder_matches_brute_force(spark, scale, feed, layout, is_array, parse, decode, token):
    path = os.path.join(data_dir(scale), f"{feed}.parquet")
    want_records, want_reasons = _brute(path, layout, is_array)
    if is_array:
        want_records = {k: r for k, r in want_records.items() if r["instrument_token"] is not None}
    msgs = FS.read_feed(spark, path)
    got_reasons = {(r.partition, r.offset): r.reason for r in D.rejected(parse(msgs)).collect()}
    assert got_reasons == want_reasons
    got = {}
    for r in D.distinct_records(decode(msgs)).collect():
        d = r.asDict(recursive=False)
        for f in layout.fields:
            if f.kind == D.OBJECT and d[f.name] is not None:
                d[f.name] = tuple(d[f.name])
        got[(r.partition, r.offset, r.pos)] = {f.name: d[f.name] for f in layout.fields}
    assert set(got) == set(want_records)
    for k, rec in want_records.items():
        assert got[k] == rec, k
