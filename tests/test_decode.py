"""Decoding of raw feed messages, including malformed ones (made up for the test)."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from conftest import envelope
from marketbars.functions import coerce as C
from marketbars.functions.symbols import expiry_code
from marketbars.sources import decode as D


def _reasons(parsed):
    return {r.offset: r.reason for r in parsed.select("offset", "reason").collect()}


def test_tick_decoding_rules(spark):
    rows = [
        (0, 1, 0, '{"x":{"instrument_token":101,"last_price":1.5},"y":{"instrument_token":202,"last_price":2}}'),
        (0, 2, 0, '{"x":{"instrument_token":101,"depth":{"buy":[1,2]}}}'),
        (0, 3, 0, '{"x":{"instrument_token":"101","last_price":"2.5","volume_traded":"7.9"}}'),
        (0, 4, 0, '{"x":{"instrument_token":1},"y":{"instrument_token":5},"x":{"instrument_token":2}}'),
        (0, 5, 0, "{}"),
        (0, 6, 0, "{bad"),
        (0, 7, 0, '{"x":null}'),
        (0, 8, 0, '{"x":{"instrument_token":3000000000}}'),
        (0, 9, 0, None),
        (0, 10, 0, '{"x":{"instrument_token":1,"last_price":"abc"}}'),
        (0, 11, 0, "[1,2]"),
        (0, 12, 0, '{"x":5}'),
        (0, 13, 0, '{"x":{"instrument_token":1,"ohlc":{"open":1}}}'),
        (0, 14, 0, '{"x":{"instrument_token":1,"ohlc":7}}'),
        (0, 15, 0, b"\xff\xfe"),
        (0, 16, 0, '{"x":5,"x":{"instrument_token":4}}'),
    ]
    feed = envelope(spark, rows)
    assert _reasons(D.parse_ticks(feed)) == {
        1: None, 2: None, 3: None, 4: None, 5: None, 6: "invalid_json", 7: "wrong_shape", 8: "bad_field",
        9: "null_value", 10: "bad_field", 11: "wrong_shape", 12: "wrong_shape", 13: None, 14: "bad_field",
        15: "invalid_json", 16: None,
    }
    recs = {(r.offset, r.pos): r for r in D.decode_ticks(feed).collect()}
    assert [(recs[(1, 0)].instrument_token, recs[(1, 1)].instrument_token)] == [(101, 202)]
    assert recs[(1, 1)].last_price == 2.0
    assert recs[(2, 0)].last_price == 0.0 and recs[(2, 0)].tradable is False and recs[(2, 0)].ohlc is None
    assert (recs[(3, 0)].instrument_token, recs[(3, 0)].last_price, recs[(3, 0)].volume_traded) == (101, 2.5, 7)
    # a repeated key keeps its last value at its first position
    assert (recs[(4, 0)].instrument_token, recs[(4, 1)].instrument_token) == (2, 5)
    assert (4, 2) not in recs
    assert tuple(recs[(13, 0)].ohlc) == (1.0, 0.0, 0.0, 0.0)
    assert recs[(16, 0)].instrument_token == 4
    assert not any(k[0] == 5 for k in recs)


@pytest.mark.parametrize("parse, decode, token, nested", [(D.parse_ticks, D.decode_ticks, "instrument_token", "ohlc"), (D.parse_snapshots, D.decode_snapshots, "token", "greeks_with_iv")])
def test_only_fields_that_count_are_judged(spark, parse, decode, token, nested):
    """A mistyped value in an unknown field, or under a key that comes again,
    says nothing about the record."""
    payloads = [
        '{"x":{"TOKEN":4,"depth":{"NESTED":5}}}', '{"x":{"NESTED":5},"x":{"TOKEN":4}}', '{"x":{"TOKEN":4,"depth":[{"NESTED":[1]}],"NESTED":null}}',
        '{"x":{"TOKEN":4,"mode":"\\"NESTED\\":7"}}', '{"x":{"TOKEN":4},"x":{"NESTED":5}}', '{"x":{"TOKEN":4,"NESTED":"{}"}}', '{"x":{"TOKEN":4,"depth":{"NESTED":5},"NESTED":true}}',
        '{"y":{"TOKEN":1,"NESTED":{}},"x":{"TOKEN":4,"NESTED":[]}}',
    ]
    feed = envelope(spark, [(0, i, 0, p.replace("TOKEN", token).replace("NESTED", nested)) for i, p in enumerate(payloads)])
    assert _reasons(parse(feed)) == dict(enumerate([None] * 4 + ["bad_field"] * 4))
    assert [(r.offset, r[token]) for r in decode(feed).orderBy("offset").collect()] == [(i, 4) for i in range(4)]


def test_snapshot_decoding(spark):
    rows = [
        (0, 1, 0, '{"x":{"token":101,"oi":5,"liquidity_warnings":["wide"],"greeks_with_iv":{"iv":0.2}}}'),
        (0, 2, 0, '{"x":{"token":101,"extra":1,"oi":"6"}}'),
        (0, 3, 0, '{"x":{"token":1},"x":null}'),
        (0, 4, 0, '{"x":{"token":1,"greeks_with_iv":null,"volume":null}}'),
    ]
    feed = envelope(spark, rows)
    assert _reasons(D.parse_snapshots(feed)) == {1: None, 2: None, 3: "wrong_shape", 4: None}
    recs = {r.offset: r for r in D.decode_snapshots(feed).collect()}
    assert recs[1].liquidity_warnings == ["wide"]
    assert tuple(recs[1].greeks_with_iv) == (0.0, 0.0, 0.0, 0.0, 0.2)
    assert recs[2].oi == 6
    assert recs[4].greeks_with_iv is None and recs[4].volume == 0 and recs[4].is_liquid is False


def test_contract_decoding(spark):
    rows = [
        (0, 1, 0, '[{"instrument_token":101,"strike":82.5},{"name":"A"},{"instrument_token":"0303","strike":"82.5"}]'),
        (0, 2, 0, "[]"),
        (0, 3, 0, '{"instrument_token":"1"}'),
        (0, 4, 0, '[{"instrument_token":"1","strike":"x"}]'),
        (0, 5, 0, '[null]'),
        (0, 6, 0, '[{"instrument_token":"1"'),
        (0, 7, 0, '[{"instrument_token":"1","name":" Pad é "}]'),
    ]
    feed = envelope(spark, rows)
    assert _reasons(D.parse_contracts(feed)) == {
        1: None, 2: None, 3: "wrong_shape", 4: "bad_field", 5: "wrong_shape", 6: "invalid_json", 7: None,
    }
    recs = {(r.offset, r.pos): r for r in D.decode_contracts(feed).collect()}
    assert set(recs) == {(1, 0), (1, 2), (7, 0)}
    assert (recs[(1, 0)].instrument_token, recs[(1, 0)].strike) == ("101", 82)
    assert (recs[(1, 2)].instrument_token, recs[(1, 2)].strike) == ("0303", 82)
    assert recs[(7, 0)].name == " Pad é "


@pytest.mark.parametrize(
    "text,code",
    [
        ("2024-03-28T00:00:00Z", "20240328"),
        ("2024-03-28T00:00:00.000Z", "20240328"),
        ("2024-03-28t00:00:00z", "20240328"),
        ("2024-03-28T00:00:00+05:30", "20240327"),
        ("2024-03-27T18:30:00.123456789Z", "20240327"),
        ("2024-03-28", ""),
        ("2024-03-28T00:00:00", ""),
        ("2024-03-28T00:00Z", ""),
        ("2024-02-30T00:00:00Z", ""),
        ("", ""),
        (None, ""),
    ],
)
def test_expiry_codes(spark, text, code):
    df = spark.createDataFrame([(text,)], "e string")
    assert df.select(expiry_code(df.e).alias("c")).collect()[0].c == code


def test_strict_json_and_types(spark):
    """Payloads that look right at first sight (made up for the test)."""
    rows = [
        (0, 1, 0, "{'x':{'instrument_token':1}}"),
        (0, 2, 0, '{"x":{"instrument_token":1}} trailing'),
        (0, 3, 0, '{"x":{"instrument_token":1}},{"y":{"instrument_token":2}}'),
        (0, 4, 0, '{"x":{"instrument_token":1,"last_price":NaN}}'),
        (0, 5, 0, '{"x":"{\\"instrument_token\\":7}"}'),
        (0, 6, 0, '{"x":{"instrument_token":1,"ohlc":"{}"}}'),
        (0, 7, 0, '{"x":{"instrument_token":1,"mode":"{full}","ohlc":null}}'),
    ]
    feed = envelope(spark, rows)
    assert _reasons(D.parse_ticks(feed)) == {
        1: "invalid_json", 2: "invalid_json", 3: "invalid_json", 4: "invalid_json", 5: "wrong_shape", 6: "bad_field", 7: None,
    }
    assert [(r.mode, r.ohlc) for r in D.decode_ticks(feed).collect()] == [("{full}", None)]


def test_contract_token_text_is_kept(spark):
    sent = ['"101.0"', '"+102"', '"1e3"', "104.7", "1e3", "105", '"0106"', "-0.5"]
    feed = envelope(spark, [(0, i, 0, f'[{{"instrument_token": {t}}}]') for i, t in enumerate(sent)])
    got = [r.instrument_token for r in D.decode_contracts(feed).orderBy("offset").collect()]
    assert got == ["101.0", "+102", "1e3", "104", "1000", "105", "0106", "0"]


def test_long_contract_list(spark):
    from marketbars.operators.latest import latest_contracts

    feed = envelope(spark, [(0, 1, 0, [{"instrument_token": i} for i in range(10_050)])])
    assert latest_contracts(D.decode_contracts(feed)).count() == 10_050


def test_payload_is_marked_once_and_parsed_once(spark, tmp_path):
    feed = envelope(spark, [(0, 1, 0, '{"x":{"instrument_token":101,"last_price":1.5}}'), (0, 2, 0, '{"x":{"instrument_token":"1;2"}}'), (0, 3, 0, "{bad")])
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    parsed = D.parse_ticks(feed)
    assert plan(parsed).count("regexp_replace") == 1
    parsed.write.parquet(str(tmp_path / "parsed"))
    stored = spark.read.parquet(str(tmp_path / "parsed"))
    assert D.decode_ticks(stored).collect() == D.decode_ticks(feed).collect()
    assert _reasons(D.rejected(stored)) == {2: "bad_field", 3: "invalid_json"}


def test_simple_payloads_have_their_numbers_read_as_text(spark):
    """Numbers are put in quotes only where that cannot change a value."""
    record = '{"x":{"instrument_token":1,"last_price":-0.50,"tradable":true,"mode":%s}}'
    sent = ['"full"', '":2,"', '{"last_price":1}', '"say \\\\"a\\\\":3,"'.replace("\\\\", "\\"), "1.50", "null"]
    feed = envelope(spark, [(0, i, 0, record % mode) for i, mode in enumerate(sent)])
    text = F.col("value").cast("string")
    simple = C.holds_no_marks(text) & ~text.rlike(D.TICK.uncommon)
    prepared = [r[0] for r in feed.orderBy("offset").select(C.mark_or_quote(text, simple)).collect()]
    assert ['"last_price":"-0.50","tradable":"true"' in p for p in prepared] == [True, True, False, False, False, True]
    rows = D.decode_ticks(feed).orderBy("offset").collect()
    assert [r.mode for r in rows] == ["full", ":2,", '{"last_price":1}', 'say "a":3,', rows[4].mode, None]
    assert {(r.last_price, r.tradable) for r in rows} == {(-0.5, True)} and float(rows[4].mode) == 1.5


@pytest.mark.parametrize("warnings, kept", [('["a, b","c"]', ["a, b", "c"]), ('[{"oi":1}]', ['{"oi":1}']), ("[]", []), ('["a]",{"oi":1}]', ["a]", '{"oi":1}'])])
def test_lists_keep_their_items_as_sent(spark, warnings, kept):
    feed = envelope(spark, [(0, 1, 0, '{"x":{"token":1,"oi":5,"liquidity_warnings":%s}}' % warnings)])
    assert [(r.oi, r.liquidity_warnings) for r in D.decode_snapshots(feed).collect()] == [(5, kept)]


@pytest.mark.parametrize("payload", ['{"x":{"instrument_token":01}}', '{"x":{"instrument_token":1 2}}', '{"x":{"instrument_token":1}} 3', '{"x"{"instrument_token":1}}', '{"x":{"instrument_token":1,}}'])
def test_numbers_in_quotes_do_not_mend_bad_json(spark, payload):
    assert _reasons(D.parse_ticks(envelope(spark, [(0, 1, 0, payload)]))) == {1: "invalid_json"}


def test_plain_payloads_give_typed_records_and_others_the_same_values(spark):
    records = ['{"token":7,"oi":5,"last_price":2,"greeks_with_iv":{"iv":0.5}}', '{"token":"7","oi":5.0,"last_price":"2.0","greeks_with_iv":{"iv":"0.5"}}']
    feed = envelope(spark, [(0, i, 0, '{"x":%s}' % r) for i, r in enumerate(records)])
    parsed = D.parse_snapshots(feed).orderBy("offset").select("entries").collect()
    kept = [r.entries[0]["value"] for r in parsed]
    assert [(k.token, k.oi, k.last_price, k.volume, k.is_liquid) for k in kept] == [(7, 5, 2.0, None, None)] * 2
    first, second = (r.asDict(True) | {"offset": 0} for r in D.decode_snapshots(feed).orderBy("offset").collect())
    assert first == second and (first["volume"], first["is_liquid"], first["greeks_with_iv"]["iv"]) == (0, False, 0.5)
