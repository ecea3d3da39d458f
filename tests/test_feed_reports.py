"""Reports on contracts, tokens and delivery order, on small feeds built here."""

from __future__ import annotations

import json

from conftest import at, envelope
from marketbars import jobs
from marketbars.operators.latest import latest_ticks
from marketbars.plans import contracts, feed_quality, open_interest
from marketbars.sources.decode import decode_ticks


def contract(offset: int, ms: int, *records: tuple) -> tuple:
    return (0, offset, ms, [{"instrument_token": token, "name": name} for token, name in records])


def ticks(partition: int, offset: int, ms: int, *tokens: int) -> tuple:
    return (partition, offset, ms, {str(i): {"instrument_token": t, "last_price": 1.0} for i, t in enumerate(tokens)})


def snapshots(partition: int, offset: int, ms: int, *tokens: int) -> tuple:
    return (partition, offset, ms, {str(i): {"token": t, "oi": 1} for i, t in enumerate(tokens)})


def naive(ms: int):
    return at(ms).replace(tzinfo=None)


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_revisions_count_records_and_distinct_details(spark):
    repeated = contract(2, 1000, ("1", None), ("2", "x"))
    feed = envelope(spark, [contract(1, 0, ("1", "a")), repeated, repeated, contract(3, 2000, ("1", None)), contract(4, 3000, ("1", "A"))])
    assert rows(contracts.symbol_revisions(feed)) == {("1", 4, 3, naive(0), naive(3000)), ("2", 1, 1, naive(1000), naive(1000))}


def test_latest_contract_record_wins(spark):
    feed = envelope(spark, [contract(2, 1000, ("1", "new"), ("1", "newest")), contract(1, 0, ("1", "old"), ("01", "other"))])
    assert rows(contracts.latest_symbols(feed).select("instrument_token", "name", "ts")) == {("1", "newest", naive(1000)), ("01", "other", naive(0))}


def test_token_texts_that_match_no_token(spark):
    texts = ["1", "-5", "0", "2147483647", "2147483648", "007", "+3", " 4", "-0", "1.0", "", "007", "12\n"]
    feed = envelope(spark, [contract(1, 0, *[(t, None) for t in texts])])
    assert rows(contracts.padded_symbol_tokens(feed)) == {("2147483648", 1), ("007", 2), ("+3", 1), (" 4", 1), ("-0", 1), ("1.0", 1), ("", 1), ("12\n", 1)}


def test_traded_tokens_without_contract(spark):
    symbols = envelope(spark, [contract(1, 0, ("1", "a"), ("02", "b"))])
    t = envelope(spark, [ticks(0, 1, 0, 1, 2, 3), ticks(0, 2, 5, 3), ticks(0, 2, 5, 3)])
    o = envelope(spark, [snapshots(0, 1, 0, 1, 3)])
    assert rows(contracts.unmatched_tokens(t, o, symbols)) == {("ticks", 2, 1), ("ticks", 3, 2), ("oi", 3, 1)}


def test_tokens_that_arrive_through_several_partitions(spark):
    t = envelope(spark, [ticks(0, 1, 0, 1, 2), ticks(1, 1, 0, 1), ticks(1, 1, 0, 1), ticks(1, 2, 9, 1)])
    o = envelope(spark, [snapshots(0, 1, 0, 1), snapshots(2, 1, 0, 5), snapshots(3, 1, 0, 5)])
    found = feed_quality.token_partition_spread(t, o).select("feed", "token", "partitions", "records")
    assert rows(found) == {("ticks", 1, 2, 3), ("oi", 5, 2, 2)}


def test_messages_older_than_one_before_them(spark):
    t = envelope(spark, [ticks(0, 1, 5000, 1), ticks(0, 2, 4000, 1), ticks(0, 2, 4000, 1), ticks(0, 3, 5000, 1), ticks(0, 4, 1, 1), ticks(1, 9, 0, 1)], "ticks")
    o = envelope(spark, [snapshots(0, 5, 0, 1), snapshots(0, 6, 0, 1)], "oi")
    s = envelope(spark, [(0, 2, 10, "not JSON"), (0, 1, 20, None)], "symbols")
    found = feed_quality.out_of_order_messages(t, o, s).select("topic", "partition", "offset", "ts", "behind_ms")
    assert rows(found) == {("ticks", 0, 2, naive(4000), 1000), ("ticks", 0, 4, naive(1), 4999), ("symbols", 0, 2, naive(10), 10)}


def test_health_of_each_partition(spark):
    late = ticks(0, 2, 4000, 1, 2)
    t = envelope(spark, [ticks(0, 1, 5000, 1), late, late, (0, 3, 6000, "not JSON"), (1, 7, 100, {})], "ticks")
    o = envelope(spark, [snapshots(0, 5, 0, 1, 2, 3)], "oi")
    s = envelope(spark, [contract(1, 0, ("1", "a"), ("2", "b"))], "symbols")
    assert rows(feed_quality.feed_health_by_partition(t, o, s)) == {
        ("ticks", 0, 4, 3, 1, 1, 3, 1, naive(4000), naive(6000)),
        ("ticks", 1, 1, 1, 0, 0, 0, 0, naive(100), naive(100)),
        ("oi", 0, 1, 1, 0, 0, 3, 0, naive(0), naive(0)),
        ("symbols", 0, 1, 1, 0, 0, 2, 0, naive(0), naive(0)),
    }


def test_totals_of_open_interest_results(spark):
    results = spark.createDataFrame(
        [("N", "CE", "5", "09:00", 4, "up"), ("N", "CE", "5", "09:00", -1, "down"), ("N", "PE", "5", "09:00", 2, "up"), (None, "CE", "5", "09:00", 7, "up")],
        "name string, instrumentType string, windowInterval string, windowStart string, oiChange long, oiInterpretation string",
    )
    assert rows(open_interest.oi_change_by_underlying(results)) == {("N", "CE", "5", "09:00", 3, 2), ("N", "PE", "5", "09:00", 2, 1), (None, "CE", "5", "09:00", 7, 1)}
    assert rows(open_interest.oi_label_counts(results)) == {("5", "up", 3), ("5", "down", 1)}


def test_repeated_keys_of_whole_json_objects(spark):
    texts = ['{"a": {}, "b": {}, "a": {}, "A": {}}', '{"a": 1, "a": 2} more', "{'a': 1, 'a': 2}", '{"a": 1, "a": 2', '["a", "a"]', '{"a": {"b": 1, "b": 2}}', '{"a": 1, "a": NaN}']
    feed = envelope(spark, [(0, i, 0, text) for i, text in enumerate(texts)] * 2)
    assert rows(feed_quality.duplicate_map_keys(feed).select("offset", "map_key", "occurrences")) == {(0, "a", 2)}


def test_lookups_are_counted_as_the_jobs_run(spark, tmp_path):
    """Tokens 1 and 2 trade, 1 has a contract; replayed copies count once."""
    repeated = contract(1, 0, ("1", "N"), ("9", "M"))
    feeds = {
        "tick_messages": [ticks(0, 1, 0, 1, 2), ticks(0, 2, 90_000, 1)],
        "oi_messages": [snapshots(0, 1, 0, 2), snapshots(0, 2, 1000, 1, 2)],
        "symbol_messages": [repeated, repeated, contract(2, 5000, ("1", "O"))],
    }
    for name, messages in feeds.items():
        envelope(spark, messages).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = rows(jobs.symbol_lookup_counts(spark, str(tmp_path)))
    # Candles of token 1: two of one minute, one of each other width; of token 2 one at each width.
    assert found == {("price_candles", 3, 13, 6), ("oi_analysis", 3, 14, 7)}


def test_every_message_once(spark):
    """Copies go, messages without a value or of other topics stay."""
    tick, other = ticks(0, 1, 0, 1), ticks(1, 1, 5, 2)
    t = envelope(spark, [tick, other, tick, tick, (0, 2, 9, None)], "ticks")
    o = envelope(spark, [snapshots(0, 1, 0, 1)] * 2, "oi")
    s = envelope(spark, [(0, 1, 0, "not JSON")], "symbols")
    text = lambda message: json.dumps(message[3]).encode()
    assert rows(feed_quality.feed_replay_dedup(t, o, s)) == {
        (None, text(tick), "ticks", 0, 1, naive(0)), (None, text(other), "ticks", 1, 1, naive(5)), (None, None, "ticks", 0, 2, naive(9)),
        (None, text(snapshots(0, 1, 0, 1)), "oi", 0, 1, naive(0)), (None, b"not JSON", "symbols", 0, 1, naive(0)),
    }


def test_fields_that_became_zero_or_false(spark):
    numbers = ["last_price", "last_traded_quantity", "average_traded_price", "volume_traded", "total_buy_quantity", "total_sell_quantity", "change"]
    whole = {"instrument_token": 1, "tradable": False, **dict.fromkeys(numbers, 0)}
    message = (0, 1, 0, {"a": whole, "b": {**whole, "change": None}, "c": {"instrument_token": 2, "tradable": True}})
    t = envelope(spark, [message, message, (0, 2, 0, {"a": {"last_price": "high"}})])  # a copy, and a message that is rejected
    o = envelope(spark, [(0, 1, 0, {"a": {"token": 1, "last_price": 1, "ltp_change": 1, "oi": 1, "oi_change": 1, "volume": None, "is_liquid": True}})])
    s = envelope(spark, [(0, 1, 0, [{"instrument_token": "1"}, {"name": "no token"}, {"instrument_token": "2", "strike": 0}])])
    expected = {("ticks", n, 2 if n == "change" else 1) for n in numbers} | {("oi", "volume", 1), ("symbols", "strike", 1)}
    assert rows(feed_quality.defaulted_values(t, o, s).select("feed", "field", "records")) == expected


def test_last_tick_of_each_token(spark):
    """Equal times go by partition, then offset, then place in the message."""
    tick = lambda token, price, volume=1: {"instrument_token": token, "last_price": price, "volume_traded": volume}
    feed = envelope(spark, [(1, 1, 9, {"a": tick(1, 5.0), "b": tick(1, 6.0, 7)}), (0, 8, 9, {"a": tick(1, 4.0)}), (1, 0, 9, {"a": tick(1, 3.0)}), (0, 9, 2, {"a": tick(2, None)}), (0, 1, 1, {"a": tick(2, 2.0)})])
    assert rows(latest_ticks(decode_ticks(feed)).select("token", "ts", "last_price", "volume_traded")) == {(1, naive(9), 6.0, 7), (2, naive(2), 0.0, 1)}
