"""Work that several results need is done once."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import envelope
from marketbars import jobs
from marketbars.operators import bars as B
from marketbars.operators.enrich import with_contracts
from marketbars.sources import decode as D


def test_both_counted_jobs_share_one_parse_of_the_ticks(spark, tmp_path, monkeypatch):
    tick = lambda ms, price: (0, ms, ms, {"x": {"instrument_token": 1, "last_price": price}})
    feeds = {
        "tick_messages": envelope(spark, [tick(0, 5.0), tick(90_000, 6.0)]),
        "oi_messages": envelope(spark, [(0, 1, 100, {"x": {"token": 2, "oi": 5}})], "o"),
        "symbol_messages": envelope(spark, [(0, 1, 0, [{"instrument_token": "1", "name": "A"}])], "s"),
    }
    for name, rows in feeds.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    parsed, parse = [], D.parse_ticks
    monkeypatch.setattr(D, "parse_ticks", lambda m: parsed.append("entries" not in m.columns) or parse(m))
    counts = {r.job: (r.symbol_records, r.results, r.unmatched) for r in jobs.symbol_lookup_counts(spark, str(tmp_path)).collect()}
    assert counts == {"price_candles": (1, 7, 0), "oi_analysis": (1, counts["oi_analysis"][1], counts["oi_analysis"][1])}
    assert sum(parsed) == 1


def test_symbols_are_made_for_contracts_not_for_results(spark):
    contracts = spark.createDataFrame([("1", "X", "2024-03-28T00:00:00Z", "CE", "A", 10)], "instrument_token string, exchange string, expiry string, instrument_type string, name string, strike int")
    found = with_contracts(spark.range(3).select(F.col("id").cast("int").alias("token")), contracts)
    assert {r.token: r.symbol for r in found.collect()} == {0: "", 1: "XA2024032810CE", 2: ""}
    above_join = found._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert "date_format" not in above_join


def test_bars_of_one_minute_kept_apart_still_count_in_record_order(spark):
    """The batch that comes first may bring the later record."""
    points = spark.createDataFrame([(1, 1_000_000, 20, 5.0, 1), (1, 2_000_000, 30, 7.0, 0), (1, 61_000_000, 40, 6.0, 0)], "token int, us long, ord int, price double, batch long")
    points = points.select("token", F.timestamp_micros("us").alias("ts"), F.col("ord").cast("decimal(38,0)").alias("ord"), "price", "batch")
    for apart in ([], ["batch"]):
        bars = B.roll_up(B.base_bars(points, 1, "UTC", B.CANDLE, *apart), (1, 5), "UTC", B.CANDLE)
        assert {(r.minutes, r.window_start.minute): (r.open, r.close) for r in bars.collect()} == {(1, 0): (5.0, 7.0), (1, 1): (6.0, 6.0), (5, 0): (5.0, 6.0)}
