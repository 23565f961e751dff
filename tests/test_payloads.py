"""Decoding landed responses, including malformed ones made up for the test."""

import json

from optlake.operators import catalog as cat
from optlake.operators.analytics import volatility_history
from optlake.sources import payloads as pl
from tests.conftest import ms, option_body, payloads_df, ts

# Requests and responses below are made up for the test.
REQ = {"instrument_name": "BTC-5JAN24-40000-C", "instrument_id": "1001"}


def test_option_candles_ok_payload(spark):
    body = option_body([ms("2024-01-01 00:00:00"), ms("2024-01-01 00:01:00")], [0.05, 0.06], [0.07, 0.06],
                       [0.05, 0.04], [0.06, 0.04], [2.0, 0.5])
    df = payloads_df(spark, [(1, "option_candles", REQ, ts("2024-01-01 00:05:00"), body, None)])
    bars = pl.decode_option_candles(df).orderBy("timestamp").collect()
    assert [b.close for b in bars] == [0.06, 0.04]
    assert bars[0].instrument_id == "1001" and bars[0].timestamp == ts("2024-01-01 00:00:00")


def test_malformed_option_payloads_give_no_rows(spark):
    # Made-up responses: truncated JSON, unequal arrays, no data, a rejection and a timeout.
    good = option_body([ms("2024-01-01 00:00:00")], [1.0], [1.0], [1.0], [1.0], [1.0])
    rows = [
        (1, "option_candles", REQ, ts("2024-01-02 00:00:00"), good[:-10], None),
        (2, "option_candles", REQ, ts("2024-01-02 00:00:00"),
         option_body([1, 2], [1.0], [1.0, 2.0], [1.0, 2.0], [1.0, 2.0], [1.0, 2.0]), None),
        (3, "option_candles", REQ, ts("2024-01-02 00:00:00"), '{"result": {"status": "no_data"}}', None),
        (4, "option_candles", REQ, ts("2024-01-02 00:00:00"),
         '{"error": {"code": -32602, "data": {"reason": "instrument not found"}}}', "BadRequest"),
        (5, "option_candles", REQ, ts("2024-01-02 00:00:00"), None, "RequestTimeout"),
        (6, "option_candles", REQ, ts("2024-01-02 00:00:00"), None, "OnMaintenance"),
        (7, "option_candles", REQ, ts("2024-01-02 00:00:00"), option_body([], [], [], [], [], []), None),
        (8, "option_candles", REQ, ts("2024-01-02 00:00:00"), good, None),
        (9, "option_candles", REQ, ts("2024-01-02 00:00:00"), good, "NetworkError"),
    ]
    df = payloads_df(spark, rows)
    assert pl.decode_option_candles(df).count() == 1
    status = {r.payload_id: (r.status, r.bars) for r in pl.classify_payloads(df).collect()}
    assert status == {1: ("error", 0), 2: ("error", 0), 3: ("no_data", 0), 4: ("bad_request", 0),
                      5: ("timeout", 0), 6: ("maintenance", 0), 7: ("error", 0), 8: ("ok", 1), 9: ("error", 0)}
    rejected = pl.option_rejections(df).collect()
    assert [r.payload_id for r in rejected] == [4]


def test_index_candles_decode_and_classify(spark):
    body = json.dumps([[ms("2023-12-31 23:59:00"), 100, 104, 98, 102, 0], [ms("2024-01-01 00:00:00"), 102, 103, 101, 103, 0]])
    req = {"symbol": "BTCUSDT", "interval": "1m", "startTime": str(ms("2023-12-31 23:59:00"))}
    rows = [
        (1, "index_candles", req, ts("2024-01-01 00:05:00"), body, None),
        (2, "index_candles", req, ts("2024-01-01 00:05:00"), "[]", None),
        # Made-up bad bodies: an element that is too short, and a non-numeric price.
        (3, "index_candles", req, ts("2024-01-01 00:05:00"), "[[1704067140000, 1, 2, 3]]", None),
        (4, "index_candles", req, ts("2024-01-01 00:05:00"), '[[1704067140000, 1, 2, "x", 4, 0]]', None),
        (5, "index_candles", req, ts("2024-01-01 00:05:00"), body[:20], None),
        # A volume as text is dropped like any other; a price as text is not a number.
        (6, "index_candles", req, ts("2024-01-01 00:05:00"), '[[1704067260000, 1, 2, 0.5, 1.5, "12"], [1704067320000, 2e0, 2, 2, 2, null]]', None),
        (7, "index_candles", req, ts("2024-01-01 00:05:00"), '[[1704067260000, "1", 2, 0.5, 1.5, "12"]]', None),
    ]
    df = payloads_df(spark, rows)
    bars = pl.decode_index_candles(df).orderBy("timestamp").collect()
    assert [b.data_id for b in bars] == [f"binance-BTCUSDT-{at}" for at in (1704067140000, 1704067200000, 1704067260000, 1704067320000)]
    assert (bars[2].open, bars[2].high, bars[2].low, bars[2].close, bars[3].open) == (1.0, 2.0, 0.5, 1.5, 2.0)
    assert sorted({b.timestamp.year for b in bars}) == [2023, 2024]
    status = {r.payload_id: (r.status, r.bars) for r in pl.classify_payloads(df).collect()}
    assert status == {1: ("ok", 2), 2: ("no_data", 0), 3: ("error", 0), 4: ("error", 0), 5: ("error", 0), 6: ("ok", 2), 7: ("error", 0)}


def test_listing_decode_types_and_precedence(spark):
    item = {"instrument_id": 7, "instrument_name": "SOL_USDC-22JAN24-121d5-C", "strike": 121.5,
            "creation_timestamp": ms("2024-01-01 00:00:00"), "expiration_timestamp": ms("2024-01-22 08:00:00"),
            "tick_size_steps": [{"above_price": 0.005, "tick_size": 0.0005}], "is_active": True, "rfq": False,
            "min_trade_amount": "not a number", "extra_field": 1}
    expired = dict(item, is_active=False)
    rows = [
        (1, "instruments", {"currency": "USDC", "kind": "option", "expired": "false"}, ts("2024-01-03 00:00:00"),
         json.dumps({"result": [item]}), None),
        (2, "instruments", {"currency": "USDC", "kind": "option", "expired": "true"}, ts("2024-01-02 00:00:00"),
         json.dumps({"result": [expired]}), None),
        (3, "instruments", {"currency": "EURR", "kind": "option", "expired": "true"}, ts("2024-01-02 00:00:00"),
         '{"result": []}', None),
    ]
    df = payloads_df(spark, rows)
    decoded = pl.decode_instruments(df).orderBy("payload_id").collect()
    assert len(decoded) == 2
    first = decoded[0]
    assert first.instrument_id == "7" and first.strike == 121.5 and first.min_trade_amount is None
    assert first.expiration_timestamp == ts("2024-01-22 08:00:00") and first.is_complete is False
    assert json.loads(first.tick_size_steps) == [{"above_price": 0.005, "tick_size": 0.0005}]
    best = cat.latest_listings(df).collect()
    assert [(b.payload_id, b.from_expired_listing, b.is_active) for b in best] == [(2, True, False)]


def test_quoted_tick_steps_are_repaired(spark):
    rows = [('"[{\'above_price\': 0.005, \'tick_size\': 0.0005}]"',), ('[{"above_price": 0.005}]',), ("[]",),
            ("not json",)]
    df = spark.createDataFrame(rows, "tick_size_steps string")
    out = [r[0] for r in df.select(cat.repair_tick_steps(df["tick_size_steps"])).collect()]
    assert json.loads(out[0]) == [{"above_price": 0.005, "tick_size": 0.0005}]
    assert out[1:] == ['[{"above_price": 0.005}]', "[]", "not json"]


def test_quotes_and_volatility(spark):
    rows = [
        (1, "index_quote", {"index_name": "btc_usd"}, ts("2024-01-01 00:00:00"), '{"result": {"index_price": 105.0}}', None),
        (2, "index_quote", {"index_name": "eth_usd"}, ts("2024-01-01 00:00:00"), '{"result": {"index_price": "x"}}', None),
        (3, "volatility", {"currency": "BTC"}, ts("2024-01-01 00:00:00"),
         json.dumps([{"timestamp": ms("2024-01-01 00:00:00"), "volatility": 55.0}]), None),
        (4, "volatility", {"currency": "BTC"}, ts("2024-01-01 01:00:00"),
         json.dumps([{"timestamp": ms("2024-01-01 00:00:00"), "volatility": 56.0}]), None),
    ]
    df = payloads_df(spark, rows)
    assert [(q.payload_id, q.index_price) for q in pl.index_quotes(df).collect()] == [(1, 105.0)]
    assert [r.volatility for r in volatility_history(df).collect()] == [56.0]
