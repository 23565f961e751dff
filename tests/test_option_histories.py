"""Forwards, settlements and listing histories on hand-made options."""

import json

import pytest

from optlake.operators.catalog import listing_history
from optlake.operators.settlement import option_backtest_table, settle_expired_options
from optlake.operators.volatility import implied_forwards
from optlake.sources.schemas import CATALOG_DDL, CATALOG_NAMES, INDEX_CANDLE_DDL, OPTION_CANDLE_DDL
from tests.conftest import payloads_df, ts


def test_forward_and_discount_come_back_from_parity(spark):
    expiry, rows = ts("2024-06-28 08:00:00"), []
    for strike in (80.0, 100.0, 120.0):
        rows += [("btc_usd", expiry, strike, "put", 10.0), ("btc_usd", expiry, strike, "call", 10.0 + 0.95 * (104.0 - strike))]
    rows += [("btc_usd", expiry, 500.0, "call", 9.0), ("btc_usd", expiry, 80.0, None, 1.0), ("btc_usd", expiry, 90.0, "put", None)]
    rows += [("eth_usd", expiry, 10.0, "call", 1.0), ("eth_usd", expiry, 10.0, "put", 1.0), ("sol_usd", expiry, 10.0, "put", 1.0)]
    rows += [("xrp_usd", expiry, strike, kind, strike if kind == "call" else 0.0) for strike in (1.0, 2.0) for kind in ("call", "put")]
    surface = spark.createDataFrame(rows, "underlying_market string, expiration_timestamp timestamp, strike double, option_type string, premium double")
    found = {row.underlying_market: (row.pairs, row.forward, row.discount) for row in implied_forwards(surface).collect()}
    assert found == {"btc_usd": (3, pytest.approx(104), pytest.approx(0.95)), "eth_usd": (1, None, None), "sol_usd": (0, None, None), "xrp_usd": (2, None, None)}


def option(number, kind, strike, style, expiry):
    terms = {"instrument_id": number, "instrument_name": f"BTC-{number}", "option_type": kind, "strike": strike, "instrument_type": style,
             "expiration_timestamp": ts(expiry)}
    return tuple(terms.get(name) for name in CATALOG_NAMES)


def index_bar(at, close):
    return "x", "BTCUSDT", "binance", ts(at), 1.0, 1e9, 1.0, close


@pytest.fixture
def market(spark):
    catalog = [option("1", "call", 90.0, "linear", "2024-01-02 08:00:00"), option("2", "put", 90.0, "linear", "2024-01-02 08:00:00"),
               option("3", "call", 50.0, "reversed", "2024-01-02 08:00:00"), option("4", "call", 50.0, "linear", "2024-01-05 08:00:00")]
    closes = {"07:29": 5.0, "07:30": 99.0, "07:45": 101.0, "07:50": float("nan"), "07:59": 100.0, "08:00": 7.0}
    return (spark.createDataFrame(catalog, CATALOG_DDL),
            spark.createDataFrame([index_bar(f"2024-01-02 {at}:00", close) for at, close in closes.items()], INDEX_CANDLE_DDL))


def test_options_settle_on_the_half_hour_before_expiry(market):
    found = {row.instrument_id: (row.delivery_bars, row.delivery_price, row.payoff) for row in settle_expired_options(*market, "2024-01-03").collect()}
    assert found == {"1": (3, 100.0, 10.0), "2": (3, 100.0, 0.0), "3": (3, 100.0, 0.5)}


def test_backtest_hours_show_only_what_was_known(spark, market):
    catalog, index_bars = market
    prices = {"05:58": 1.0, "05:59": 2.0, "06:00": 3.0, "07:59": 4.0}
    candles = spark.createDataFrame([(ts(f"2024-01-02 {at}:00"), price, price, price, price, 1.0, "BTC-1", "1", None, None, None, None)
                                     for at, price in prices.items()], OPTION_CANDLE_DDL)
    rows = option_backtest_table(catalog, candles, index_bars, "2024-01-03").orderBy("hour").collect()
    assert [(row.hour.hour, row.close, row.underlying_close, row.maturity, row.payoff) for row in rows] == [
        (6, 2.0, None, 2.0, 10.0), (7, 3.0, None, 1.0, 10.0), (8, 4.0, 100.0, 0.0, 10.0)]
    assert option_backtest_table(catalog, candles, index_bars, "2024-01-02 07:10:00").agg({"payoff": "max"}).first()[0] is None


def test_listing_intervals_follow_changes_of_terms(spark):
    def listing(payload_id, day, expired="false", **terms):
        """A response made up for the test, with one instrument."""
        return (payload_id, "instruments", {"currency": "BTC", "expired": expired}, ts(f"2024-01-{day:02d}"), json.dumps({"result": [{"instrument_id": 1} | terms]}), None)

    steps = '{"tick_size": 0.1, "above_price": 2}', '{"above_price":2,"tick_size":0.1}'
    rows = [listing(9, 1, strike=1), listing(1, 2, strike=1), listing(3, 4, strike=1), listing(4, 3, strike=2),
            listing(5, 5, "true", tick_size_steps=json.loads(steps[0])), listing(6, 5, strike=7), listing(7, 6, tick_size_steps=json.loads(steps[1]))]
    found = listing_history(payloads_df(spark, rows).repartition(3)).orderBy("valid_from").collect()
    assert [(row.valid_from.day, row.valid_to and row.valid_to.day, row.strike) for row in found] == [(1, 3, 1.0), (3, 4, 2.0), (4, 5, 1.0), (5, None, None)]
