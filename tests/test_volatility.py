"""Realised and implied volatility against hand-made bars and prices."""

import json
import math

import numpy as np
import pytest

from optlake.operators import volatility as vol
from optlake.sources.schemas import CATALOG_DDL, CATALOG_NAMES, INDEX_CANDLE_DDL, OPTION_CANDLE_DDL
from tests.conftest import payloads_df, ts


def test_realized_volatility_skips_holes_and_unusable_closes(spark):
    closes = {"23:58": 100.0, "23:59": 101.0}, {"00:00": 99.0, "00:01": 0.0, "00:02": 98.0, "00:04": 97.0}
    rows = [("x", "BTCUSDT", "binance", ts(f"2024-01-0{day} {at}:00"), 1.0, 200.0, 1.0, close)
            for day, minutes in enumerate(closes, start=1) for at, close in minutes.items()]
    rows.append(rows[0][:5] + (150.0, 1.0, 55.0))  # a copy with a lower high loses
    got = {str(r.day): (r.returns, r.volatility)
           for r in vol.realized_volatility(spark.createDataFrame(rows, INDEX_CANDLE_DDL)).collect()}
    assert got == {"2024-01-01": (1, pytest.approx(math.log(1.01) * math.sqrt(525600))),
                   "2024-01-02": (1, pytest.approx(math.log(101 / 99) * math.sqrt(525600)))}


@pytest.mark.parametrize("is_call", [True, False])
def test_implied_deviation_inverts_the_price(is_call):
    strike = np.array([60.0, 90.0, 100.0, 110.0, 170.0])
    wanted, call = np.full(5, 0.35), np.full(5, is_call)
    premium = vol.black_price(np.full(5, 100.0), strike, wanted, call)
    assert vol.implied_deviation(premium, np.full(5, 100.0), strike, call) == pytest.approx(wanted, rel=1e-9)


def test_surface_keeps_options_without_a_fitting_volatility(spark):
    def option(number, kind, strike, style="linear", expiry="2025-03-01"):
        terms = {"instrument_id": number, "instrument_name": f"BTC-{number}", "option_type": kind, "strike": strike,
                 "instrument_type": style, "expiration_timestamp": ts(expiry)}
        return tuple(terms.get(c) for c in CATALOG_NAMES)

    def bar(number, close):
        return ts("2024-03-01"), close, close, close, close, 1.0, f"BTC-{number}", number, None, None, None, None

    years = 365 / 365
    call = float(vol.black_price(*map(np.array, (100.0, 120.0, 0.5 * math.sqrt(years), True))))
    catalog = spark.createDataFrame([
        option("1", "call", 120.0), option("2", "call", 120.0, "reversed"), option("3", "put", 150.0),
        option("4", None, 100.0), option("5", "call", 100.0, expiry="2024-03-02"), option("6", "put", 100.0)], CATALOG_DDL)
    candles = spark.createDataFrame([bar("1", call), bar("2", call / 100), bar("3", 50.0), bar("4", 5.0), bar("5", 5.0)],
                                    OPTION_CANDLE_DDL)
    quote = (1, "index_quote", {"index_name": "btc_usd"}, ts("2024-03-01"), json.dumps({"result": {"index_price": 100.0}}), None)
    rows = vol.implied_volatility_surface(catalog, candles, payloads_df(spark, [quote]), "2024-04-01").collect()
    assert {r.instrument_id: r.implied_volatility for r in rows} == {
        "1": pytest.approx(0.5), "2": pytest.approx(0.5), "3": None, "4": None}
