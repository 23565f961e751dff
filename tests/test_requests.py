"""Requests made from load plans, on bars and options made up for the test."""

from optlake import jobs
from optlake.operators.requests import candle_requests
from optlake.sources.schemas import CATALOG_DDL, CATALOG_NAMES, INDEX_CANDLE_DDL, OPTION_CANDLE_DDL
from tests.conftest import PAYLOAD_DDL, ms, ts


def test_windows_pages_and_gaps_become_requests(spark):
    option = {"instrument_id": "7", "instrument_name": "BTC-2JAN24-1-C", "creation_timestamp": ts("2024-01-01 00:00:30"),
              "expiration_timestamp": ts("2024-01-02 08:00:00"), "is_complete": False}
    catalog = spark.createDataFrame([tuple((option | {"is_active": flag}).get(name) for name in CATALOG_NAMES) for flag in (True, False)], CATALOG_DDL)
    bars = [("", name, exchange, ts(f"2024-01-01 00:0{minute}:00"), 1.0, 1.0, 1.0, 1.0)
            for name, exchange in (("BTCUSDT", "binance"), ("BTCUSDT", "other")) for minute in (0, 3)]
    found = candle_requests(catalog, spark.createDataFrame([], OPTION_CANDLE_DDL), spark.createDataFrame(bars, INDEX_CANDLE_DDL),
                            spark.createDataFrame([(41, "x", {}, None, None, None)], PAYLOAD_DDL), "2024-01-01 00:06:00").collect()
    page = {"symbol": "BTCUSDT", "interval": "1m", "price": "index"}
    wanted = [("index_candles", page | {"startTime": str(ms(f"2024-01-01 00:0{minute}:00"))}) for minute in (1, 4)]
    wanted.append(("option_candles", {"instrument_name": "BTC-2JAN24-1-C", "instrument_id": "7", "resolution": "1",
                                      "start_timestamp": str(ms("2024-01-01 00:00:30")), "end_timestamp": str(ms("2024-01-02 08:00:00"))}))
    assert sorted(((row.endpoint, row.request) for row in found), key=str) == sorted(wanted, key=str)
    assert len({row.payload_id for row in found} - {41}) == 3


def test_requests_of_stored_tables_have_new_ids(spark, data_dir):
    found = jobs.candle_requests(spark, f"{data_dir}/sf0.001")
    assert found.count() == found.select("payload_id").distinct().count() > 0
