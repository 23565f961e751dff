"""Streams with checkpoints of their own feed one store without touching each other's bars."""

import json

from optlake.operators.analytics import resample_index_candles
from optlake.plans.store import Store, store_over
from optlake.sources.schemas import INDEX_CANDLE_DDL
from optlake.sources.tables import read_table
from optlake.streaming import streams
from tests.conftest import ms, payloads_df, ts


def land(spark, folder, payload_id, first, prices, fetched="2024-03-01"):
    """A response made up for the test: minute bars from ``first`` at these prices."""
    rows = [[ms(first) + 60000 * place, price, price + 1, price - 1, price, "0.5"] for place, price in enumerate(prices)]
    request = {"symbol": "BTCUSDT", "startTime": str(ms(first))}
    payloads_df(spark, [(payload_id, "index_candles", request, ts(fetched), json.dumps(rows), None),
                        (payload_id + 100, "option_candles", request, ts(fetched), None, "RequestTimeout")]) \
        .coalesce(1).write.mode("append").parquet(folder)


def test_a_second_stream_keeps_the_bars_of_the_first(spark, scratch):
    store = Store(spark, f"{scratch}/store")
    land(spark, f"{scratch}/one", 1, "2024-01-01 00:00:00", [1, 2])
    land(spark, f"{scratch}/two", 2, "2024-01-01 00:01:00", [5, 6])
    for name in ("one", "two"):
        streams.stream_new_index_bars(store, f"{scratch}/{name}", f"{scratch}/progress-{name}")
        streams.stream_new_option_bars(store, f"{scratch}/{name}", f"{scratch}/options-{name}")
    stored = {row.timestamp.minute: row.close for row in store.read("index_candles").collect()}
    assert stored == {0: 1.0, 1: 2.0, 2: 6.0}
    assert sorted(row.payload_id for row in store.read_log("payload_rejects").collect()) == [101, 102]


def test_two_whole_cycles_on_one_store(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    payloads = read_table(spark, root, "payloads")
    store = store_over(spark, root, f"{scratch}/store")
    for part in (0, 1):
        payloads.where(f"payload_id % 2 = {part}").coalesce(1).write.parquet(f"{scratch}/landing-{part}")
    reports = [streams.ingest_stream(store, f"{scratch}/landing-{part}", f"{scratch}/progress-{part}", "2024-04-01") for part in (0, 1)]
    assert [report.count() for report in reports] == [5, 5]
    written = sum(row.rows for report in reports for row in report.collect() if row.step == "indexes")
    assert written == store.read("index_candles").count() - read_table(spark, root, "index_candles").count() > 0


def test_late_bars_revise_streamed_candles(spark, scratch):
    stored = [("b", "BTCUSDT", "binance", ts("2024-01-01 00:30:00"), 9.0, 50.0, 9.0, 9.0), ("b", "BTCUSDT", "binance", ts("2024-01-01 05:00:00"), 1.0, 1.0, 1.0, 1.0)]
    spark.createDataFrame(stored, INDEX_CANDLE_DDL).write.parquet(f"{scratch}/base")
    store = Store(spark, f"{scratch}/store", {"index_candles": f"{scratch}/base"})
    land(spark, f"{scratch}/landing", 1, "2024-01-01 00:40:00", [20, 30])

    def candles():
        found = streams.stream_resampled_candles(store, f"{scratch}/landing", f"{scratch}/progress", max_files_per_trigger=1)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, resample_index_candles(store.read("index_candles")).where("bucket_start < '2024-01-01 05:00:00'").collect()))
        return {row.bucket_start.hour: (row.open, row.high, row.low, row.close, row.bars) for row in found.collect()}

    assert candles() == {0: (9.0, 50.0, 9.0, 30.0, 3)}
    land(spark, f"{scratch}/landing", 2, "2024-01-01 00:00:00", [5], "2024-01-02")
    land(spark, f"{scratch}/landing", 3, "2024-01-01 01:59:00", [7, 8], "2024-01-03")
    assert candles() == {0: (5.0, 50.0, 4.0, 30.0, 4), 1: (7.0, 8.0, 6.0, 7.0, 1), 2: (8.0, 9.0, 7.0, 8.0, 1)}
    assert len(candles()) == 3
