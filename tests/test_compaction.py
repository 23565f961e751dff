"""Compacting a store keeps every bar, its reports and, if it fails, the table as it was."""

import glob

import pytest

from optlake.operators.analytics import resample_option_candles
from optlake.plans.compaction import compact_option_candles
from optlake.plans.store import Store
from optlake.sources.schemas import OPTION_CANDLE_DDL, OPTION_KEY
from optlake.streaming import streams
from tests.conftest import ms, option_body, payloads_df, ts


def bar(minute, close, volume=1.0, name="MATIC_USDC-5JAN24-1-C", index="mat_usd"):
    return ts(f"2024-01-01 00:{minute:02d}:00"), close, close, close, close, volume, name, "7", "old", None, index, None


def page(payload_id, minute, close):
    """A response made up for the test, with one closed bar."""
    body = option_body([ms(f"2024-01-01 00:{minute:02d}:00")], [close], [close], [close], [close], [1.0])
    return payload_id, "option_candles", {"instrument_name": "MATIC_USDC-5JAN24-1-C", "instrument_id": "7"}, ts("2024-01-02"), body, None


@pytest.fixture
def scattered(spark, scratch):
    """A store whose bars came in a base extract, six loads and two streamed batches."""
    spark.createDataFrame([bar(0, 1.0), bar(0, 2.0, 5.0), bar(1, 3.0)], OPTION_CANDLE_DDL).write.parquet(f"{scratch}/base")
    store = Store(spark, f"{scratch}/store", {"option_candles": f"{scratch}/base"})
    for minute in range(2, 8):
        rows = spark.createDataFrame([bar(minute, 4.0), bar(1, 9.0, 0.5)], OPTION_CANDLE_DDL).selectExpr("*", "'mat_usd' AS p_price_index", "2024 AS p_year")
        store.write_load("option_candles", rows, f"load-{minute}", ["p_price_index", "p_year"])
    for epoch in (0, 1):
        streams.option_bar_handler(store)(payloads_df(spark, [page(epoch, 20 + epoch, 6.0)]), epoch)
    return store


def contents(df):
    return sorted(map(tuple, df.collect()))


def files(folder):
    return len(glob.glob(f"{folder}/**/*.parquet", recursive=True))


def test_bars_stay_and_tags_are_repaired(scattered):
    before = scattered.read("option_candles")
    keys, candles = contents(before.select(*OPTION_KEY).distinct()), contents(resample_option_candles(before))
    many = files(scattered.path("option_candles")) + files(scattered.path("option_candles_stream"))
    once = contents(compact_option_candles(scattered))
    assert [(row[7], row[0]) for row in once] == keys and len(once) == 10
    assert {row[9:] for row in once} == {("deribit", "matic_usd", "option")}
    assert (once[0][4], once[1][4]) == (2.0, 3.0)
    assert contents(resample_option_candles(scattered.read("option_candles"))) == candles
    assert files(scattered.path("option_candles_compacted")) == 1 < many
    assert contents(compact_option_candles(scattered)) == once


def test_loads_and_streams_go_on_after_compaction(spark, scattered):
    compact_option_candles(scattered)
    streams.option_bar_handler(scattered)(payloads_df(spark, [page(5, 20, 7.0), page(6, 30, 7.0)]), 2)
    found = {row.timestamp.minute: row.close for row in scattered.read("option_candles").collect()}
    assert len(found) == 11 and (found[20], found[30]) == (6.0, 7.0)


def test_an_interrupted_run_leaves_the_table_as_it_was(scattered, monkeypatch):
    before = contents(scattered.read("option_candles"))
    with monkeypatch.context() as patched:
        patched.setattr(Store, "write_load", lambda *_: (_ for _ in ()).throw(OSError("made-up failure")))
        with pytest.raises(OSError):
            compact_option_candles(scattered)
    assert contents(scattered.read("option_candles")) == before
    assert len(contents(compact_option_candles(scattered))) == 10
