"""Batch loads, streams and the backfill share one store; results don't depend on the process's time zone."""

import json
import os
import subprocess
import sys

from pyspark.sql import functions as F

from optlake.operators.planning import index_watermarks
from optlake.plans import catalog_jobs, ingest
from optlake.plans.store import Store, store_over
from optlake.sources.schemas import INDEX_CANDLE_DDL, INDEX_KEY
from optlake.sources.tables import read_table
from optlake.streaming import streams
from tests.conftest import ms, payloads_df, ts


def index_page(payload_id, first, n):
    """A response made up for the test: n closed minute bars from ``first`` (epoch ms)."""
    rows = [[first + 60000 * k, 1, 2, 0.5, 1.5, 0] for k in range(n)]
    return payload_id, "index_candles", {"symbol": "BTCUSDT", "startTime": str(first)}, ts("2024-03-01"), json.dumps(rows), None


def index_store(spark, scratch):
    spark.createDataFrame([("binance-BTCUSDT-0", "BTCUSDT", "binance", ts("2024-01-01"), 1.0, 1.0, 1.0, 1.0)], INDEX_CANDLE_DDL) \
        .write.parquet(f"{scratch}/base")
    return Store(spark, f"{scratch}/store", {"index_candles": f"{scratch}/base"})


def test_stream_then_load_then_backfill_store_each_key_once(spark, scratch):
    store = index_store(spark, scratch)
    start = ms("2024-01-01 00:01:00")
    streams.index_bar_handler(store)(payloads_df(spark, [index_page(1, start, 5)]), 0)
    assert store.watermarks("index_candles").first().max_timestamp == ts("2024-01-01 00:05:00")
    ingest.ingest_index_candles(store, payloads_df(spark, [index_page(2, start, 8)]))
    pages = [index_page(3 + k, start + 60000 * 3 * k, 3) for k in range(400)]
    added = ingest.index_backfill_until_current(store, payloads_df(spark, [index_page(9000, start + 60000 * 7, 2), *pages]))
    assert added.agg(F.max("round")).first()[0] > 300
    stored = store.read("index_candles")
    assert stored.count() == stored.select(*INDEX_KEY).distinct().count() == 1201
    assert ingest.index_backfill_until_current(store, payloads_df(spark, pages)).count() == 0


def test_status_sees_streamed_bars_and_catalog_holds_streamed_instruments(spark, data_dir, scratch):
    store = store_over(spark, f"{data_dir}/sf0.001", scratch)
    payloads = read_table(spark, f"{data_dir}/sf0.001", "payloads")
    before = store.catalog().select("instrument_id").distinct().count()
    streams.catalog_change_handler(store)(payloads, 0)
    added = streams.streamed_catalog_rows(store).count()
    assert added > 0 and store.catalog().select("instrument_id").distinct().count() == before + added
    streams.option_bar_handler(store)(payloads, 0)
    marks = store.read("option_candles").groupBy("instrument_id").agg(F.max("timestamp").alias("max_timestamp"))
    assert store.watermarks("option_candles").exceptAll(marks).count() == 0
    catalog_jobs.refresh_status(store, "2024-04-01")
    assert store.catalog().select("instrument_id").distinct().count() == before + added


def test_option_load_stores_both_passes_and_quarantines_once(spark, data_dir, scratch):
    store = store_over(spark, f"{data_dir}/sf0.01", scratch)
    payloads = read_table(spark, f"{data_dir}/sf0.01", "payloads")
    returned = ingest.ingest_option_candles(store, payloads)
    other = store_over(spark, f"{data_dir}/sf0.01", f"{scratch}/other")
    both = ingest.option_load_cycle(other, payloads)
    assert store.read("option_candles").count() == other.read("option_candles").count()
    assert returned.count() < both.count()
    rejects = store.read_log("payload_rejects")
    assert rejects.count() == rejects.select("payload_id").distinct().count() > 0


def test_replayed_cycle_starts_from_the_catalog_before_its_batch(spark, data_dir, scratch):
    store = store_over(spark, f"{data_dir}/sf0.001", scratch)
    payloads = read_table(spark, f"{data_dir}/sf0.001", "payloads")
    handle = streams.cycle_handler(store, "2024-04-01")
    handle(payloads, 0)
    once = store.catalog().count(), store.read("option_candles").count()
    handle(payloads, 0)
    assert (store.catalog().count(), store.read("option_candles").count()) == once


ELSEWHERE = """
import sys
from optlake import build_session, jobs
from optlake.operators.planning import index_watermarks
spark = build_session("local[2]", shuffle_partitions=2)
print("FOUND", jobs.index_slice(spark, sys.argv[1]).count(), index_watermarks(spark.read.parquet(sys.argv[1] + "/index_candles.parquet"), 2023).count())
"""


def test_years_are_utc_in_any_process_zone(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    bars = read_table(spark, root, "index_candles")
    wanted = bars.where(F.year("timestamp") == 2023).select("exchange", "index_name").distinct().count()
    assert index_watermarks(bars, 2023).count() == wanted
    from optlake import jobs
    here = jobs.index_slice(spark, root).count()
    folder = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", ELSEWHERE, root], cwd=folder, env=os.environ | {"TZ": "America/New_York"},
                         capture_output=True, text=True, check=True)
    assert run.stdout.split("FOUND")[1].split() == [str(here), str(wanted)]
