"""The collector cycle as one job and as a stream, checked against its steps computed separately."""

import pytest
from pyspark.sql import functions as F

from optlake.operators.candles import new_option_bars, tag_option_candles
from optlake.operators.planning import candles_in_windows, option_fetch_plan
from optlake.plans import catalog_jobs, ingest
from optlake.plans.cycle import collector_cycle
from optlake.plans.store import Store, store_over
from optlake.sources import payloads as pl
from optlake.sources import runlog
from optlake.sources.schemas import CATALOG_DDL, CATALOG_NAMES
from optlake.sources.tables import read_table
from optlake.streaming import streams
from tests.conftest import ms, option_body, payloads_df, ts

AS_OF = "2024-04-01 00:00:00"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_option_cycle_equals_both_windows(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    catalog = read_table(spark, root, "option_catalog")
    candles = read_table(spark, root, "option_candles")
    payloads = read_table(spark, root, "payloads")
    bars = ingest.closed_when_fetched(pl.decode_option_candles(payloads, with_position=True))
    windows = option_fetch_plan(catalog, candles, False, False).unionByName(
        option_fetch_plan(catalog, candles, True, False))
    expected = tag_option_candles(new_option_bars(candles_in_windows(bars, windows), candles))
    got = ingest.option_load_cycle(store_over(spark, root, scratch), payloads)
    assert _rows(got) == _rows(expected) and got.count() > 0


def test_stream_cycle_equals_batch_steps(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    streamed = store_over(spark, root, f"{scratch}/stream")
    report = streams.ingest_stream(streamed, f"{root}/payloads*.parquet", f"{scratch}/ckpt", AS_OF)
    steps = [r.step for r in report.orderBy("batch_id", "step_no").collect()]
    assert steps == ["catalog", "status_complete", "expired_options", "active_options", "indexes"]

    batch = store_over(spark, root, f"{scratch}/batch")
    payloads = read_table(spark, root, "payloads")
    catalog_jobs.sync_catalog(batch, payloads)
    catalog_jobs.refresh_status(batch, AS_OF)
    ingest.load_options(batch, payloads, False, False, "expired", late_bars=True)
    ingest.load_options(batch, payloads, True, False, "active", late_bars=True)
    ingest.ingest_index_candles(batch, payloads)
    for table in ("option_candles", "index_candles"):
        assert _rows(streamed.read(table)) == _rows(batch.read(table))
    assert _rows(streamed.catalog()) == _rows(batch.catalog())
    # A restart on the same checkpoint processes nothing new.
    again = streams.ingest_stream(streamed, f"{root}/payloads*.parquet", f"{scratch}/ckpt", AS_OF)
    assert again.count() == report.count()
    stored = read_table(spark, root, "option_candles")
    added = streamed.read("option_candles").exceptAll(stored)
    assert added.groupBy("instrument_id", "timestamp").count().where(F.col("count") > 1).count() == 0


def _option_page(payload_id, minutes):
    """A response made up for the test, with one bar for each of the given minutes of 1 March 2024."""
    n = len(minutes)
    body = option_body([ms("2024-03-01") + 60000 * m for m in minutes], *[[1.0] * n] * 5)
    return payload_id, "option_candles", {"instrument_id": "7", "instrument_name": "BTC-7"}, ts("2024-03-02"), body, None


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_stream_keeps_bars_in_any_landing_order(spark, scratch, order):
    terms = {"instrument_id": "7", "instrument_name": "BTC-7", "is_active": True, "is_complete": False,
             "creation_timestamp": ts("2024-03-01"), "expiration_timestamp": ts("2024-03-01 00:29:00")}
    spark.createDataFrame([tuple(terms.get(c) for c in CATALOG_NAMES)], CATALOG_DDL).write.parquet(f"{scratch}/catalog")
    store = Store(spark, f"{scratch}/store", {"option_catalog": f"{scratch}/catalog"})
    pages = _option_page(1, range(20)), _option_page(2, range(20, 30))
    for epoch, page in enumerate(order):
        streams.cycle_handler(store, AS_OF)(payloads_df(spark, [pages[page]]), epoch)
    assert store.read("option_candles").select("timestamp").distinct().count() == store.read("option_candles").count() == 30


def test_collector_cycle_reports_logs_and_reruns(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    payloads = read_table(spark, root, "payloads")
    store = store_over(spark, root, scratch)
    before = {t: store.read(t).count() for t in ("option_catalog", "option_candles", "index_candles")}
    first = {r.stage: r for r in collector_cycle(store, payloads, AS_OF, ts("2024-04-01 10:05:00")).collect()}
    written = {stage: r.rows_written for stage, r in first.items()}
    assert store.read("option_catalog").count() - before["option_catalog"] == written["catalog"] > 0
    assert store.read("option_candles").count() - before["option_candles"] == written["expired_options"] + written["active_options"]
    assert store.read("index_candles").count() - before["index_candles"] == written["indexes"] > 0
    assert first["indexes"].rows_failed == pl.decode_index_candles(payloads).count() - written["indexes"]
    again = {r.stage: r.rows_written for r in collector_cycle(store, payloads, AS_OF, ts("2024-04-01 10:05:00")).collect()}
    assert [again[s] for s in ("catalog", "expired_options", "active_options", "indexes")] == [0, 0, 0, 0]
    lines = runlog.read_run_log_files(spark, store.path("run_log/*/*")).orderBy("line_no").collect()
    assert [(r.file_name, r.line_no) for r in lines] == [("20240401-1005.csv", n) for n in (1, 2, 3)]
    assert [r.line for r in lines].count(runlog.HEADER) == 1
    records = runlog.load_run_log(spark.createDataFrame(lines)).orderBy("line_no").collect()
    assert [r.data_written for r in records] == [sum(written[s] for s in ("expired_options", "active_options", "indexes")), 0]
