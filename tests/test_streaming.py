"""Streaming loads equal the batch result whatever order payloads arrive in, and survive restarts."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from optlake.operators.candles import new_option_bars, tag_option_candles
from optlake.plans.ingest import closed_when_fetched
from optlake.plans.store import store_over
from optlake.sources import payloads as pl
from optlake.sources.tables import read_table
from optlake.streaming import streams


def _land_in_order(spark, root, landing):
    """Write payloads as several files, latest fetch first, so late copies arrive early."""
    payloads = read_table(spark, root, "payloads")
    cut = payloads.withColumn("_part", F.ntile(4).over(
        Window.orderBy(F.col("fetched_at").desc(), "payload_id")))
    for part in (1, 2, 3, 4):
        cut.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{landing}/part={part}")
    return payloads


def test_stream_equals_batch_in_any_order(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    landing = f"{scratch}/landing"
    payloads = _land_in_order(spark, root, landing)
    store = store_over(spark, root, f"{scratch}/store")
    got = streams.stream_new_option_bars(store, f"{landing}/*/*.parquet", f"{scratch}/ckpt",
                                         max_files_per_trigger=1)
    stored = read_table(spark, root, "option_candles")
    bars = closed_when_fetched(pl.decode_option_candles(payloads, with_position=True))
    expected = tag_option_candles(new_option_bars(bars, stored))
    a = sorted(tuple(r) for r in got.collect())
    b = sorted(tuple(r) for r in expected.collect())
    assert a == b and len(a) > 0
    # Restart on the same checkpoint: nothing new is processed or added.
    again = streams.stream_new_option_bars(store, f"{landing}/*/*.parquet", f"{scratch}/ckpt",
                                           max_files_per_trigger=1)
    assert again.count() == len(a)


def test_catalog_stream_and_rejects(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    landing = f"{scratch}/landing"
    _land_in_order(spark, root, landing)
    store = store_over(spark, root, f"{scratch}/store")
    added = streams.stream_catalog_changes(store, f"{landing}/*/*.parquet", f"{scratch}/ckpt-cat", 1)
    assert added.groupBy("instrument_id").count().where("count > 1").count() == 0
    known = read_table(spark, root, "option_catalog").select("instrument_id")
    assert added.join(known, "instrument_id").count() == 0
    rejects = streams.stream_payload_rejects(spark, f"{landing}/*/*.parquet", f"{scratch}/rejects",
                                             f"{scratch}/ckpt-rej")
    assert rejects.where(F.col("status") == "ok").count() == 0


def test_watermark_stream(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    out = streams.stream_index_watermarks(spark, f"{root}/index_candles*.parquet", f"{scratch}/wm", f"{scratch}/ck")
    exact = read_table(spark, root, "index_candles").groupBy("exchange", "index_name").agg(F.max("timestamp"))
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in exact.collect())


def test_handler_under_processing_time_trigger(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    store = store_over(spark, root, f"{scratch}/store")
    query = (streams.payload_stream(spark, f"{root}/payloads*.parquet").writeStream
             .foreachBatch(streams.index_bar_handler(store))
             .option("checkpointLocation", f"{scratch}/ckpt").trigger(processingTime="1 second").start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    other = store_over(spark, root, f"{scratch}/other")
    expected = streams.stream_new_index_bars(other, f"{root}/payloads*.parquet", f"{scratch}/ckpt2")
    got = streams.streamed_index_bars(store)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())
