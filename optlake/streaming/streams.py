"""Streaming loads over a landing folder of payload files.

Each job reads landed payloads with a file ``readStream`` and handles every
micro-batch in ``foreachBatch`` with the same operators as the batch jobs.
Progress lives in the checkpoint; a micro-batch writes only its own load
partition, named after the streaming query and the batch, with dynamic
overwrite. So a batch replayed after a failure replaces its earlier attempt
instead of adding rows, and several streams can feed one store.

Keys are not cut off with an event-time watermark: instruments backfill at
very different times. Each batch appends the best copy it holds of every key
that the loads had not stored (earliest fetch, then least payload id) to a
``<table>_stream`` log, without looking at what is logged already, so a batch
costs the same however long the stream has run. The table reads the best
candidate per key: the same result whatever order the payloads arrive in.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optlake.functions.columns import index_data_id
from optlake.functions.intervals import add_interval, bucket_start, validate_interval
from optlake.functions.ordering import Priority, ordered_struct
from optlake.operators.analytics import resample_bars
from optlake.operators.candles import dedupe_index_bars, tag_option_candles
from optlake.plans import catalog_jobs, ingest
from optlake.plans.store import Store, new_id
from optlake.sources import payloads as pl
from optlake.sources.schemas import (
    CATALOG_NAMES,
    INDEX_CANDLE_DDL,
    INDEX_KEY,
    LANDED_PRIORITY,
    OPTION_CANDLE_NAMES,
    OPTION_KEY,
    PAYLOAD_DDL,
)

CANDLE_DDL = ("exchange string, index_name string, bucket_start timestamp, open double, high double, low double, "
              "close double, bars long")
CYCLE_REPORT_DDL = "batch_id long, step_no int, step string, rows long"
_BAR_PRIORITY = [*LANDED_PRIORITY, ("bar_no", "asc")]
_LISTING_PRIORITY = [("_from_active", "asc"), ("fetched_at", "desc"), ("payload_id", "desc")]


def batch_load(batch: DataFrame, epoch: int) -> str:
    """Load id of a micro-batch: the id that a streaming query keeps in its checkpoint, then the batch number."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
    return f"stream-{query}-{epoch:012d}"


def payload_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed payload files under ``landing`` (a folder or glob) as a stream."""
    reader = spark.readStream.schema(PAYLOAD_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
         processing_time: str | None = None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def append_candidates(store: Store, log: str, rows: DataFrame, priority: Priority, load: str,
                      partition_by: Sequence[str] = ()) -> None:
    """Append rows to a candidate log, with the rank by which its reader picks one per key."""
    store.write_load(log, rows.withColumn("_rank", ordered_struct(rows, priority)), load, list(partition_by))


def _batch_winners(bars: DataFrame, keys: Sequence[str], priority: Priority) -> DataFrame:
    ranked = bars.withColumn("_r", ordered_struct(bars, priority))
    others = [c for c in bars.columns if c not in keys]
    best = ranked.groupBy(*keys).agg(F.min(F.struct("_r", *others)).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others])


# ------------------------------------------------------------------ option bars

def option_bar_handler(store: Store) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler appending newly landed, closed option bars, each key once."""
    def handle(batch: DataFrame, epoch: int) -> None:
        bars = ingest.closed_when_fetched(pl.decode_option_candles(batch, with_position=True))
        win = _batch_winners(bars, OPTION_KEY, _BAR_PRIORITY)
        seen = store.keys_touching("option_candles", win.select(*OPTION_KEY), OPTION_KEY, include_streams=False)
        fresh = win.join(seen, OPTION_KEY, "left_anti")
        tagged = tag_option_candles(fresh, keep=("fetched_at", "payload_id", "bar_no"))
        load = batch_load(batch, epoch)
        append_candidates(store, "option_candles_stream", tagged, _BAR_PRIORITY, load)
        store.record_watermarks("option_candles", fresh, load)
        ingest.quarantine(store, batch, load)
    return handle


def stream_new_option_bars(store: Store, landing: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly landed, closed option bars to the stored candles, each key once.

    Runs until the landed files are processed and returns the streamed rows
    (winning copy per key) in the stored format.
    """
    _run(payload_stream(store.spark, landing, max_files_per_trigger), option_bar_handler(store), checkpoint)
    return streamed_option_bars(store)


def streamed_option_bars(store: Store) -> DataFrame:
    """The option bars added by streaming, one winning copy per key."""
    rows = store.read_log_winners("option_candles_stream", OPTION_KEY)
    if rows is None:
        return store.spark.createDataFrame([], store.read("option_candles", include_streams=False).schema)
    return rows.select(*OPTION_CANDLE_NAMES)


# ------------------------------------------------------------------ index bars

def index_bar_handler(store: Store) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler appending newly landed, closed index bars by year, each key once."""
    def handle(batch: DataFrame, epoch: int) -> None:
        bars = ingest.closed_when_fetched(pl.decode_index_candles(batch, with_position=True)).drop("start_time")
        win = _batch_winners(bars, INDEX_KEY, _BAR_PRIORITY)
        seen = store.keys_touching("index_candles", win.select(*INDEX_KEY), INDEX_KEY, include_streams=False)
        fresh = win.join(seen, INDEX_KEY, "left_anti")
        rows = fresh.withColumn("data_id", index_data_id("exchange", "index_name", "timestamp")) \
            .withColumn("year", F.year("timestamp"))
        load = batch_load(batch, epoch)
        append_candidates(store, "index_candles_stream", rows, _BAR_PRIORITY, load, ["year"])
        store.record_watermarks("index_candles", fresh, load)
    return handle


def stream_new_index_bars(store: Store, landing: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly landed, closed index bars to the stored index bars by year, each key once."""
    _run(payload_stream(store.spark, landing, max_files_per_trigger), index_bar_handler(store), checkpoint)
    return streamed_index_bars(store)


def streamed_index_bars(store: Store) -> DataFrame:
    """The index bars added by streaming, one winning copy per key, with their year."""
    rows = store.read_log_winners("index_candles_stream", INDEX_KEY)
    cols = ["data_id", "index_name", "exchange", "timestamp", "open", "high", "low", "close"]
    if rows is None:
        return store.spark.createDataFrame([], INDEX_CANDLE_DDL + ", year int")
    return rows.select(*cols, F.year("timestamp").alias("year"))


# ------------------------------------------------------------------ resampled candles

def candle_handler(store: Store, interval: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler that stores new index bars, then rebuilds the candles they fall into.

    A candle is built from all stored bars of its bucket, read from the batch's span of
    time alone; the version written last replaces earlier ones, however late a bar lands.
    """
    store_bars = index_bar_handler(store)

    def handle(batch: DataFrame, epoch: int) -> None:
        store_bars(batch, epoch)
        load = batch_load(batch, epoch)
        bucket = bucket_start(F.col("timestamp"), interval).alias("bucket_start")
        touched = store.read_log("index_candles_stream").where(F.col("load_id") == load).select("exchange", "index_name", bucket).distinct().persist()
        first, last = touched.agg(F.min(F.unix_micros("bucket_start")), F.max(F.unix_micros(add_interval(F.col("bucket_start"), interval)))).first()
        if first is not None:
            bars = dedupe_index_bars(store.read("index_candles", time_range=(first, last)), carry=())
            keys = ["exchange", "index_name", "bucket_start"]
            candles = resample_bars(bars, keys[:2], interval, with_volume=False).join(touched, keys, "left_semi")
            store.write_load(f"index_candles_{interval}", candles.withColumn("_rank", -F.unix_micros(F.current_timestamp())), load, [])
        touched.unpersist()
    return handle


def stream_resampled_candles(store: Store, landing: str, checkpoint: str, interval: str = "1h",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep candles of ``interval`` current while index bars land; the candles that new bars revised, as they are now."""
    validate_interval(interval, allow_seconds=False)
    _run(payload_stream(store.spark, landing, max_files_per_trigger), candle_handler(store, interval), checkpoint)
    candles = store.read_log_winners(f"index_candles_{interval}", ["exchange", "index_name", "bucket_start"])
    if candles is None:
        return store.spark.createDataFrame([], CANDLE_DDL)
    return candles.select("exchange", "index_name", "bucket_start", "open", "high", "low", "close", "bars")


# ------------------------------------------------------------------ watermarks, rejects, catalog

def stream_index_watermarks(spark: SparkSession, bars_source: str, target: str, checkpoint: str) -> DataFrame:
    """Running last bar time per index series while stored bars stream in.

    A streaming max per series (state is one row per series); each trigger
    writes the complete small result as a new ``epoch=<n>`` folder under
    ``target`` (a replayed trigger rewrites only its own folder), and late,
    older rows change nothing. Returns the latest result.
    """
    bars = spark.readStream.schema(INDEX_CANDLE_DDL).parquet(bars_source)
    agg = bars.groupBy("exchange", "index_name").agg(F.max("timestamp").alias("max_timestamp"))

    def handle(batch: DataFrame, epoch: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(target))

    query = (agg.writeStream.outputMode("complete").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    results = spark.read.parquet(target)
    latest = results.agg(F.max("epoch")).first()[0]
    return results.where(F.col("epoch") == latest).drop("epoch")


def stream_payload_rejects(spark: SparkSession, landing: str, target: str, checkpoint: str) -> DataFrame:
    """Quarantine candle responses that yield no bars, as they arrive (exactly-once file sink)."""
    stream = payload_stream(spark, landing)
    rejects = pl.classify_payloads(stream).where(F.col("status") != "ok").select(
        "payload_id", "endpoint", "status", "fetched_at",
        F.when(F.col("endpoint") == "option_candles", F.col("request").getItem("instrument_name"))
        .otherwise(F.col("request").getItem("symbol")).alias("series"))
    query = (rejects.writeStream.format("parquet").option("path", target)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(target)


def catalog_change_handler(store: Store) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler adding instruments listed for the first time to the catalog log."""
    known = store.catalog(include_streams=False).select("instrument_id").distinct()

    def handle(batch: DataFrame, epoch: int) -> None:
        listings = pl.decode_instruments(batch).where(F.col("instrument_id").isNotNull()) \
            .withColumn("_from_active", F.when(F.col("listed_expired"), 0).otherwise(1))
        win = _batch_winners(listings, ["instrument_id"], _LISTING_PRIORITY)
        fresh = win.join(known, "instrument_id", "left_anti")
        append_candidates(store, "option_catalog_stream", fresh, _LISTING_PRIORITY, batch_load(batch, epoch))
    return handle


def stream_catalog_changes(store: Store, landing: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Add newly listed instruments to the catalog as listing responses arrive."""
    _run(payload_stream(store.spark, landing, max_files_per_trigger), catalog_change_handler(store), checkpoint)
    return streamed_catalog_rows(store)


def streamed_catalog_rows(store: Store) -> DataFrame:
    """Catalog rows added by streaming (one per new instrument id)."""
    rows = store.read_log_winners("option_catalog_stream", ["instrument_id"])
    if rows is None:
        return store.spark.createDataFrame([], store.catalog().schema)
    return rows.select(*CATALOG_NAMES)


# ------------------------------------------------------------------ the whole cycle

def cycle_handler(store: Store, as_of: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler running the collector's cycle on one micro-batch.

    In order: catalog sync, status refresh, expired options, active options,
    indexes. Payloads may land in any order: bars older than the last stored
    one are kept. Ids derive from the batch number, so a replayed batch rewrites
    its own output; each batch appends a report of the rows every step wrote.
    """
    spark = store.spark

    def handle(batch: DataFrame, epoch: int) -> None:
        load = batch_load(batch, epoch)
        batch = batch.persist()
        reports = []
        # A replay starts from the catalog before this batch and writes later versions.
        store.use_catalog_without(load)
        catalog = catalog_jobs.sync_catalog(store, batch, version=f"{new_id()}-{load}")
        reports.append(("catalog", catalog.count()))
        catalog = catalog_jobs.refresh_status(store, as_of, version=f"{new_id()}-{load}")
        reports.append(("status_complete", catalog.where(F.col("is_complete")).count()))
        ingest.quarantine(store, batch, load)
        expired = ingest.load_options(store, batch, False, False, f"{load}-3-expired", late_bars=True)
        reports.append(("expired_options", expired.count()))
        active = ingest.load_options(store, batch, True, False, f"{load}-4-active", late_bars=True)
        reports.append(("active_options", active.count()))
        index = ingest.ingest_index_candles(store, batch, "1m", f"{load}-5-index")
        reports.append(("indexes", index.count()))
        batch.unpersist()
        report = spark.createDataFrame([(epoch, i + 1, step, n) for i, (step, n) in enumerate(reports)],
                                       CYCLE_REPORT_DDL)
        store.append_log("cycle_reports", report, load)
    return handle


def ingest_stream(store: Store, landing: str, checkpoint: str, as_of: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep catalog, status, option bars and index bars current as payloads land.

    Processes the landed files (``availableNow``) and returns the per-batch
    report. To keep it running, start ``payload_stream`` with
    ``foreachBatch(cycle_handler(store, as_of))`` and a ``processingTime``
    trigger instead.
    """
    spark = store.spark
    query = _run(payload_stream(spark, landing, max_files_per_trigger), cycle_handler(store, as_of), checkpoint)
    out = store.read_log("cycle_reports")
    if out is None:
        return spark.createDataFrame([], CYCLE_REPORT_DDL)
    return out.where(F.col("load_id").startswith(f"stream-{query.id}-")).drop("load_id")


__all__ = [
    "append_candidates", "batch_load", "candle_handler", "catalog_change_handler", "cycle_handler", "index_bar_handler",
    "ingest_stream", "option_bar_handler", "payload_stream", "stream_catalog_changes", "stream_resampled_candles",
    "stream_index_watermarks", "stream_new_index_bars", "stream_new_option_bars", "stream_payload_rejects",
    "streamed_catalog_rows", "streamed_index_bars", "streamed_option_bars",
]
