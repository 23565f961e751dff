"""Incremental candle loads from landed responses into the store.

Each load keeps only bars that had closed when fetched, rejects keys that
are already stored (first write wins), picks one landed copy per new key
(earliest fetch, then least payload id) and appends the result as one load
partition. Failed responses go to a quarantine table and per-response
written/rejected counts to a load report, both under the same load id.
"""

from __future__ import annotations

from functools import partial

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optlake.functions.columns import MINUTE_MICROS, index_data_id, option_price_index
from optlake.functions.intervals import add_interval, validate_interval
from optlake.operators.catalog import select_instruments
from optlake.operators.candles import dedupe_index_bars, new_rows, tag_option_candles
from optlake.operators.planning import candles_in_windows, lifetime_windows, option_fetch_plan
from optlake.plans.store import Store, new_id
from optlake.sources import payloads as pl
from optlake.sources.schemas import INDEX_CANDLE_NAMES, INDEX_KEY, OPTION_KEY

_OPTION_VALUES = ["open", "high", "low", "close", "volume", "instrument_name"]
_INDEX_VALUES = ["open", "high", "low", "close"]


def closed_when_fetched(bars: DataFrame, interval: str = "1m") -> DataFrame:
    """Bars whose interval had ended by the time the response was fetched."""
    return bars.where(add_interval(F.col("timestamp"), interval) <= F.col("fetched_at"))


def quarantine(store: Store, payloads: DataFrame, load_id: str) -> None:
    """Record every candle response that yields no bars, with its class, under ``load_id``."""
    rejects = pl.classify_payloads(payloads).where(F.col("status") != "ok").select(
        "payload_id", "endpoint", "status", "fetched_at",
        F.coalesce(F.col("request").getItem("instrument_name"), F.col("request").getItem("symbol"))
        .alias("series"))
    store.append_log("payload_rejects", rejects, load_id)


def _time_bounds(bars: DataFrame) -> tuple:
    """Least and greatest bar time of a (cached) batch in epoch microseconds: one small aggregate."""
    micros = F.unix_micros("timestamp")
    return tuple(bars.agg(F.min(micros), F.max(micros)).first())


def _counts(landed: DataFrame, written: DataFrame, table: str) -> DataFrame:
    """Per response: bars written and rejected, among the ``landed`` bars that the load considered."""
    bars = landed.select("payload_id", F.lit(0).alias("won")).unionByName(written.select("payload_id", F.lit(1).alias("won")))
    return bars.groupBy("payload_id").agg(F.sum("won").alias("written"), F.sum(1 - 2 * F.col("won")).alias("rejected"),
                                          F.first(F.lit(table)).alias("table"))


def load_options(store: Store, payloads: DataFrame, is_active: bool, is_complete: bool, load_id: str,
                 late_bars: bool = False) -> DataFrame:
    """Append the missing bars of the options with these flags; return the appended rows.

    Instruments and windows are those of the fetch plan for the flags; bars
    outside the window, not yet closed at fetch time, or already stored are
    not written. Windows come from the store's high-water marks (one row per
    instrument), not from a scan of the stored bars; the stored-key check
    reads only the key columns inside the batch's time range.

    With ``late_bars`` any bar between creation and expiry that is not stored
    yet is written, also one older than the last stored bar and one of an
    option already complete (``is_complete`` is then not looked at).
    """
    if late_bars:
        plan = lifetime_windows(store.catalog(), is_active)
    else:
        marks = store.watermarks("option_candles", exclude_load=load_id)
        plan = option_fetch_plan(store.catalog(), None, is_active, is_complete, watermarks=marks)
    bars = closed_when_fetched(pl.decode_option_candles(payloads, with_position=True))
    return _append_options(store, candles_in_windows(bars, plan), load_id)


def _append_options(store: Store, in_window: DataFrame, load_id: str) -> DataFrame:
    """Append the bars whose key is not stored yet, each once, with counts and marks; return the appended rows."""
    in_window = in_window.persist(StorageLevel.MEMORY_AND_DISK)
    stored = partial(store.keys_touching, "option_candles", keys=OPTION_KEY, exclude_load=load_id,
                     bounds=_time_bounds(in_window))
    # What follows reads the written rows back: writing into a table drops cached rows that were checked against it.
    rows = tag_option_candles(new_rows(in_window, stored, OPTION_KEY, _OPTION_VALUES), keep=("payload_id",)) \
        .withColumn("p_price_index", option_price_index("instrument_name")) \
        .withColumn("p_year", F.year("timestamp"))
    written = store.append("option_candles", rows, load_id, ["p_price_index", "p_year"])
    store.append_log("load_reports", _counts(in_window, written, "option_candles"), load_id)
    store.record_watermarks("option_candles", written, load_id)
    in_window.unpersist()
    return written.drop("payload_id", "p_price_index", "p_year")


def load_expired_and_active(store: Store, payloads: DataFrame, is_complete: bool, load_id: str) -> DataFrame:
    """Append what a load of the expired options, then one of the active, would; return the appended rows.

    Both windows of an instrument are planned together, so responses are decoded and
    stored keys checked once. Only an instrument listed both as expired and as active has
    two windows. The second load would start after the bars of the first; so if there are
    any, bars before the first window are left out.
    """
    marks = store.watermarks("option_candles", exclude_load=load_id)
    first, second = (option_fetch_plan(store.catalog(), None, is_active, is_complete, watermarks=marks)
                     .select("instrument_id", F.struct("start_timestamp", "end_timestamp").alias(name))
                     for is_active, name in ((False, "first"), (True, "second")))
    bars = closed_when_fetched(pl.decode_option_candles(payloads, with_position=True))
    windows = bars.join(first.join(second, "instrument_id", "full"), "instrument_id")

    def inside(name: str) -> Column:
        return F.coalesce(F.col("timestamp").between(F.col(f"{name}.start_timestamp"), F.col(f"{name}.end_timestamp")), F.lit(False))

    early = inside("second") & F.coalesce(F.col("timestamp") < F.col("first.start_timestamp"), F.lit(False))
    landed = windows.where(inside("first") | inside("second")).withColumn("early", early).persist(StorageLevel.MEMORY_AND_DISK)
    begun = landed.where(inside("first") & (F.col("second.start_timestamp") < F.col("first.start_timestamp"))).select("instrument_id").distinct()
    kept = landed.where(~F.col("early")).unionByName(landed.where("early").join(begun, "instrument_id", "left_anti").select(*landed.columns))
    appended = _append_options(store, kept.select(*bars.columns), load_id)
    landed.unpersist()
    return appended


def ingest_option_candles(store: Store, payloads: DataFrame, is_active: bool = True,
                          is_complete: bool = False, load_id: str | None = None) -> DataFrame:
    """Load expired options first, then those selected by the flags; quarantine rejects once.

    Returns the rows appended for the selected options. Rows of other expired
    options are stored but not returned.
    """
    load_id = load_id or new_id()
    quarantine(store, payloads, load_id)
    if not is_active:
        return load_options(store, payloads, False, is_complete, load_id)
    appended = load_expired_and_active(store, payloads, is_complete, load_id)
    selected = select_instruments(store.catalog(), is_active, is_complete).select("instrument_id")
    return appended.join(selected, "instrument_id", "left_semi").select(*appended.columns)


def option_load_cycle(store: Store, payloads: DataFrame, load_id: str | None = None) -> DataFrame:
    """One option load as the collector runs it, expired options first; all appended rows."""
    load_id = load_id or new_id()
    quarantine(store, payloads, load_id)
    return load_expired_and_active(store, payloads, False, load_id)


def ingest_index_candles(store: Store, payloads: DataFrame, interval: str = "1m",
                         load_id: str | None = None) -> DataFrame:
    """Load new closed index bars once, routed by calendar year; return the appended rows.

    The stored bars are scanned once, as a semi-join against the batch's keys.
    """
    validate_interval(interval)
    load_id = load_id or new_id()
    bars = closed_when_fetched(pl.decode_index_candles(payloads, with_position=True), interval) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    stored = partial(store.keys_touching, "index_candles", keys=INDEX_KEY, exclude_load=load_id,
                     bounds=_time_bounds(bars))
    rows = new_rows(bars, stored, INDEX_KEY, _INDEX_VALUES).select(
        index_data_id("exchange", "index_name", "timestamp").alias("data_id"), "index_name", "exchange", "timestamp",
        "open", "high", "low", "close", "payload_id", F.year("timestamp").alias("year"))
    written = store.append("index_candles", rows, load_id, ["year"])
    store.append_log("load_reports", _counts(bars, written, "index_candles"), load_id)
    store.record_watermarks("index_candles", written, load_id)
    bars.unpersist()
    return written.select(*INDEX_CANDLE_NAMES, F.col("year").cast("int"))


def _walk_pages(pages: pd.DataFrame) -> pd.DataFrame:
    """Responses that move one series' watermark, with the round and the watermark they start from.

    ``pages`` has one row per response: its start (epoch ms), the last closed
    bar and the stored watermark (epoch microseconds).
    """
    by_start = {start: own for start, own in pages.groupby("start_time")}
    watermark, number, steps = int(pages.watermark.iloc[0]), 0, []
    while True:
        start = watermark // 1000
        found = [by_start[at] for at in (start, start + MINUTE_MICROS // 1000) if at in by_start]
        reached = max((int(own["last"].max()) for own in found), default=watermark)
        if reached <= watermark:
            return pd.DataFrame(steps, columns=["payload_id", "round", "after"]).astype("int64")
        number += 1
        steps += [(payload_id, number, watermark) for own in found for payload_id in own.payload_id]
        watermark = reached


def index_backfill_until_current(store: Store, payloads: DataFrame, load_id: str | None = None) -> DataFrame:
    """Page forward from each series' watermark through landed responses until none advances.

    A round takes, per series, the responses requested from the watermark or
    one minute after it, appends their closed bars later than the watermark
    and moves the watermark to the latest of them. The rounds are worked out
    from one small row per response; the bars are joined, checked against the
    stored keys and written once.
    """
    load_id = load_id or new_id()
    marks = store.watermarks("index_candles", exclude_load=load_id)
    bars = closed_when_fetched(pl.decode_index_candles(payloads, with_position=True)) \
        .withColumn("start_time", F.col("start_time").try_cast("bigint")).persist(StorageLevel.MEMORY_AND_DISK)
    series = ["exchange", "index_name"]
    pages = bars.where(F.col("start_time").isNotNull()).groupBy(*series, "payload_id", "start_time") \
        .agg(F.max(F.unix_micros("timestamp")).alias("last")) \
        .join(marks.select(*series, F.unix_micros("max_timestamp").alias("watermark")), series)
    steps = pages.groupBy(*series).applyInPandas(_walk_pages, "payload_id long, round long, after long")
    advancing = bars.join(steps, "payload_id").where(F.unix_micros("timestamp") > F.col("after"))
    stored = partial(store.keys_touching, "index_candles", keys=INDEX_KEY, exclude_load=load_id)
    fresh = new_rows(advancing, stored, INDEX_KEY, [*_INDEX_VALUES, "round"])
    staged_path = store.path(f"_staging/backfill-{load_id}")
    fresh.select(index_data_id("exchange", "index_name", "timestamp").alias("data_id"), "index_name", "exchange",
                 "timestamp", "open", "high", "low", "close", F.col("round").cast("int")).write.parquet(staged_path)
    bars.unpersist()
    rows = store.spark.read.parquet(staged_path)
    store.write_load("index_candles", rows.drop("round").withColumn("year", F.year("timestamp")), load_id, ["year"])
    store.record_watermarks("index_candles", rows, load_id)
    return rows


def write_index_by_year(index_bars: DataFrame, target: str) -> DataFrame:
    """Write de-duplicated index bars into one partition per calendar year; return them as stored.

    ``target`` must not exist yet: the job creates the table and never
    replaces data it did not write.
    """
    rows = dedupe_index_bars(index_bars).withColumn("year", F.year("timestamp"))
    rows.hint("rebalance", "year").sortWithinPartitions("timestamp") \
        .write.mode("errorifexists").partitionBy("year").parquet(target)
    back = index_bars.sparkSession.read.parquet(target)
    return back.select(*INDEX_CANDLE_NAMES, F.col("year").cast("int"))
