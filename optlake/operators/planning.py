"""What to fetch next: watermarks, load windows, the work list and request pages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optlake.functions.columns import shift_minutes, timestamp_of
from optlake.functions.intervals import interval_micros
from optlake.operators.catalog import last_bars, select_instruments
from optlake.operators.ranking import consecutive_rank


def _last(candles: DataFrame | None, watermarks: DataFrame | None) -> DataFrame:
    return watermarks if watermarks is not None else last_bars(candles)


def instrument_watermarks(catalog: DataFrame, candles: DataFrame | None, is_active: bool = True,
                          is_complete: bool = False, watermarks: DataFrame | None = None) -> DataFrame:
    """Last stored bar per selected instrument that has bars (inner join).

    ``watermarks`` (``instrument_id``, ``max_timestamp``), when given, replaces
    the scan of ``candles``.
    """
    sel = select_instruments(catalog, is_active, is_complete)
    joined = sel.join(_last(candles, watermarks), "instrument_id")
    return joined.select("instrument_name", "instrument_id", F.lit(is_active).alias("is_active"),
                         "creation_timestamp", "expiration_timestamp", "max_timestamp")


def option_fetch_plan(catalog: DataFrame, candles: DataFrame | None, is_active: bool = True,
                      is_complete: bool = False, watermarks: DataFrame | None = None) -> DataFrame:
    """Window of bars still to load per selected option, both bounds inclusive.

    From one minute after the last stored bar (or from creation when nothing
    is stored) to expiry; windows that would start after they end are dropped.
    ``watermarks`` (``instrument_id``, ``max_timestamp``), when given, replaces
    the scan of ``candles``.
    """
    sel = select_instruments(catalog, is_active, is_complete)
    joined = sel.join(_last(candles, watermarks), "instrument_id", "left")
    start = F.coalesce(shift_minutes(F.col("max_timestamp"), 1), F.col("creation_timestamp"))
    plan = joined.select("instrument_id", "instrument_name", start.alias("start_timestamp"),
                         F.col("expiration_timestamp").alias("end_timestamp"))
    return plan.where(F.col("start_timestamp") <= F.col("end_timestamp"))


def lifetime_windows(catalog: DataFrame, is_active: bool) -> DataFrame:
    """Window from creation to expiry per option with this activity flag, both bounds inclusive.

    For loads that take bars in any landing order: complete options count too,
    since bars may land after the one that reached expiry. An unknown creation
    time leaves the start open.
    """
    terms = catalog.where(F.col("is_active") == F.lit(is_active)).groupBy("instrument_id").agg(
        F.min(F.struct("instrument_name", "creation_timestamp", "expiration_timestamp")).alias("t"))
    start = F.coalesce("t.creation_timestamp", F.timestamp_micros(F.lit(0)))
    return terms.select("instrument_id", "t.instrument_name", start.alias("start_timestamp"),
                        F.col("t.expiration_timestamp").alias("end_timestamp"))


def fetch_work_order(catalog: DataFrame, candles: DataFrame, is_active: bool = True,
                     is_complete: bool = False) -> DataFrame:
    """The watermarks as a ranked work list: latest expiry first, NULL expiry before all."""
    wm = instrument_watermarks(catalog, candles, is_active, is_complete)
    ranked = consecutive_rank(wm, [F.col("expiration_timestamp").desc_nulls_first(),
                                   F.col("instrument_id").asc()], name="work_rank")
    return ranked.select("work_rank", "instrument_id", "instrument_name", "expiration_timestamp",
                         "max_timestamp")


def candles_in_windows(bars: DataFrame, plan: DataFrame) -> DataFrame:
    """Decoded bars inside their instrument's planned window (bounds inclusive)."""
    windows = plan.select("instrument_id", "start_timestamp", "end_timestamp")
    joined = bars.join(windows, "instrument_id")
    inside = joined.where(F.col("timestamp").between(F.col("start_timestamp"), F.col("end_timestamp")))
    return inside.select(*bars.columns)


def index_watermarks(index_bars: DataFrame, year: int | None = None) -> DataFrame:
    """Last stored bar per exchange and symbol, optionally within one UTC year."""
    src = index_bars
    if year is not None:
        src = src.where(year_filter("timestamp", year))
    return src.groupBy("exchange", "index_name").agg(F.max("timestamp").alias("max_timestamp"))


def year_filter(col: str, year: int) -> Column:
    """``col`` within UTC calendar ``year``, as a range Parquet can skip row groups with."""
    return (F.col(col) >= timestamp_of(f"{year:04d}-01-01")) & (F.col(col) < timestamp_of(f"{year + 1:04d}-01-01"))


def pages(spans: DataFrame, first_col: str, count_col: str, width_us: int, page_size: int) -> DataFrame:
    """Cut runs of ``count`` consecutive bars starting at ``first`` into pages.

    One row per page with ``page_no`` from 1, ``page_start``/``page_end`` (bar
    opens, inclusive) and ``bars``; the last page of a run is shorter.
    """
    if page_size < 1:
        raise ValueError("page_size must be positive")
    n_pages = F.ceil(F.col(count_col) / F.lit(page_size)).cast("int")
    exploded = spans.where(F.col(count_col) > 0).withColumn("page_no", F.explode(F.sequence(F.lit(1), n_pages)))
    first_us = F.unix_micros(F.col(first_col))
    offset = (F.col("page_no") - 1).cast("bigint") * F.lit(page_size).cast("bigint")
    bars = F.least(F.lit(page_size), F.col(count_col) - offset)
    start_us = first_us + offset * F.lit(width_us).cast("bigint")
    return exploded.withColumn("bars", bars.cast("int")) \
        .withColumn("page_start", F.timestamp_micros(start_us)) \
        .withColumn("page_end", F.timestamp_micros(start_us + (F.col("bars") - 1).cast("bigint") * F.lit(width_us).cast("bigint")))


def index_fetch_plan(index_bars: DataFrame, end: datetime | str, interval: str = "1m",
                     page_size: int = 500) -> DataFrame:
    """Request pages covering every closed bar from each series' watermark to ``end``.

    Bars open at ``last + k * interval`` for k = 1, 2, ... while
    ``open + interval <= end``; they are cut into pages of ``page_size``.
    """
    width = interval_micros(interval)
    wm = index_watermarks(index_bars)
    last_us = F.unix_micros("max_timestamp")
    end_us = F.unix_micros(timestamp_of(end))
    count = F.floor((end_us - last_us) / F.lit(width)) - F.lit(1)
    spans = wm.select("exchange", "index_name",
                      F.timestamp_micros(last_us + F.lit(width)).alias("first_open"),
                      count.cast("bigint").alias("n_bars"))
    out = pages(spans, "first_open", "n_bars", width, page_size)
    return out.select("exchange", "index_name", "page_no", "page_start", "page_end", "bars")
