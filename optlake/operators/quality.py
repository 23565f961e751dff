"""Audits of the stored minute series: gaps, coverage, completeness and sanity.

Index series are (exchange, index_name). Repeated bars are collapsed first
with a hash aggregate (combined map-side, so even a bar stored millions of
times costs one row after the first stage), and windows are partitioned by
series *and* calendar year, so one task holds at most the distinct minutes
of one series-year (527,040).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optlake.functions.columns import MINUTE_MICROS, year_end_minute, year_start
from optlake.operators.planning import pages, year_filter

SERIES = ["exchange", "index_name"]


def _minutes(us: Column) -> Column:
    return (us / F.lit(MINUTE_MICROS)).cast("bigint")


def _with_year(index_bars: DataFrame, year: int | None) -> DataFrame:
    src = index_bars.select(*SERIES, "timestamp")
    if year is not None:
        src = src.where(year_filter("timestamp", year))
    return src.withColumn("year", F.year("timestamp"))


def index_gaps(index_bars: DataFrame, year: int | None = None) -> DataFrame:
    """Closed ranges of missing minutes between consecutive bars inside each series-year."""
    src = _with_year(index_bars, year).distinct()
    w = Window.partitionBy(*SERIES, "year").orderBy("timestamp")
    prev = src.withColumn("prev", F.lag("timestamp").over(w))
    gap_us = F.unix_micros("timestamp") - F.unix_micros("prev")
    gaps = prev.where(F.col("prev").isNotNull() & (gap_us > F.lit(MINUTE_MICROS)))
    return gaps.select(
        *SERIES,
        F.timestamp_micros(F.unix_micros("prev") + F.lit(MINUTE_MICROS)).alias("gap_start"),
        F.timestamp_micros(F.unix_micros("timestamp") - F.lit(MINUTE_MICROS)).alias("gap_end"),
        (_minutes(gap_us) - F.lit(1)).alias("minutes"))


def _year_bounds(index_bars: DataFrame, year: int | None) -> DataFrame:
    return (_with_year(index_bars, year).groupBy(*SERIES, "year")
            .agg(F.min("timestamp").alias("first_bar"), F.max("timestamp").alias("last_bar"),
                 F.count_distinct("timestamp").alias("bars")))


def leading_gaps(index_bars: DataFrame, year: int | None = None) -> DataFrame:
    """Missing minutes from 1 January 00:00 up to each series' first bar of the year."""
    b = _year_bounds(index_bars, year)
    start = year_start("year")
    lead_us = F.unix_micros("first_bar") - F.unix_micros(start)
    return (b.where(F.col("first_bar") > start)
            .select(*SERIES, "year", start.alias("gap_start"),
                    F.timestamp_micros(F.unix_micros("first_bar") - F.lit(MINUTE_MICROS)).alias("gap_end"),
                    _minutes(lead_us).alias("minutes")))


def missing_minutes(index_bars: DataFrame) -> DataFrame:
    """Per series and year: distinct bars, minutes in holes and minutes before the first bar."""
    src = _with_year(index_bars, None).distinct().withColumn("_us", F.unix_micros("timestamp"))
    step = F.col("_us") - F.lag("_us").over(Window.partitionBy(*SERIES, "year").orderBy("timestamp"))
    hole = F.when(step > F.lit(MINUTE_MICROS), _minutes(step) - F.lit(1)).otherwise(F.lit(0))
    lead = F.min("_us") - F.unix_micros(year_start("year"))
    return (src.withColumn("_hole", hole).groupBy(*SERIES, "year")
            .agg(F.count(F.lit(1)).alias("bars"), F.sum("_hole").alias("gap_minutes"),
                 _minutes(lead).alias("leading_minutes")))


def index_daily_coverage(index_bars: DataFrame) -> DataFrame:
    """Per series and UTC day from its first to last bar: stored and missing minutes."""
    daily = (index_bars.select(*SERIES, "timestamp").withColumn("day", F.to_date("timestamp"))
             .groupBy(*SERIES, "day").agg(F.count_distinct("timestamp").alias("bars")))
    span = daily.groupBy(*SERIES).agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    spine = span.select(*SERIES, F.explode(F.sequence("d0", "d1")).alias("day"))
    out = spine.join(daily, [*SERIES, "day"], "left")
    bars = F.coalesce("bars", F.lit(0)).cast("int")
    return out.select(*SERIES, "day", bars.alias("bars"), (F.lit(1440) - bars).alias("missing"))


def first_incomplete_year(index_bars: DataFrame, start_year: int = 2023,
                          as_of: datetime | str = "2024-04-01 00:00:00") -> DataFrame:
    """First year from ``start_year`` whose last bar is not 31 December 23:59, per series.

    Holes inside a year do not count; a year without bars is incomplete with
    a NULL ``last_bar``. Series complete in every checked year have no row.
    """
    as_of_col = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)
    yearly = (index_bars.select(*SERIES, "timestamp").where(F.col("timestamp") >= year_start(start_year))
              .groupBy(*SERIES, F.year("timestamp").alias("year"))
              .agg(F.max("timestamp").alias("last_bar")))
    series = index_bars.select(*SERIES).distinct()
    last_year = F.year(as_of_col)
    # An as-of year before start_year checks no year (sequence would count down).
    years = F.when(last_year >= start_year, F.sequence(F.lit(start_year), last_year)) \
        .otherwise(F.array().cast("array<int>"))
    spine = series.select(*SERIES, F.explode(years).alias("year"))
    checked = spine.join(yearly, [*SERIES, "year"], "left")
    incomplete = checked.where(F.col("last_bar").isNull() | (F.col("last_bar") != year_end_minute("year")))
    first = incomplete.groupBy(*SERIES).agg(F.min(F.struct("year", "last_bar")).alias("f"))
    return first.select(*SERIES, "f.year", "f.last_bar")


def gap_backfill_plan(index_bars: DataFrame, page_size: int = 500) -> DataFrame:
    """Request pages that refetch every missing minute of the gap and leading-gap reports."""
    gaps = index_gaps(index_bars).select(*SERIES, "gap_start", "minutes")
    lead = leading_gaps(index_bars).select(*SERIES, "gap_start", "minutes")
    out = pages(gaps.unionByName(lead), "gap_start", "minutes", MINUTE_MICROS, page_size)
    return out.select(*SERIES, "page_start", "page_end", "bars")


def distinct_years(index_bars: DataFrame) -> DataFrame:
    """Calendar years per series with row and distinct-bar counts, as used to route writes."""
    return (index_bars.groupBy(*SERIES, F.year("timestamp").alias("year"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("timestamp").alias("bars")))


def index_slice(index_bars: DataFrame, index_name: str = "BTCUSDT", year: int = 2024,
                exchange: str | None = None) -> DataFrame:
    """One symbol's stored bars for one UTC year (filters reach the Parquet scan)."""
    cond = (F.col("index_name") == index_name) & year_filter("timestamp", year)
    if exchange is not None:
        cond = cond & (F.col("exchange") == exchange)
    return index_bars.where(cond)


def bar_duplicate_audit(option_bars: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Series holding a repeated bar key: rows, keys, exact repeats and conflicting keys."""
    def audit(df: DataFrame, source: str, series: Column) -> DataFrame:
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = (copies.withColumn("series", series)
                   .groupBy("series", "timestamp")
                   .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants")))
        per_series = per_key.groupBy("series").agg(
            F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("keys"),
            (F.sum("_rows") - F.sum("_variants")).alias("exact_repeats"),
            F.count_if(F.col("_variants") > 1).alias("conflicting_keys"),
            F.max("_rows").alias("_max_rows"))
        return per_series.where(F.col("_max_rows") > 1).select(
            F.lit(source).alias("source"), "series", F.col("rows").cast("bigint"), "keys",
            F.col("exact_repeats").cast("bigint"), "conflicting_keys")
    opt = audit(option_bars, "option", F.col("instrument_id"))
    idx = audit(index_bars, "index", F.concat_ws("/", "exchange", "index_name"))
    return opt.unionByName(idx)


def _price_bad(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(c) | (F.col(c) <= 0)


def bar_sanity_audit(option_bars: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Stored rows breaking price sanity, with the first failing rule as ``reason``."""
    def audit(df: DataFrame, source: str, series: str, has_volume: bool) -> DataFrame:
        price = _price_bad("open") | _price_bad("high") | _price_bad("low") | _price_bad("close")
        rng = (F.col("high") < F.greatest("open", "close")) | (F.col("low") > F.least("open", "close"))
        off_minute = (F.unix_micros("timestamp") % F.lit(MINUTE_MICROS)) != 0
        reason = F.when(price, "price").when(rng, "range")
        if has_volume:
            reason = reason.when(F.col("volume").isNull() | (F.col("volume") < 0), "volume")
        reason = reason.when(off_minute, "minute")
        return (df.select(F.lit(source).alias("source"), F.col(series).alias("series"), "timestamp",
                          reason.alias("reason"))
                .where(F.col("reason").isNotNull()))
    return audit(option_bars, "option", "instrument_id", True).unionByName(
        audit(index_bars, "index", "index_name", False))


# ---------------------------------------------------------------- outages across series

DAY_MINUTES = 1440


def _holes(index_bars: DataFrame) -> DataFrame:
    """Rows (exchange, index_name, first, last): runs of minutes without a bar between a series' bars, cut at midnight.

    A day's bars fit into one task; a second step over one row per day finds the holes across midnight.
    """
    minute = F.floor(F.unix_micros("timestamp") / F.lit(MINUTE_MICROS))
    day = F.floor(F.col("minute") / F.lit(DAY_MINUTES))
    covered = index_bars.select(*SERIES, minute.alias("minute")).distinct().withColumn("day", day)
    within = covered.withColumn("before", F.lag("minute").over(Window.partitionBy(*SERIES, "day").orderBy("minute")))
    days = covered.groupBy(*SERIES, "day").agg(F.min("minute").alias("minute"), F.max("minute").alias("latest"))
    across = days.withColumn("before", F.lag("latest").over(Window.partitionBy(*SERIES).orderBy("day")))
    holes = within.select(*SERIES, "before", "minute").unionByName(across.select(*SERIES, "before", "minute")) \
        .where(F.col("minute") > F.col("before") + 1).select(*SERIES, (F.col("before") + 1).alias("start"), (F.col("minute") - 1).alias("end"))
    midnight = F.col("day") * DAY_MINUTES
    days_of = F.sequence(F.floor(F.col("start") / DAY_MINUTES), F.floor(F.col("end") / DAY_MINUTES))
    return holes.withColumn("day", F.explode(days_of)).select(
        *SERIES, "day", F.greatest("start", midnight).alias("first"), F.least("end", midnight + (DAY_MINUTES - 1)).alias("last"))


def common_outages(index_bars: DataFrame, min_series: int = 2) -> DataFrame:
    """Longest spans of minutes in each of which at least ``min_series`` series of an exchange lack a bar.

    Holes begin and end at few minutes; a sweep over these counts, day by day, how many
    series lack each minute. A series lacks nothing before its first and after its last bar.
    """
    holes = _holes(index_bars)
    ends = F.explode(F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("step")),
                             F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("step"))))
    steps = holes.select("exchange", "day", ends.alias("end")).groupBy("exchange", "day", "end.at").agg(F.sum("end.step").alias("step"))
    of_day = Window.partitionBy("exchange", "day").orderBy("at")
    counted = steps.select("exchange", "day", F.col("at").alias("first"), (F.lead("at").over(of_day) - 1).alias("last"),
                           F.sum("step").over(of_day).alias("lacking")).where(F.col("lacking") >= min_series)
    in_order = Window.partitionBy("exchange").orderBy("first")
    starts = F.coalesce(F.col("first") > F.lag("last").over(in_order) + 1, F.lit(True))
    spans = counted.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_order))
    lacking = spans.join(holes.select("exchange", "day", "index_name", F.col("first").alias("from"), F.col("last").alias("to")), ["exchange", "day"]) \
        .where((F.col("from") <= F.col("last")) & (F.col("to") >= F.col("first")))
    runs = lacking.groupBy("exchange", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("lacking").alias("most"),
                                                  F.array_sort(F.collect_set("index_name")).alias("index_names"))
    at = [F.timestamp_micros(F.col(name) * F.lit(MINUTE_MICROS)).alias(alias) for name, alias in (("first", "outage_start"), ("last", "outage_end"))]
    return runs.select("exchange", *at, (F.col("last") - F.col("first") + 1).alias("minutes"), F.col("most").cast("int").alias("most_series"), "index_names")
