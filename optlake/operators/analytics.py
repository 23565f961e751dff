"""Point-in-time views and reports over the stored bars.

Latest-row lookups are aggregates (partial aggregation, no window). The
as-of index price lookup avoids both a range join and a per-series window:
bars are grouped into one sorted array per (price index, UTC hour) —
bounded by the minutes of an hour per exchange — and each lookup is an
equi-join on its hour plus an array search; lookups that find nothing later
in that hour take the first bar of the next hour with bars from a small
per-hour table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optlake.functions.columns import (
    index_price_index,
    maturity_hours,
    ohlc4,
    option_price_index,
    timestamp_of,
    volatility_fraction,
)
from optlake.functions.intervals import bucket_start, validate_interval
from optlake.functions.ordering import best_by
from optlake.operators.candles import dedupe_index_bars, dedupe_option_bars
from optlake.sources import payloads as pl
from optlake.sources.schemas import OPTION_BAR_PRIORITY


# ---------------------------------------------------------------- latest values

def latest_option_bar(candles: DataFrame, as_of: datetime | str) -> DataFrame:
    """Latest stored bar at or before ``as_of`` per instrument id.

    Copies of one bar resolve to the greatest volume, close, high, open, then
    least low; the least name among them is reported. Two phases keep the
    big scan on hash aggregation: the latest time per instrument first, then
    the priority pick among the few rows at that time.
    """
    src = candles.where(F.col("timestamp") <= timestamp_of(as_of))
    latest = src.groupBy("instrument_id").agg(F.max("timestamp").alias("_latest"))
    at_latest = src.join(latest, (src["instrument_id"] == latest["instrument_id"])
                         & (src["timestamp"] == latest["_latest"]), "left_semi")
    priority = [*OPTION_BAR_PRIORITY, ("instrument_name", "asc")]
    best = best_by(at_latest, ["instrument_id", "timestamp"], priority)
    return best.select("instrument_id", "instrument_name", "timestamp", "open", "high", "low", "close", "volume")


def latest_quotes(payloads: DataFrame, as_of: datetime | str) -> DataFrame:
    """Latest index quote per price index fetched at or before ``as_of``."""
    q = pl.index_quotes(payloads).where(F.col("fetched_at") <= timestamp_of(as_of))
    best = best_by(q, ["price_index"], [("fetched_at", "desc"), ("payload_id", "desc")], ["index_price"])
    return best.select("price_index", "index_price")


def volatility_history(payloads: DataFrame) -> DataFrame:
    """Hourly volatility (percent) per currency; the latest fetch wins a repeated reading."""
    readings = pl.volatility_readings(payloads).where(F.col("currency").isNotNull())
    best = best_by(readings, ["currency", "timestamp"], [("fetched_at", "desc"), ("payload_id", "desc")],
                   ["volatility"])
    return best.select("currency", "timestamp", "volatility")


def option_snapshot(catalog: DataFrame, candles: DataFrame, payloads: DataFrame,
                    as_of: datetime | str) -> DataFrame:
    """Per option with a bar at or before ``as_of``: terms, last bar, underlying price and volatility."""
    bar = latest_option_bar(candles, as_of).drop("instrument_name")
    terms = (catalog.groupBy("instrument_id")
             .agg(F.min(F.struct("instrument_name", "option_type", "expiration_timestamp", "strike",
                                 "base_currency")).alias("t"))
             .select("instrument_id", "t.*"))
    quotes = latest_quotes(payloads, as_of).select(F.col("price_index").alias("underlying_market"),
                                                  F.col("index_price").alias("underlying_price"))
    vol = volatility_history(payloads).where(F.col("timestamp") <= timestamp_of(as_of))
    vol = best_by(vol, ["currency"], [("timestamp", "desc")], ["volatility"]) \
        .select(F.col("currency").alias("base_currency"), "volatility")
    snap = (terms.join(bar, "instrument_id")
            .withColumn("underlying_market", option_price_index("instrument_name"))
            .join(quotes, "underlying_market", "left")
            .join(vol, "base_currency", "left"))
    return snap.select(
        "instrument_id", "instrument_name", "option_type", "underlying_market", "expiration_timestamp",
        "timestamp", "strike", volatility_fraction("volatility").alias("implied_volatility"),
        "underlying_price", "open", "high", "low", "close", "volume",
        maturity_hours("expiration_timestamp", "timestamp").alias("maturity"))


# ---------------------------------------------------------------- as-of index price

def index_price_at(lookups: DataFrame, index_bars: DataFrame, payloads: DataFrame,
                   as_of: datetime | str) -> DataFrame:
    """Index price at each lookup time.

    Lookups newer than one hour before ``as_of`` (or in the future) take the
    latest quote fetched by ``as_of``; older ones take the average price of
    the first stored bar at or after ``lookup_time - 60 s`` (and not after
    ``as_of``) among bars whose symbol maps to the price index.
    Every lookup is resolved in one pass of left joins: its own hour's bar
    array, the first bar of the next hour with bars, and the latest quote.
    """
    as_of_c = timestamp_of(as_of)
    in_scope = index_bars.where(F.col("timestamp") <= as_of_c)
    bars = (dedupe_index_bars(in_scope, carry=())
            .select(index_price_index("index_name").alias("price_index"), "timestamp", "exchange",
                    "index_name", ohlc4("open", "high", "low", "close").alias("price"))
            .withColumn("hour", F.date_trunc("hour", "timestamp")))
    entry = F.struct("timestamp", "exchange", "index_name", "price")
    per_hour = (bars.groupBy("price_index", "hour").agg(F.array_sort(F.collect_list(entry)).alias("hour_bars"))
                .withColumn("first_bar", F.col("hour_bars")[0]))
    # Copies share their timestamp, so the span needs no de-duplication: a two-column hash aggregate.
    span = (in_scope.groupBy(index_price_index("index_name").alias("price_index"))
            .agg(F.date_trunc("hour", F.min("timestamp")).alias("h0"),
                 F.date_trunc("hour", F.max("timestamp")).alias("h1")))
    spine = (span.select("price_index", F.explode(F.sequence("h0", "h1", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
             .join(per_hour.select("price_index", "hour", "first_bar"), ["price_index", "hour"], "left"))
    # Hours in descending order: the running last non-null is the first bar of the first hour >= this one.
    w = Window.partitionBy("price_index").orderBy(F.col("hour").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_first = spine.select("price_index", F.col("hour").alias("target_hour"),
                              F.last("first_bar", ignorenulls=True).over(w).alias("next_bar"))

    quotes = latest_quotes(payloads, as_of).withColumnRenamed("index_price", "quote_price")
    recent = F.col("lookup_time") > (as_of_c - F.expr("INTERVAL 1 HOUR"))
    source = F.when(F.col("lookup_time").isNull(), F.lit(None).cast("string")) \
        .when(recent, "quote").otherwise("bar")
    since = F.col("lookup_time") - F.expr("INTERVAL 60 SECONDS")
    lk = (lookups.select("lookup_id", "price_index", "lookup_time").withColumn("source", source)
          .withColumn("since", F.when(F.col("source") == "bar", since))
          .withColumn("hour", F.date_trunc("hour", "since")))
    resolved = (lk.join(per_hour.select("price_index", "hour", "hour_bars"), ["price_index", "hour"], "left")
                .join(span, "price_index", "left")
                .withColumn("target_hour", F.greatest(F.col("hour") + F.expr("INTERVAL 1 HOUR"), F.col("h0")))
                .join(next_first, ["price_index", "target_hour"], "left")
                .join(quotes, "price_index", "left"))
    same_hour = F.get(F.filter("hour_bars", lambda b: b["timestamp"] >= F.col("since")), 0)
    bar_price = F.coalesce(same_hour["price"], F.col("next_bar.price"))
    price = F.when(F.col("source") == "quote", F.col("quote_price")).when(F.col("source") == "bar", bar_price)
    return resolved.select("lookup_id", "price_index", "lookup_time", price.alias("price"), "source")


# ---------------------------------------------------------------- resampling

def resample_bars(bars: DataFrame, keys: list[str], interval: str, time_col: str = "timestamp",
                  with_volume: bool = True) -> DataFrame:
    """Aggregate bars (one per key and time) into coarser candles.

    Open of the earliest bar, greatest high, least low, close of the latest
    bar, summed volume and the number of bars (input ``bars`` counts are
    summed, so candles can be resampled again). Buckets without bars have no row.
    """
    validate_interval(interval, allow_seconds=False)
    src = bars.withColumn("bucket_start", bucket_start(F.col(time_col), interval))
    count = F.sum("bars") if "bars" in bars.columns else F.count(F.lit(1))
    aggs = [F.min(F.struct(time_col, "open")).alias("_first"), F.max("high").alias("high"),
            F.min("low").alias("low"), F.max(F.struct(time_col, "close")).alias("_last")]
    if with_volume:
        aggs.append(F.sum("volume").alias("volume"))
    aggs.append(count.cast("bigint").alias("bars"))
    out = src.groupBy(*keys, "bucket_start").agg(*aggs)
    cols = [*keys, "bucket_start", F.col("_first.open").alias("open"), "high", "low",
            F.col("_last.close").alias("close")]
    if with_volume:
        cols.append("volume")
    return out.select(*cols, "bars")


def resample_option_candles(candles: DataFrame, interval: str = "5m") -> DataFrame:
    """Stored one-minute option bars as candles of ``interval`` per instrument."""
    validate_interval(interval, allow_seconds=False)
    return resample_bars(dedupe_option_bars(candles, carry=()), ["instrument_id"], interval)


def resample_index_candles(index_bars: DataFrame, interval: str = "1h") -> DataFrame:
    """Stored one-minute index bars as candles of ``interval`` per exchange and symbol."""
    validate_interval(interval, allow_seconds=False)
    return resample_bars(dedupe_index_bars(index_bars, carry=()), ["exchange", "index_name"], interval,
                         with_volume=False)


# ---------------------------------------------------------------- activity and skew

def top_option_series(candles: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` instruments with the most distinct bars, with their share of all bars."""
    per_id = candles.groupBy("instrument_id").agg(F.count_distinct("timestamp").alias("bars"))
    total = per_id.select(F.sum("bars")).scalar()
    top = per_id.orderBy(F.col("bars").desc(), F.col("instrument_id").asc()).limit(k)
    w = Window.orderBy(F.col("bars").desc(), F.col("instrument_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "instrument_id", "bars",
                      (F.col("bars") / total).alias("share"))


def underlying_activity(candles: DataFrame) -> DataFrame:
    """Instruments, rows and distinct bars per underlying, with each underlying's share of rows."""
    tagged = candles.select(option_price_index("instrument_name").alias("price_index"),
                            "instrument_id", "timestamp")
    per_bar = tagged.groupBy("price_index", "instrument_id", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_bar.groupBy("price_index", "instrument_id").agg(F.sum("n").alias("rows"),
                                                                 F.count(F.lit(1)).alias("bars"))
    per_pi = per_id.groupBy("price_index").agg(F.count(F.lit(1)).alias("instruments"),
                                               F.sum("rows").alias("rows"), F.sum("bars").alias("bars"))
    total = candles.select(F.count(F.lit(1))).scalar()
    return per_pi.select("price_index", F.col("instruments").cast("bigint"), F.col("rows").cast("bigint"),
                         F.col("bars").cast("bigint"), (F.col("rows") / total).alias("share"))


def approx_active_instruments_daily(candles: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct instruments with bars per UTC day.

    At ``rsd`` 0.005 a sketch holds 2^16 registers (about 48 KB per day and
    task), small counts are linear-counted almost exactly, and partial
    sketches merge before the shuffle, so a hot day costs no more than others.
    """
    return (candles.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.approx_count_distinct("instrument_id", rsd).alias("instruments")))


def approx_bar_range_quantiles(candles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50/90/99th percentiles of (high - low) / close per underlying."""
    bars = dedupe_option_bars(candles).where(F.col("close") > 0)
    valued = bars.select(option_price_index("instrument_name").alias("price_index"),
                         ((F.col("high") - F.col("low")) / F.col("close")).alias("v"))
    q = valued.groupBy("price_index").agg(
        F.count(F.lit(1)).alias("bars"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("price_index", "bars", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def option_bars_with_underlying(candles: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Each distinct option bar with the same-minute close of its underlying index."""
    opt = dedupe_option_bars(candles).select(
        "instrument_id", "timestamp", "close", option_price_index("instrument_name").alias("price_index"))
    idx = (dedupe_index_bars(index_bars, carry=())
           .groupBy(index_price_index("index_name").alias("price_index"), "timestamp")
           .agg(F.min(F.struct("exchange", "close")).alias("u"))
           .select("price_index", "timestamp", F.col("u.close").alias("underlying_close")))
    return opt.join(idx, ["price_index", "timestamp"], "left").select(
        "instrument_id", "timestamp", "close", "price_index", "underlying_close")


def index_quote_staleness(index_bars: DataFrame, payloads: DataFrame, as_of: datetime | str) -> DataFrame:
    """Age at ``as_of`` of the latest quote and of the latest stored bar, per price index.

    Point-in-time prices use the quote for the last hour and stored bars
    before that; a price index whose quote or bars are old answers lookups
    with stale prices. Price indexes with only quotes or only bars are kept.
    """
    as_of_c = timestamp_of(as_of)
    quotes = (pl.index_quotes(payloads).where(F.col("fetched_at") <= as_of_c)
              .groupBy("price_index").agg(F.max("fetched_at").alias("quote_fetched_at")))
    bars = (index_bars.where(F.col("timestamp") <= as_of_c)
            .groupBy(index_price_index("index_name").alias("price_index"))
            .agg(F.max("timestamp").alias("last_bar")))
    joined = quotes.join(bars, "price_index", "full")
    def age(col: str) -> Column:
        return ((F.unix_micros(as_of_c) - F.unix_micros(col)) / F.lit(1_000_000.0)).alias(f"{col}_age_seconds")
    return joined.select("price_index", "quote_fetched_at", age("quote_fetched_at"), "last_bar", age("last_bar"))
