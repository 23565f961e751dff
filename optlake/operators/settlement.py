"""What expired options paid, and how they looked on the way there."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optlake.functions.columns import HOUR_MICROS, MINUTE_MICROS, index_price_index, maturity_hours, option_price_index, timestamp_of
from optlake.functions.ordering import best_by
from optlake.operators.candles import dedupe_index_bars
from optlake.operators.catalog import one_copy
from optlake.sources.schemas import OPTION_BAR_PRIORITY

DELIVERY_MICROS = 30 * MINUTE_MICROS


def _underlying_bars(index_bars: DataFrame) -> DataFrame:
    """Index bars with a usable close, once each, with their price index and epoch microseconds."""
    usable = (F.col("close") > 0) & (F.col("close") < F.lit(math.inf))
    return dedupe_index_bars(index_bars, carry=()).where(usable).select(
        index_price_index("index_name").alias("price_index"), "exchange", "index_name", F.unix_micros("timestamp").alias("us"), "close")


def settle_expired_options(catalog: DataFrame, index_bars: DataFrame, as_of: datetime | str) -> DataFrame:
    """Delivery price and payoff of every option that expired by ``as_of``.

    The delivery price is the mean index close of the half hour before expiry. Options
    of one underlying and expiry share it, so bars meet one row for each such pair, and
    only within the two half-hour slots that its window touches.
    """
    options = one_copy(catalog).where(F.col("expiration_timestamp") <= timestamp_of(as_of)) \
        .withColumn("price_index", option_price_index("instrument_name"))
    expiry = F.unix_micros("expiration_timestamp")
    slot = F.floor(F.col("expiry") / DELIVERY_MICROS)
    deliveries = options.select("price_index", expiry.alias("expiry")).distinct().withColumn("slot", F.explode(F.array(slot - 1, slot)))
    bars = _underlying_bars(index_bars).withColumn("slot", F.floor(F.col("us") / DELIVERY_MICROS))
    prices = bars.join(deliveries, ["price_index", "slot"]).where((F.col("us") >= F.col("expiry") - DELIVERY_MICROS) & (F.col("us") < F.col("expiry"))) \
        .groupBy("price_index", "expiry").agg(F.count(F.lit(1)).alias("bars"), F.avg("close").alias("delivery_price"))
    gain = F.when(F.col("option_type") == "call", F.col("delivery_price") - F.col("strike")) \
        .when(F.col("option_type") == "put", F.col("strike") - F.col("delivery_price"))
    paid = F.when(gain > 0, gain).when(gain <= 0, 0.0) / F.when(F.col("instrument_type") == "reversed", F.col("delivery_price")).otherwise(1.0)
    return options.withColumn("expiry", expiry).join(prices, ["price_index", "expiry"], "left").select(
        "instrument_id", "instrument_name", "option_type", "strike", "expiration_timestamp",
        F.coalesce("bars", F.lit(0)).cast("long").alias("delivery_bars"), "delivery_price", paid.alias("payoff"))


def _until_next(rows: DataFrame, keys: list[str], end: Column) -> DataFrame:
    """Repeat each row for every hour from its own up to the next row of its keys, or to ``end``."""
    following = F.lead("hour").over(Window.partitionBy(*keys).orderBy("hour")) - 1
    last = F.least(F.coalesce(following, end), end)
    return rows.withColumn("last", last).where("last >= hour").withColumn("hour", F.explode(F.sequence("hour", "last"))).drop("last")


def option_backtest_table(catalog: DataFrame, candles: DataFrame, index_bars: DataFrame, as_of: datetime | str) -> DataFrame:
    """Every option at every whole hour of its life, as it was known then, with what it finally paid.

    A bar is known from the minute after its own. Per series only the last bar known by
    each hour is kept; it then stands for all hours until the next one. So neither a
    range join nor a window over raw bars is needed.
    """
    now = F.floor(F.unix_micros(timestamp_of(as_of)) / HOUR_MICROS)
    known = F.ceil((F.unix_micros("timestamp") + MINUTE_MICROS) / HOUR_MICROS)
    terms = one_copy(catalog).withColumn("price_index", option_price_index("instrument_name")) \
        .join(settle_expired_options(catalog, index_bars, as_of).select("instrument_id", "payoff"), "instrument_id", "left")
    latest = best_by(candles.withColumn("hour", known), ["instrument_id", "hour"], [("timestamp", "desc"), *OPTION_BAR_PRIORITY]) \
        .select("instrument_id", "hour", F.col("timestamp").alias("bar_timestamp"), "close")
    end = F.least(F.floor(F.unix_micros("expiration_timestamp") / HOUR_MICROS), now)
    options = _until_next(latest.join(terms, "instrument_id"), ["instrument_id"], end)
    underlying = _underlying_bars(index_bars).withColumn("timestamp", F.timestamp_micros("us")).withColumn("hour", known)
    underlying = best_by(underlying, ["price_index", "hour"], [("timestamp", "desc"), ("exchange", "asc"), ("index_name", "asc")], ["close"]) \
        .select("price_index", "hour", F.col("timestamp").alias("underlying_timestamp"), F.col("close").alias("underlying_close"))
    hour = F.timestamp_micros(F.col("hour") * HOUR_MICROS)
    return options.join(_until_next(underlying, ["price_index"], now), ["price_index", "hour"], "left").withColumn("hour", hour).select(
        "instrument_id", "hour", "option_type", "strike", "bar_timestamp", "close", "underlying_timestamp", "underlying_close",
        maturity_hours("expiration_timestamp", "hour").alias("maturity"), "payoff")
