"""Volatility from stored bars: realised per index and day, implied per option."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from optlake.functions.columns import MINUTE_MICROS, maturity_hours, option_price_index, timestamp_of
from optlake.operators.analytics import latest_option_bar, latest_quotes
from optlake.operators.candles import dedupe_index_bars
from optlake.operators.catalog import one_copy

MINUTES_PER_YEAR = 525_600
HOURS_PER_YEAR = 8760


def minute_returns(index_bars: DataFrame) -> DataFrame:
    """Rows (exchange, index_name, us, step): the log return of every minute, at its bar's epoch microseconds.

    A minute counts if the minute before it is stored and both closes are
    finite and positive. Each close meets the previous minute's in one
    aggregate: a bar is sent to its own minute and to the next, so no series
    has to fit into one task.
    """
    bars = dedupe_index_bars(index_bars, carry=())
    usable = (F.col("close") > 0) & (F.col("close") < F.lit(math.inf))
    us = F.unix_micros("timestamp")
    sent = bars.where(usable).select("exchange", "index_name", F.explode(F.array(
        F.struct(us.alias("us"), F.col("close").alias("close"), F.lit(None).cast("double").alias("before")),
        F.struct((us + F.lit(MINUTE_MICROS)).alias("us"), F.lit(None).cast("double").alias("close"),
                 F.col("close").alias("before")))).alias("m"))
    pairs = sent.groupBy("exchange", "index_name", "m.us").agg(F.max("m.close").alias("close"), F.max("m.before").alias("before"))
    step = F.log(F.col("close")) - F.log(F.col("before"))
    return pairs.where(F.col("close").isNotNull() & F.col("before").isNotNull()).select("exchange", "index_name", "us", step.alias("step"))


def realized_volatility(index_bars: DataFrame) -> DataFrame:
    """Yearly volatility per index series and UTC day, from the returns of its minutes; the mean is not subtracted."""
    day = F.to_date(F.timestamp_micros("us")).alias("day")
    return minute_returns(index_bars).groupBy("exchange", "index_name", day).agg(
        F.count(F.lit(1)).alias("returns"), F.sqrt(F.avg(F.col("step") * F.col("step")) * F.lit(MINUTES_PER_YEAR)).alias("volatility"))


# A block spans so many half-lives: the greatest weight in it, 2 ** 500, leaves room for sums in a double.
BLOCK_HALF_LIVES = 500


def decayed_volatility(index_bars: DataFrame, half_life: float = 60.0) -> DataFrame:
    """Yearly volatility of each index at every minute with a return; a return loses half its weight in ``half_life`` minutes.

    Sums of weighted squares are taken within blocks of time, with weights that grow from
    the block's start, so blocks are worked on side by side. What two earlier blocks
    carry over is added; older returns weigh less than a double can hold.
    """
    width = BLOCK_HALF_LIVES * half_life * MINUTE_MICROS
    series = ["exchange", "index_name"]
    block = F.floor(F.col("us") / F.lit(width))
    weight = F.pow(F.lit(2.0), (F.col("us") - F.col("block") * F.lit(width)) / F.lit(half_life * MINUTE_MICROS))
    returns = minute_returns(index_bars).withColumn("block", block).withColumn("weight", weight) \
        .withColumn("square", F.col("weight") * F.col("step") * F.col("step"))
    before = Window.partitionBy(*series).orderBy("block")

    def carried(total: str):
        """What a total of earlier blocks is worth at this one's start."""
        return sum(F.coalesce(F.lag(total, back).over(before) * F.pow(F.lit(2.0), BLOCK_HALF_LIVES * (F.lag("block", back).over(before) - F.col("block"))),
                              F.lit(0.0)) for back in (1, 2))

    blocks = returns.groupBy(*series, "block").agg(F.sum("square").alias("squares"), F.sum("weight").alias("weights"))
    carries = blocks.select(*series, "block", carried("squares").alias("old_squares"), carried("weights").alias("old_weights"))
    so_far = Window.partitionBy(*series, "block").orderBy("us")
    mean = (F.col("old_squares") + F.sum("square").over(so_far)) / (F.col("old_weights") + F.sum("weight").over(so_far))
    return returns.join(carries, [*series, "block"]).select(
        *series, F.timestamp_micros("us").alias("timestamp"), F.sqrt(mean * F.lit(MINUTES_PER_YEAR)).alias("volatility"))


_erfc = np.vectorize(math.erfc, otypes=[float])


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * _erfc(-x / math.sqrt(2))


def black_price(forward: np.ndarray, strike: np.ndarray, deviation: np.ndarray, is_call: np.ndarray) -> np.ndarray:
    """Undiscounted European option price on a forward; ``deviation`` is volatility times the root of the years."""
    d1 = np.log(forward / strike) / deviation + deviation / 2
    sign = np.where(is_call, 1.0, -1.0)
    return sign * (forward * _normal_cdf(sign * d1) - strike * _normal_cdf(sign * (d1 - deviation)))


def implied_deviation(premium: np.ndarray, forward: np.ndarray, strike: np.ndarray, is_call: np.ndarray) -> np.ndarray:
    """The deviation at which ``black_price`` gives ``premium``, by bisection.

    The premium must lie strictly between intrinsic value and the forward
    (call) or strike (put). In-the-money options are solved through the
    out-of-the-money side, where the price keeps its digits.
    """
    intrinsic = np.maximum(np.where(is_call, forward - strike, strike - forward), 0)
    target, out_call = premium - intrinsic, forward <= strike
    low, high = np.zeros(len(premium)), np.full(len(premium), 80.0)
    for _ in range(80):
        middle = (low + high) / 2
        below = black_price(forward, strike, middle, out_call) < target
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return (low + high) / 2


@F.pandas_udf(DoubleType())
def _implied_volatility(premium: pd.Series, forward: pd.Series, strike: pd.Series, years: pd.Series,
                        is_call: pd.Series) -> pd.Series:
    p, f, k, t = (s.to_numpy(dtype=float) for s in (premium, forward, strike, years))
    call = is_call.to_numpy(dtype=bool)
    intrinsic = np.maximum(np.where(call, f - k, k - f), 0)
    fits = (f > 0) & (k > 0) & (t > 0) & (p > intrinsic) & (p < np.where(call, f, k)) & np.isfinite(f + k)
    out = np.full(len(p), np.nan)
    out[fits] = implied_deviation(p[fits], f[fits], k[fits], call[fits]) / np.sqrt(t[fits])
    return pd.Series(out)


def implied_volatility_surface(catalog: DataFrame, candles: DataFrame, payloads: DataFrame,
                               as_of: datetime | str) -> DataFrame:
    """Per option that expires after ``as_of``: the yearly volatility its last bar's close implies.

    Black's formula on the underlying's latest quote, without interest.
    Premiums of 'reversed' options are quoted in the coin and turned into
    dollars. Where no positive volatility fits, or an input is missing, the
    volatility is NULL and the option keeps its row. Of differing catalog
    copies the one with the latest expiry counts, then the greatest name,
    strike, option type and instrument type.
    """
    terms = one_copy(catalog).where(F.col("expiration_timestamp") > timestamp_of(as_of)) \
        .withColumn("underlying_market", option_price_index("instrument_name"))
    bars = latest_option_bar(candles, as_of).select("instrument_id", "timestamp", "close")
    quotes = latest_quotes(payloads, as_of).select(F.col("price_index").alias("underlying_market"),
                                                  F.col("index_price").alias("underlying_price"))
    live = terms.join(bars, "instrument_id").join(quotes, "underlying_market", "left")
    premium = F.when(F.col("instrument_type") == "reversed", F.col("close") * F.col("underlying_price")) \
        .otherwise(F.col("close"))
    years = maturity_hours("expiration_timestamp", "timestamp") / F.lit(HOURS_PER_YEAR)
    priced = live.withColumn("premium", premium)
    solved = _implied_volatility(F.when(F.col("option_type").isin("call", "put"), F.col("premium")), "underlying_price",
                                 "strike", years, F.coalesce(F.col("option_type") == "call", F.lit(False)))
    return priced.select("instrument_id", "instrument_name", "option_type", "underlying_market", "strike",
                         "expiration_timestamp", "timestamp", "underlying_price", "premium",
                         F.nullif(solved, F.lit(math.nan)).alias("implied_volatility"))


def implied_forwards(surface: DataFrame) -> DataFrame:
    """Forward price and discount per underlying and expiry, from calls and puts with equal strikes.

    By put-call parity, call minus put is discount times (forward minus strike); a line
    through these differences gives both numbers. They are NULL with fewer than two such
    strikes, or if the line doesn't fall. ``surface`` holds implied_volatility_surface rows.
    """
    market = ["underlying_market", "expiration_timestamp"]
    priced = surface.where(F.col("premium").isNotNull() & F.col("option_type").isin("call", "put"))
    strikes = priced.groupBy(*market, "strike").agg(*(F.avg(F.when(F.col("option_type") == kind, F.col("premium"))).alias(kind) for kind in ("call", "put")))
    parity = F.col("call") - F.col("put")
    lines = strikes.groupBy(*market).agg(F.count(parity).alias("pairs"), (-F.regr_slope(parity, F.col("strike"))).alias("slope"),
                                         F.regr_intercept(parity, F.col("strike")).alias("start"))
    falls = F.col("slope") > 0
    return lines.select(*market, "pairs", F.when(falls, F.col("start") / F.col("slope")).alias("forward"), F.when(falls, F.col("slope")).alias("discount"))
