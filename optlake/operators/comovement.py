"""Which of two index series moves first."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optlake.functions.columns import MINUTE_MICROS
from optlake.operators.volatility import minute_returns

BLOCK_MINUTES = 1440
PAIR = ["exchange_a", "index_name_a", "exchange_b", "index_name_b"]
SUMS = ["n", "a", "b", "aa", "bb", "ab"]


def index_lead_lag(index_bars: DataFrame, max_lag: int = 30, min_returns: int = 500) -> DataFrame:
    """Per pair of index series: the shift in minutes at which their returns correlate most, and how much.

    A positive ``lag`` means that the first series leads. A task holds the returns of one
    day, and of ``max_lag`` minutes around it, as a matrix of series and minutes; products
    of shifted matrices give the sums from which correlations follow, so no pair of bars is
    ever a row. Lags with fewer than ``min_returns`` common times, or without variation on
    either side, don't count.
    """
    lags = range(-max_lag, max_lag + 1)

    def block_sums(rows: pd.DataFrame) -> pd.DataFrame:
        names = rows[["exchange", "index_name"]].drop_duplicates().sort_values(["exchange", "index_name"], ignore_index=True)
        place = rows.merge(names.reset_index(), on=["exchange", "index_name"])["index"]
        at = rows.minute - rows.block.iloc[0] * BLOCK_MINUTES + max_lag
        returns, held = np.zeros((2, len(names), BLOCK_MINUTES + 2 * max_lag))
        returns[place, at], held[place, at] = rows.step, 1.0
        first, second = np.triu_indices(len(names), 1)
        own = slice(max_lag, max_lag + BLOCK_MINUTES)
        a, has_a = returns[:, own], held[:, own]
        out = []
        for lag in lags:
            moved = slice(max_lag + lag, max_lag + lag + BLOCK_MINUTES)
            b, has_b = returns[:, moved].T, held[:, moved].T
            sums = [has_a @ has_b, a @ has_b, has_a @ b, (a * a) @ has_b, has_a @ (b * b), a @ b]
            out.append(pd.DataFrame({"first": first, "second": second, "lag": lag} | {name: total[first, second] for name, total in zip(SUMS, sums)}))
        sums = pd.concat(out)
        sums = sums[sums.n > 0]
        for side, column in (("a", "first"), ("b", "second")):
            for name in ("exchange", "index_name"):
                sums[f"{name}_{side}"] = names[name].to_numpy()[sums[column]]
        return sums[[*PAIR, "lag", *SUMS]]

    minute = F.floor(F.col("us") / F.lit(MINUTE_MICROS))
    blocks = F.sequence(F.floor((F.col("minute") - max_lag) / BLOCK_MINUTES), F.floor((F.col("minute") + max_lag) / BLOCK_MINUTES))
    # Bars stored off the full minute only meet bars as far off.
    returns = minute_returns(index_bars).withColumn("minute", minute).withColumn("off", F.col("us") % F.lit(MINUTE_MICROS)) \
        .withColumn("block", F.explode(blocks))
    ddl = ", ".join(f"{name} string" for name in PAIR) + ", lag int, " + ", ".join(f"{name} double" for name in SUMS)
    sums = returns.select("exchange", "index_name", "minute", "off", "block", "step").groupBy("off", "block").applyInPandas(block_sums, ddl) \
        .groupBy(*PAIR, "lag").agg(*(F.sum(name).alias(name) for name in SUMS)).where(F.col("n") >= min_returns)
    spread = {side: F.col("n") * F.col(side * 2) - F.col(side) * F.col(side) for side in "ab"}
    varies = [spread[side] > 1e-12 * F.col("n") * F.col(side * 2) for side in "ab"]
    correlation = (F.col("n") * F.col("ab") - F.col("a") * F.col("b")) / F.sqrt(spread["a"]) / F.sqrt(spread["b"])
    best = F.max(F.struct("correlation", -F.abs("lag"), F.col("lag"), "n")).alias("best")
    return sums.where(varies[0] & varies[1]).withColumn("correlation", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))) \
        .groupBy(*PAIR).agg(best).select(*PAIR, "best.lag", "best.correlation", F.col("best.n").cast("long").alias("returns"))
