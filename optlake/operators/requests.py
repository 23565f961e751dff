"""Exchange requests that fetch what the load plans find missing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optlake.functions.columns import to_epoch_ms
from optlake.operators.planning import index_fetch_plan, option_fetch_plan
from optlake.operators.quality import gap_backfill_plan

# The exchange whose index bars these requests reach.
INDEX_EXCHANGE = "binance"


def request_map(**entries: Column) -> Column:
    """A request's parameters as text by name."""
    return F.create_map(*(part for name, value in entries.items() for part in (F.lit(name), value.cast("string"))))


def candle_requests(catalog: DataFrame, option_candles: DataFrame, index_candles: DataFrame, payloads: DataFrame,
                    end: datetime | str) -> DataFrame:
    """One request per option window, index page up to ``end`` and index gap page, ready for ``fetch_payloads``.

    Options are incomplete ones, expired or active; an id with both flags gives
    only its expired window. New payload ids follow the greatest landed one.
    """
    expired = option_fetch_plan(catalog, option_candles, False, False)
    active = option_fetch_plan(catalog, option_candles, True, False)
    windows = expired.unionByName(active.join(expired.select("instrument_id"), "instrument_id", "left_anti").select(*expired.columns))
    options = windows.select(F.lit("option_candles").alias("endpoint"), request_map(
        instrument_name=F.col("instrument_name"), instrument_id=F.col("instrument_id"),
        start_timestamp=to_epoch_ms("start_timestamp", whole_seconds=True),
        end_timestamp=to_epoch_ms("end_timestamp", whole_seconds=True), resolution=F.lit("1")).alias("request"))
    columns = ["exchange", "index_name", "page_start"]
    pages = index_fetch_plan(index_candles, end).select(*columns).unionAll(gap_backfill_plan(index_candles).select(*columns))
    indexes = pages.where(F.col("exchange") == INDEX_EXCHANGE).select(F.lit("index_candles").alias("endpoint"), request_map(
        symbol=F.col("index_name"), interval=F.lit("1m"), startTime=to_epoch_ms("page_start"), price=F.lit("index")).alias("request"))
    last = payloads.agg(F.coalesce(F.max("payload_id"), F.lit(0)).alias("last"))
    return options.unionAll(indexes).withColumn("number", F.monotonically_increasing_id()).join(F.broadcast(last)).select(
        (F.col("last") + 1 + F.col("number")).alias("payload_id"), "endpoint", "request")
