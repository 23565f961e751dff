"""Candle tagging and first-write-wins loading.

Stored tables have no unique constraint, so "insert unless the key exists" is
expressed as joins: the landed batch is reduced to one winning copy per key
with a min-struct aggregate (earliest fetch, then least payload id), the
stored side is semi-joined to the batch's keys (the batch is the small side
and becomes the build side when adaptive execution measures it small), and
the remaining keys are the new rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optlake.functions.columns import (
    index_data_id,
    index_price_index,
    legacy_price_index,
    option_data_id,
    option_price_index,
)
from optlake.functions.ordering import best_by
from optlake.sources.schemas import (
    INDEX_BAR_PRIORITY,
    INDEX_CANDLE_NAMES,
    INDEX_KEY,
    LANDED_PRIORITY,
    OPTION_BAR_PRIORITY,
    OPTION_CANDLE_NAMES,
    OPTION_KEY,
)

_OPTION_VALUES = ["open", "high", "low", "close", "volume", "instrument_name"]
_INDEX_VALUES = ["open", "high", "low", "close"]


def tag_option_candles(bars: DataFrame, exchange: str = "deribit", keep: tuple[str, ...] = ()) -> DataFrame:
    """Stored-format option bars: exchange, price index, type and deterministic bar id.

    ``keep`` names extra input columns to carry after the stored columns.
    """
    tagged = bars.select(*keep,
        "timestamp", "open", "high", "low", "close", "volume", "instrument_name", "instrument_id",
        option_data_id("instrument_id", "timestamp").alias("data_id"),
        F.lit(exchange).alias("exchange"),
        option_price_index("instrument_name").alias("price_index"),
        F.lit("option").alias("instrument_type"))
    return tagged.select(*OPTION_CANDLE_NAMES, *keep)


def retag_option_candles(candles: DataFrame) -> DataFrame:
    """Every stored option row re-tagged, with the legacy three-character tag alongside."""
    return tag_option_candles(candles).withColumn(
        "legacy_price_index", legacy_price_index("instrument_name"))


def tag_index_candles(index_bars: DataFrame) -> DataFrame:
    """Index rows tagged for the shared market-data table."""
    return index_bars.select(*INDEX_CANDLE_NAMES,
                             index_price_index("index_name").alias("price_index"),
                             F.lit("index").alias("instrument_type"))


def price_index_legacy_diff(candles: DataFrame) -> DataFrame:
    """Names whose price-index tag differs from the legacy rule, with the tags stored on their bars."""
    per_name = candles.groupBy("instrument_name").agg(
        F.array_sort(F.collect_set("price_index")).alias("stored_tags"))
    return (per_name.select("instrument_name",
                            option_price_index("instrument_name").alias("price_index"),
                            legacy_price_index("instrument_name").alias("legacy_price_index"),
                            "stored_tags")
            .where(F.col("price_index") != F.col("legacy_price_index")))


def dedupe_option_bars(candles: DataFrame, carry: tuple[str, ...] = ("instrument_name",)) -> DataFrame:
    """One stored option bar per (instrument_id, timestamp): greatest volume, close, high, open, least low.

    ``carry`` names the other columns kept (least value among tied copies);
    carrying only what the caller needs keeps the shuffle narrow.
    """
    return best_by(candles, OPTION_KEY, OPTION_BAR_PRIORITY, list(carry))


def dedupe_index_bars(index_bars: DataFrame, carry: tuple[str, ...] = ("data_id",)) -> DataFrame:
    """One stored index bar per key: greatest high, then least low, greatest close, greatest open."""
    best = best_by(index_bars, INDEX_KEY, INDEX_BAR_PRIORITY, list(carry))
    return best.select(*[c for c in INDEX_CANDLE_NAMES if c in best.columns])


def stored_keys_touching(stored: DataFrame, batch_keys: DataFrame, keys: list[str],
                         time_col: str = "timestamp") -> DataFrame:
    """Stored keys that also occur in the batch.

    The batch's time range (one small aggregate) becomes a literal range
    filter that reaches the Parquet scan, so row groups outside it are
    skipped; the scan reads only the key columns, and the semi-join keeps the
    batch as its build side.
    """
    micros = F.unix_micros(time_col)
    lo, hi = batch_keys.agg(F.min(micros), F.max(micros)).first()
    if lo is None:
        return stored.select(*keys).limit(0)
    in_range = stored.where(F.col(time_col).between(F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi))))
    return in_range.select(*keys).join(batch_keys, keys, "left_semi").distinct()


def _winners(bars: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Earliest-fetched copy of every landed key (then least payload id, then position)."""
    priority = [*LANDED_PRIORITY, ("bar_no", "asc")] if "bar_no" in bars.columns else LANDED_PRIORITY
    return best_by(bars, keys, priority, values)


def new_rows(bars: DataFrame, stored: DataFrame | Callable[[DataFrame], DataFrame], keys: list[str],
             values: list[str]) -> DataFrame:
    """Landed rows whose key is not stored; one winning copy per key.

    ``stored`` is the stored table, or a function from the batch's keys to
    the stored keys among them (so a store can prune what it reads).
    """
    win = _winners(bars, keys, values)
    batch_keys = win.select(*keys)
    seen = stored(batch_keys) if callable(stored) else stored_keys_touching(stored, batch_keys, keys)
    return win.join(seen, keys, "left_anti")


def new_option_bars(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Decoded option bars not yet stored, first write wins."""
    out = new_rows(bars, stored, OPTION_KEY, _OPTION_VALUES)
    return out.select("payload_id", "fetched_at", "instrument_id", "instrument_name", "timestamp",
                      "open", "high", "low", "close", "volume")


def new_index_bars(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Decoded index bars not yet stored, first write wins."""
    out = new_rows(bars, stored, INDEX_KEY, _INDEX_VALUES)
    return out.select("payload_id", "fetched_at",
                      index_data_id("exchange", "index_name", "timestamp").alias("data_id"),
                      "index_name", "exchange", "timestamp", "open", "high", "low", "close")


def write_counts(bars: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Per landed response: bars written (winning, new keys) and rejected (the rest).

    ``bars`` must carry ``payload_id`` and ``bar_no`` so each decoded position
    is counted once.
    """
    win = _winners(bars, keys, [])
    seen = stored_keys_touching(stored, win.select(*keys), keys)
    written = (win.join(seen, keys, "left_anti").groupBy("payload_id")
               .agg(F.count(F.lit(1)).alias("written")))
    total = bars.groupBy("payload_id").agg(F.count(F.lit(1)).alias("total"))
    out = total.join(written, "payload_id", "left")
    w = F.coalesce(F.col("written"), F.lit(0)).cast("bigint")
    return out.select("payload_id", w.alias("written"), (F.col("total") - w).cast("bigint").alias("rejected"))
