"""Scalar expressions for ids, tags, times and prices.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 3_600_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def from_epoch_ms(ms: Column | str) -> Column:
    """Epoch milliseconds (integral or floating) -> timestamp."""
    return F.timestamp_millis(_c(ms).cast("bigint"))


def to_epoch_ms(ts: Column | str, whole_seconds: bool = False) -> Column:
    """Timestamp -> epoch milliseconds; option requests truncate to seconds first."""
    if whole_seconds:
        return F.unix_seconds(_c(ts)) * F.lit(1000)
    return F.unix_millis(_c(ts))


def option_data_id(instrument_id: Column | str, ts: Column | str) -> Column:
    """Deterministic option bar id: ``<instrument_id>-<epoch ms>.0``."""
    return F.concat(_c(instrument_id), F.lit("-"), F.unix_millis(_c(ts)).cast("string"), F.lit(".0"))


def index_data_id(exchange: Column | str, index_name: Column | str, ts: Column | str) -> Column:
    """Deterministic index bar id: ``<exchange>-<index_name>-<epoch ms>``."""
    return F.concat_ws("-", _c(exchange), _c(index_name), F.unix_millis(_c(ts)).cast("string"))


def option_price_index(instrument_name: Column | str) -> Column:
    """Underlying index of an option: the name up to its first '-' or '_', lower-cased, plus '_usd'."""
    return F.concat(F.lower(F.regexp_extract(_c(instrument_name), r"^([^-_]*)", 1)), F.lit("_usd"))


def legacy_price_index(instrument_name: Column | str) -> Column:
    """Older tagging rule: first three characters, lower-cased, plus '_usd'."""
    return F.concat(F.lower(F.substring(_c(instrument_name), 1, 3)), F.lit("_usd"))


def index_price_index(index_name: Column | str) -> Column:
    """Index symbol -> price index: lower-cased with every 'usdt' replaced by '_usd'."""
    return F.replace(F.lower(_c(index_name)), F.lit("usdt"), F.lit("_usd"))


def timestamp_of(value: datetime | str) -> Column:
    """A constant timestamp; a datetime without a zone is UTC, whatever zone the process runs in."""
    if isinstance(value, datetime):
        value = (value if value.tzinfo is None else value.astimezone(timezone.utc).replace(tzinfo=None)).isoformat(" ")
    return F.lit(value).cast("timestamp")


def year_start(year: Column | str | int) -> Column:
    """1 January 00:00 UTC of a year."""
    y = F.lit(year) if isinstance(year, int) else _c(year)
    return F.make_timestamp(y, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def year_end_minute(year: Column | str | int) -> Column:
    """31 December 23:59 UTC of a year: the last minute bar of a complete year."""
    y = F.lit(year) if isinstance(year, int) else _c(year)
    return F.make_timestamp(y, F.lit(12), F.lit(31), F.lit(23), F.lit(59), F.lit(0))


def shift_minutes(ts: Column | str, n: int) -> Column:
    """Timestamp shifted by ``n`` whole minutes."""
    return F.timestamp_micros(F.unix_micros(_c(ts)) + F.lit(n * MINUTE_MICROS))


def tick_steps_json(col: Column | str) -> Column:
    """Nested tick-size steps -> JSON text (strings are kept as they are)."""
    return F.to_json(_c(col))


def ohlc4(o: Column | str, h: Column | str, low: Column | str, c: Column | str) -> Column:
    """Average of open, high, low and close."""
    return (_c(o) + _c(h) + _c(low) + _c(c)) / F.lit(4.0)


def maturity_hours(expiry: Column | str, ts: Column | str) -> Column:
    """Fractional hours from ``ts`` to ``expiry``; negative once expired."""
    return (F.unix_micros(_c(expiry)) - F.unix_micros(_c(ts))).cast("double") / F.lit(float(HOUR_MICROS))


def volatility_fraction(pct: Column | str) -> Column:
    """Volatility in percent -> fraction."""
    return _c(pct) / F.lit(100.0)
