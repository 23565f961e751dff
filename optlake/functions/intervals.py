"""Candle intervals: validation, widths, bucket alignment and closing times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Interval codes the exchanges accept for candles, finest first.
CANDLE_INTERVALS = ("1s", "1m", "3m", "5m", "15m", "30m", "1h", "2h", "4h", "6h", "8h",
                    "12h", "1d", "3d", "1w", "1M")

_UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400, "w": 604800}


def validate_interval(interval: str, allow_seconds: bool = True) -> str:
    """Return ``interval`` if it is a known candle interval, else raise ``ValueError``."""
    if interval not in CANDLE_INTERVALS:
        raise ValueError(f"unknown candle interval {interval!r}; expected one of {', '.join(CANDLE_INTERVALS)}")
    if not allow_seconds and interval == "1s":
        raise ValueError("minute bars cannot be resampled to '1s'")
    return interval


def interval_micros(interval: str) -> int:
    """Width of a fixed-width interval in microseconds; ``ValueError`` for calendar months."""
    validate_interval(interval)
    if interval == "1M":
        raise ValueError("'1M' is a calendar month and has no fixed width")
    return int(interval[:-1]) * _UNIT_SECONDS[interval[-1]] * 1_000_000


def add_interval(ts: Column, interval: str, times: int = 1) -> Column:
    """``ts`` plus ``times`` intervals (calendar months for '1M')."""
    validate_interval(interval)
    if interval == "1M":
        return F.expr(f"interval {times} month") + ts
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(times * interval_micros(interval)))


def bucket_start(ts: Column, interval: str) -> Column:
    """Start of the candle bucket holding ``ts``.

    Fixed widths are aligned to 1970-01-01 00:00 UTC, '1w' to Monday 00:00 UTC
    and '1M' to the first of the month.
    """
    validate_interval(interval)
    if interval == "1M":
        return F.date_trunc("month", ts)
    if interval == "1w":
        return F.date_trunc("week", ts)
    width = interval_micros(interval)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)).cast("bigint") * F.lit(width))
