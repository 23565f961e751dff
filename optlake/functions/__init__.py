"""Column -> Column helpers shared by the operators."""

from optlake.functions.columns import (
    from_epoch_ms,
    index_data_id,
    index_price_index,
    legacy_price_index,
    maturity_hours,
    ohlc4,
    option_data_id,
    option_price_index,
    shift_minutes,
    tick_steps_json,
    to_epoch_ms,
    volatility_fraction,
    year_end_minute,
    year_start,
)
from optlake.functions.intervals import (
    CANDLE_INTERVALS,
    add_interval,
    bucket_start,
    interval_micros,
    validate_interval,
)
from optlake.functions.ordering import best_by, ordered_struct, restore

__all__ = [
    "CANDLE_INTERVALS", "add_interval", "best_by", "bucket_start",
    "from_epoch_ms", "index_data_id", "index_price_index", "interval_micros",
    "legacy_price_index", "maturity_hours", "ohlc4", "option_data_id",
    "option_price_index", "ordered_struct", "restore", "shift_minutes",
    "tick_steps_json", "to_epoch_ms", "validate_interval", "volatility_fraction",
    "year_end_minute", "year_start",
]
