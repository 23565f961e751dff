"""optlake: crypto option and index market data on Spark.

The package turns landed exchange responses into typed instrument and candle
tables, loads them incrementally without duplicate keys, keeps the option
catalog's active -> expired -> complete lifecycle, and reports on the stored
series (gaps, coverage, snapshots, point-in-time index prices, resampled
candles and collector run statistics).

Every operator is a function from DataFrames to DataFrames; I/O lives in
``optlake.sources`` and ``optlake.plans``.
"""

from optlake.session import build_session, work_folder

__all__ = ["build_session", "work_folder"]
