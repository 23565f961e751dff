"""Read the stored tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("option_catalog", "option_candles", "index_candles", "payloads", "price_lookups", "run_log")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; Parquet filters and column pruning reach the scan."""
    return spark.read.parquet(table_path(root, name))
