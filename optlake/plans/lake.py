"""The shared market-data lake and SQL over the stored tables.

Option and index bars live in one Parquet dataset, told apart by
``instrument_type`` and partitioned by exchange, price index, year and type
(partition columns are copies, so the source columns stay in the files).
Queries filtering on those columns only list and read matching folders.
"""

from __future__ import annotations

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optlake.operators.candles import tag_index_candles, tag_option_candles

LAKE_PARTITIONS = ("p-exchange", "p-price_index", "p-year", "p-instrument_type")


def unified_market_data(options: DataFrame, indexes: DataFrame) -> DataFrame:
    """Tagged option and index bars in one frame; columns a feed lacks are NULL."""
    return tag_option_candles(options).unionByName(tag_index_candles(indexes), allowMissingColumns=True)


def with_lake_partitions(df: DataFrame) -> DataFrame:
    """Add the four lake partition columns as copies of the source columns."""
    return df.withColumns({
        "p-exchange": F.col("exchange"), "p-price_index": F.col("price_index"),
        "p-year": F.year("timestamp"), "p-instrument_type": F.col("instrument_type")})


def write_market_data(df: DataFrame, root: str) -> None:
    """Append bars to the lake, clustered so each partition folder gets few, large files.

    The ``rebalance`` hint clusters rows by the partition columns like a
    repartition, but adaptive execution splits a hot partition (one price
    index can hold a large share of all bars) into advisory-size tasks instead
    of sending it to one. Rows are sorted by time inside each file, so time
    filters skip row groups.
    """
    parted = with_lake_partitions(df)
    (parted.hint("rebalance", *[f"`{c}`" for c in LAKE_PARTITIONS])
     .sortWithinPartitions("timestamp")
     .write.mode("append").partitionBy(*LAKE_PARTITIONS).parquet(root))


def write_parquet(df: DataFrame, path: str, partition_cols: tuple[str, ...] = (), mode: str = "append") -> None:
    """Snappy Parquet, optionally partitioned."""
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def read_market_data(spark: SparkSession, root: str) -> DataFrame:
    """The lake with its partition columns; filters on them prune folders."""
    return spark.read.parquet(root)


def probe_table(df: DataFrame) -> bool:
    """True when the table can be read (reads at most one row)."""
    try:
        df.limit(1).collect()
    except (PySparkException, Py4JJavaError):
        return False
    return True


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; missing columns are NULL."""
    if not dfs:
        raise ValueError("no batches to union")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def sql_over_tables(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame],
                    args: Mapping[str, object] | None = None) -> DataFrame:
    """Run a user's SELECT with the given tables registered as temporary views.

    Values are bound with named parameters (``:name``) rather than pasted
    into the text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args) if args else None)
