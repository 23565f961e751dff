"""Append rows to a relational database over JDBC, first write wins.

The database keeps its own unique constraints; to avoid sending rows it
would reject, the keys already stored are read (only the key columns, so the
database filters and projects) and anti-joined before the append.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def append_jdbc(df: DataFrame, url: str, table: str, keys: Sequence[str],
                properties: Mapping[str, str] | None = None, batch_size: int = 10_000) -> dict[str, int]:
    """Append rows whose key is not yet in ``table``; return rows written and rejected.

    Columns are matched by name, as the table defines them.
    """
    props = dict(properties or {})
    spark = df.sparkSession
    key_list = ", ".join(keys)
    stored = (spark.read.format("jdbc").options(url=url, query=f"SELECT {key_list} FROM {table}", **props)
              .load())
    batch = df.dropDuplicates(list(keys))
    fresh = batch.join(stored, list(keys), "left_anti").persist()
    written = fresh.count()
    total = df.count()
    (fresh.write.format("jdbc").mode("append")
     .options(url=url, dbtable=table, batchsize=str(batch_size), **props).save())
    fresh.unpersist()
    return {"written": written, "rejected": total - written}


def read_jdbc_table(spark, url: str, table: str, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None, partitions: int = 1,
                    properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a table in parallel ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **dict(properties or {}))
    if partition_column is not None:
        reader = reader.options(partitionColumn=partition_column, lowerBound=str(lower),
                                upperBound=str(upper), numPartitions=str(partitions))
    return reader.load()


__all__ = ["append_jdbc", "read_jdbc_table"]
