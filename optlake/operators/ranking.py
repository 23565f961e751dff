"""Consecutive ranks over a global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted, numbered inside each
partition, and shifted by the row counts of the partitions before them. The
offsets table has one row per partition, so its size is bounded by the
partition count and it is broadcast safely. The numbered frame is
checkpointed so both uses see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optlake.session import checkpoint_root


def consecutive_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                     partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... following ``order`` (which must be total)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("_local", F.col("_local") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    numbered = numbered.checkpoint(eager=True)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    out = numbered.join(F.broadcast(offsets), "_part")
    rank = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + F.lit(1)).cast("int")
    return out.withColumn(name, rank).drop("_part", "_local", "_offset")
