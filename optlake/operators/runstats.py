"""Collector run statistics from typed run-log records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stage_profile(records: DataFrame) -> DataFrame:
    """Per cycle and stage: summed seconds and memory peaks, with the cycle's sum of peaks."""
    stages = records.select("session_start", "iteration_start",
                            F.explode("memory_usage").alias("stage", "v"))
    per_stage = stages.groupBy("session_start", "iteration_start", "stage").agg(
        F.sum(F.col("v")[0]).alias("memory_mib"), F.sum(F.col("v")[1]).alias("seconds"))
    cycle = Window.partitionBy("session_start", "iteration_start")
    return per_stage.withColumn("cycle_memory_mib", F.sum("memory_mib").over(cycle))


def session_stats(records: DataFrame) -> DataFrame:
    """Per session: cycles, running seconds, mean minutes per cycle and rows written per minute."""
    agg = records.groupBy("session_start").agg(
        F.count(F.lit(1)).alias("cycles"), F.sum("iteration_duration").alias("running_seconds"),
        F.sum("data_written").alias("_written"), F.sum("data_failed").alias("rows_failed"))
    minutes = F.col("running_seconds") / F.lit(60.0)
    return agg.select(
        "session_start", "cycles", "running_seconds",
        F.round(minutes / F.col("cycles"), 2).alias("mean_minutes"),
        F.when(F.col("running_seconds") != 0, F.col("_written") / minutes).alias("rows_per_minute"),
        F.col("rows_failed").cast("bigint"))


def running_totals(records: DataFrame) -> DataFrame:
    """Cycle number and cumulative running time within each session."""
    w = Window.partitionBy("session_start").orderBy("iteration_start", "file_name", "line_no")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return records.select("file_name", "line_no", "session_start", "iteration_start",
                          F.row_number().over(w).cast("int").alias("cycle_no"),
                          F.sum("iteration_duration").over(running).alias("cumulative_seconds"))
