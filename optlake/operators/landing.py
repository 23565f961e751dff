"""Landing statistics of the candle endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optlake.sources.payloads import classify_payloads


def landing_report(payloads: DataFrame) -> DataFrame:
    """Per candle endpoint and UTC fetch day: responses, outcome classes and bars delivered."""
    c = classify_payloads(payloads)
    return c.groupBy("endpoint", F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("payloads"), F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "no_data").alias("no_data"),
        F.count_if(~F.col("status").isin("ok", "no_data")).alias("failed"),
        F.sum("bars").cast("bigint").alias("bars"))
