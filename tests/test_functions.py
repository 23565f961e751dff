"""Scalar helpers: ids, tags, times and candle buckets."""

import pytest
from pyspark.sql import functions as F

from optlake.functions import (
    bucket_start,
    from_epoch_ms,
    index_data_id,
    index_price_index,
    interval_micros,
    legacy_price_index,
    maturity_hours,
    option_data_id,
    option_price_index,
    to_epoch_ms,
)
from optlake.plans.lake import probe_table, union_batches
from tests.conftest import ts


def test_tags_and_ids(spark):
    df = spark.createDataFrame([("MATIC_USDC-5JAN24-1-C", "MATICUSDT", "1001", ts("2024-01-01 00:00:00"))],
                               "name string, symbol string, id string, t timestamp")
    row = df.select(option_price_index("name").alias("a"), legacy_price_index("name").alias("b"),
                    index_price_index("symbol").alias("c"), option_data_id("id", "t").alias("d"),
                    index_data_id(F.lit("binance"), F.lit("BTCUSDT"), "t").alias("e"),
                    to_epoch_ms("t").alias("f"), from_epoch_ms(F.lit(1704067200000)).alias("g")).first()
    assert (row.a, row.b, row.c) == ("matic_usd", "mat_usd", "matic_usd")
    assert row.d == "1001-1704067200000.0" and row.e == "binance-BTCUSDT-1704067200000"
    assert row.f == 1704067200000 and row.g == ts("2024-01-01 00:00:00")


def test_buckets_and_maturity(spark):
    df = spark.createDataFrame([(ts("2024-01-03 13:47:12"), ts("2024-01-05 08:00:00"))], "t timestamp, x timestamp")
    row = df.select(bucket_start(F.col("t"), "15m").alias("a"), bucket_start(F.col("t"), "1w").alias("b"),
                    bucket_start(F.col("t"), "1M").alias("c"), bucket_start(F.col("t"), "3d").alias("d"),
                    maturity_hours("x", "t").alias("m")).first()
    assert row.a == ts("2024-01-03 13:45:00") and row.b == ts("2024-01-01 00:00:00")
    assert row.c == ts("2024-01-01 00:00:00")
    assert (row.d - ts("1970-01-01 00:00:00")).days % 3 == 0
    assert row.m == pytest.approx(42.2133333, abs=1e-6)
    with pytest.raises(ValueError):
        interval_micros("1M")


def test_probe_and_union(spark, scratch):
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([(2,)], "id int")
    assert sorted(tuple(r) for r in union_batches(a, b).collect()) == [(1, "x"), (2, None)]
    assert probe_table(a)
    assert not probe_table(spark.range(1).select(F.assert_true(F.lit(False))))
