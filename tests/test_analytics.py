"""Point-in-time prices, resampling laws and approximate reports."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from optlake.functions.columns import option_price_index
from optlake.functions.intervals import validate_interval
from optlake.operators import analytics as an
from optlake.operators.candles import dedupe_option_bars
from optlake.sources.schemas import CATALOG_DDL, INDEX_CANDLE_DDL, OPTION_CANDLE_DDL
from optlake.sources.tables import read_table
from tests.conftest import ms, payloads_df, ts

# A quote response made up for the test.
QUOTE = (9, "index_quote", {"index_name": "btc_usd"}, ts("2024-01-01 00:30:00"),
         '{"result": {"index_price": 105.0}}', None)


def _index(spark, rows):
    return spark.createDataFrame([(f"binance-{n}-{i}", n, "binance", ts(t), o, h, lo, c)
                                  for i, (n, t, o, h, lo, c) in enumerate(rows)], INDEX_CANDLE_DDL)


def test_price_from_bar_or_quote(spark):
    bars = _index(spark, [("BTCUSDT", "2023-12-31 23:59:00", 100.0, 104.0, 98.0, 102.0),
                          ("BTCUSDT", "2024-01-01 00:00:00", 102.0, 103.0, 101.0, 103.0)])
    lookups = spark.createDataFrame([(1, "btc_usd", ts("2024-01-01 00:00:00")), (2, "btc_usd", None)],
                                    "lookup_id bigint, price_index string, lookup_time timestamp")
    payloads = payloads_df(spark, [QUOTE])
    hist = {r.lookup_id: (r.price, r.source) for r in an.index_price_at(lookups, bars, payloads, "2024-01-01 01:00:00").collect()}
    assert hist == {1: (101.0, "bar"), 2: (None, None)}
    recent = an.index_price_at(lookups, bars, payloads, "2024-01-01 00:59:59").where("lookup_id = 1").collect()
    assert (recent[0].price, recent[0].source) == (105.0, "quote")


def test_asof_matches_brute_force(spark):
    rnd = random.Random(7)
    start = datetime(2024, 1, 1)
    rows = []
    for name in ("BTCUSDT", "ETHUSDT"):
        minute = 0
        for _ in range(400):
            minute += rnd.choice([1, 1, 1, 2, 30, 900])
            p = rnd.uniform(1, 100)
            rows.append((name, (start + timedelta(minutes=minute)).isoformat(sep=" "), p, p + 1, p - 1, p))
    bars = _index(spark, rows)
    as_of = "2024-02-15 00:00:00"
    look = [(i, rnd.choice(["btc_usd", "eth_usd", "sol_usd"]),
             start + timedelta(seconds=rnd.randint(-3600, 45 * 86400))) for i in range(300)]
    lookups = spark.createDataFrame(look, "lookup_id bigint, price_index string, lookup_time timestamp")
    got = {r.lookup_id: r.price for r in an.index_price_at(lookups, bars, payloads_df(spark, []), as_of).collect()}
    limit = datetime.fromisoformat(as_of)
    series = {}
    for name, t, o, h, lo, c in rows:
        series.setdefault(name.lower().replace("usdt", "_usd"), []).append(
            (datetime.fromisoformat(t), (o + h + lo + c) / 4))
    for lid, pi, when in look:
        if when > limit - timedelta(hours=1):
            assert got[lid] is None
            continue
        cands = [p for t, p in sorted(series.get(pi, [])) if when - timedelta(seconds=60) <= t <= limit]
        expected = cands[0] if cands else None
        assert got[lid] == pytest.approx(expected) if expected is not None else got[lid] is None


def _options(spark, n=600):
    rnd = random.Random(3)
    rows = []
    for i in range(n):
        t = datetime(2024, 1, 1) + timedelta(minutes=rnd.randint(0, 60 * 24 * 10))
        p = rnd.uniform(0.01, 2)
        rows.append((t, p, p * 1.1, p * 0.9, p, rnd.uniform(0, 5), f"BTC-{i % 7}-C", str(i % 7), "x",
                     None, None, None))
    return spark.createDataFrame(rows, OPTION_CANDLE_DDL)


def test_resampling_nests(spark):
    bars = _options(spark)
    direct = an.resample_option_candles(bars, "1h")
    five = an.resample_option_candles(bars, "5m").withColumnRenamed("bucket_start", "timestamp")
    twice = an.resample_bars(five, ["instrument_id"], "1h")
    cols = ["instrument_id", "bucket_start", "open", "high", "low", "close", "bars"]
    a = sorted(tuple(r) for r in direct.select(*cols).collect())
    b = sorted(tuple(r) for r in twice.select(*cols).collect())
    assert a == b
    v1 = dict((r[0], round(r[1], 9)) for r in direct.groupBy("instrument_id").agg(F.sum("volume")).collect())
    v2 = dict((r[0], round(r[1], 9)) for r in twice.groupBy("instrument_id").agg(F.sum("volume")).collect())
    assert v1 == v2


def test_week_and_month_buckets(spark):
    bars = _options(spark)
    weeks = an.resample_option_candles(bars, "1w").select(F.dayofweek("bucket_start").alias("d")).distinct().collect()
    assert [r.d for r in weeks] == [2]  # Monday
    months = an.resample_option_candles(bars, "1M").select(F.dayofmonth("bucket_start").alias("d")).distinct().collect()
    assert [r.d for r in months] == [1]


@pytest.mark.parametrize("bad", ["1s", "2m", "1H", "", "1y"])
def test_unknown_intervals_are_errors(spark, bad):
    with pytest.raises(ValueError):
        an.resample_option_candles(_options(spark, 5), bad)


def test_interval_list():
    assert validate_interval("1M") == "1M"
    with pytest.raises(ValueError):
        validate_interval("7m")


def test_approximate_reports_within_tolerance(spark, data_dir):
    candles = read_table(spark, f"{data_dir}/sf0.01", "option_candles")
    approx = {r.day: r.instruments for r in an.approx_active_instruments_daily(candles).collect()}
    exact = {r.day: r.n for r in candles.groupBy(F.to_date("timestamp").alias("day"))
             .agg(F.count_distinct("instrument_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    q = {r.price_index: r for r in an.approx_bar_range_quantiles(candles).collect()}
    vals = (dedupe_option_bars(candles).where("close > 0")
            .select(option_price_index("instrument_name").alias("pi"), ((F.col("high") - F.col("low")) / F.col("close")).alias("v"))
            .collect())
    groups = {}
    for r in vals:
        groups.setdefault(r.pi, []).append(r.v)
    for pi, vs in groups.items():
        vs.sort()
        assert q[pi].bars == len(vs)
        for quant, got in ((0.5, q[pi].p50), (0.9, q[pi].p90), (0.99, q[pi].p99)):
            lo = vs[max(0, int((quant - 0.01) * len(vs)) - 1)]
            hi = vs[min(len(vs) - 1, int((quant + 0.01) * len(vs)) + 1)]
            assert lo <= got <= hi


def test_snapshot_worked_case(spark):
    catalog = spark.createDataFrame([("1001", "BTC-5JAN24-40000-C", "reversed", "option", "call", "btc_usd", "BTC",
                                      "BTC", "USD", "BTC", "week", "[]", 40000.0, 1.0, 0.0001, 0.1, 0.0003, 0.0003,
                                      0.0003, 0.0001, 25.0, ts("2024-01-01 00:00:00"), ts("2024-01-05 08:00:00"),
                                      None, True, False, False)], CATALOG_DDL)
    candles = spark.createDataFrame([
        (ts("2024-01-01 00:00:00"), 0.05, 0.07, 0.05, 0.06, 2.0, "BTC-5JAN24-40000-C", "1001", "a", None, None, None),
        (ts("2024-01-01 00:01:00"), 0.06, 0.06, 0.04, 0.04, 0.5, "BTC-5JAN24-40000-C", "1001", "b", None, None, None)],
        OPTION_CANDLE_DDL)
    vol = (3, "volatility", {"currency": "BTC"}, ts("2024-01-01 00:30:00"),
           f'[{{"timestamp": {ms("2024-01-01 00:00:00")}, "volatility": 55.0}}]', None)
    snap = an.option_snapshot(catalog, candles, payloads_df(spark, [QUOTE, vol]), "2024-01-01 01:00:00").collect()[0]
    assert (snap.close, snap.underlying_price, snap.implied_volatility) == (0.04, 105.0, 0.55)
    assert snap.maturity == pytest.approx(103.98333, abs=1e-5)
