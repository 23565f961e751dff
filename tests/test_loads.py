"""Loads write each key once, and reruns add nothing."""

import json

from pyspark.sql import functions as F

from optlake.operators.candles import write_counts
from optlake.operators.ranking import consecutive_rank
from optlake.plans import catalog_jobs, ingest
from optlake.plans.store import Store, store_over
from optlake.sources import payloads as pl
from optlake.sources.schemas import CATALOG_DDL, CATALOG_NAMES, OPTION_CANDLE_DDL
from optlake.sources.tables import read_table
from tests.conftest import ms, option_body, payloads_df, ts

# A request made up for the test.
REQ = {"instrument_name": "BTC-5JAN24-40000-C", "instrument_id": "1001"}


def test_loading_twice_rejects_everything_the_second_time(spark):
    body = option_body([ms("2024-01-01 00:00:00"), ms("2024-01-01 00:01:00")], [0.05, 0.06], [0.07, 0.06],
                       [0.05, 0.04], [0.06, 0.04], [2.0, 0.5])
    df = payloads_df(spark, [(1, "option_candles", REQ, ts("2024-01-01 00:05:00"), body, None)])
    bars = pl.decode_option_candles(df, with_position=True)
    empty = spark.createDataFrame([], OPTION_CANDLE_DDL)
    first = write_counts(bars, empty, ["instrument_id", "timestamp"]).collect()[0]
    assert (first.written, first.rejected) == (2, 0)
    stored = bars.select("timestamp", "instrument_id")
    second = write_counts(bars, stored, ["instrument_id", "timestamp"]).collect()[0]
    assert (second.written, second.rejected) == (0, 2)


def test_option_ingest_rerun_adds_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    store = store_over(spark, root, scratch)
    payloads = read_table(spark, root, "payloads")
    first = ingest.ingest_option_candles(store, payloads)
    n = first.count()
    assert n > 0
    assert first.groupBy("instrument_id", "timestamp").count().where("count > 1").count() == 0
    again = ingest.ingest_option_candles(store, payloads)
    assert again.count() == 0
    assert first.count() == n  # the first load reads back what it wrote
    reports = store.read_log("load_reports")
    assert reports.where(F.col("written") > 0).count() > 0
    assert store.read_log("payload_rejects") is not None


def test_replayed_load_replaces_itself(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    store = store_over(spark, root, scratch)
    payloads = read_table(spark, root, "payloads")
    a = ingest.ingest_index_candles(store, payloads, load_id="fixed").count()
    b = ingest.ingest_index_candles(store, payloads, load_id="fixed").count()
    assert a == b > 0
    assert store.read("index_candles").count() == read_table(spark, root, "index_candles").count() + a


def test_unknown_interval_writes_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    store = store_over(spark, root, scratch)
    try:
        ingest.ingest_index_candles(store, read_table(spark, root, "payloads"), interval="2m")
        raised = False
    except ValueError:
        raised = True
    assert raised
    assert store.read("index_candles").count() == read_table(spark, root, "index_candles").count()


def test_backfill_follows_pages_until_current(spark, scratch):
    base = [("binance-BTCUSDT-0", "BTCUSDT", "binance", ts("2024-01-01 00:00:00"), 1.0, 1.0, 1.0, 1.0)]
    spark.createDataFrame(base, "data_id string, index_name string, exchange string, timestamp timestamp, "
                                "open double, high double, low double, close double") \
        .write.parquet(f"{scratch}/base_index")
    store = Store(spark, f"{scratch}/store", {"index_candles": f"{scratch}/base_index"})

    # Index pages made up for the test: each starts where the previous one ended.
    def page(pid, start, n, fetched):
        rows = [[ms(start) + 60000 * k, 1, 2, 0.5, 1.5, 0] for k in range(n)]
        return (pid, "index_candles", {"symbol": "BTCUSDT", "startTime": str(ms(start))}, ts(fetched),
                json.dumps(rows), None)
    payloads = payloads_df(spark, [
        page(1, "2024-01-01 00:01:00", 3, "2024-01-02 00:00:00"),
        page(2, "2024-01-01 00:04:00", 2, "2024-01-02 00:00:00"),
        page(3, "2024-01-01 00:05:00", 2, "2024-01-02 00:00:00"),
        page(4, "2024-01-01 03:00:00", 2, "2024-01-02 00:00:00"),  # not reachable from the watermark
    ])
    out = ingest.index_backfill_until_current(store, payloads).orderBy("timestamp").collect()
    assert [(r.timestamp.minute, r.round) for r in out] == [(1, 1), (2, 1), (3, 1), (4, 2), (5, 2), (6, 3)]


def test_sync_catalog_twice_adds_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    store = store_over(spark, root, scratch)
    payloads = read_table(spark, root, "payloads")
    first = catalog_jobs.sync_catalog(store, payloads).count()
    second = catalog_jobs.sync_catalog(store, payloads).count()
    assert first == second > read_table(spark, root, "option_catalog").count()


def test_write_by_year_round_trip(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    out = ingest.write_index_by_year(read_table(spark, root, "index_candles"), f"{scratch}/years")
    assert out.groupBy("exchange", "index_name", "timestamp").count().where("count > 1").count() == 0
    assert out.where(F.year("timestamp") != F.col("year")).count() == 0


def test_consecutive_rank_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.col("id"))
    ranked = consecutive_rank(df, [F.col("k").desc(), F.col("id")], partitions=7)
    got = sorted((r.rank, r.k) for r in ranked.collect())
    assert [g[0] for g in got] == list(range(1, 5001))
    assert [g[1] for g in got] == sorted(range(5000), reverse=True)


def test_stale_watermark_never_duplicates(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    store = store_over(spark, root, scratch)
    payloads = read_table(spark, root, "payloads")
    before = store.watermarks("option_candles").count()
    assert before > 0
    # A load whose bars were written but whose marks were not (as after a crash between the two writes).
    crashed = ingest.ingest_option_candles(Store(spark, f"{scratch}/other", store.base), payloads)
    rows = crashed.withColumn("p_price_index", F.lit("x")).withColumn("p_year", F.year("timestamp"))
    store.append("option_candles", rows, "crashed", ["p_price_index", "p_year"])
    again = ingest.ingest_option_candles(store, payloads)
    assert crashed.count() > 0 and again.count() == 0


def test_watermarks_follow_loads(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    store = store_over(spark, root, scratch)
    payloads = read_table(spark, root, "payloads")
    ingest.ingest_index_candles(store, payloads)
    marks = {(r.exchange, r.index_name): r.max_timestamp for r in store.watermarks("index_candles").collect()}
    exact = {(r.exchange, r.index_name): r.m for r in store.read("index_candles").groupBy("exchange", "index_name")
             .agg(F.max("timestamp").alias("m")).collect()}
    assert marks == exact


def test_key_check_prunes_year_partitions(spark, data_dir, scratch, capsys):
    root = f"{data_dir}/sf0.01"
    store = store_over(spark, root, scratch)
    ingest.ingest_index_candles(store, read_table(spark, root, "payloads"))
    store.read("index_candles", time_range=(ts("2024-03-01 00:00:00"), ts("2024-03-02 00:00:00"))).explain()
    plan_text = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(year" in plan_text and "(year" in plan_text
    assert "GreaterThanOrEqual(timestamp" in plan_text


def test_empty_store_loads_from_creation(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    base = {"option_catalog": f"{root}/option_catalog.parquet"}
    store = Store(spark, scratch, base)
    assert store.watermarks("option_candles").count() == 0
    loaded = ingest.ingest_option_candles(store, read_table(spark, root, "payloads"))
    assert loaded.count() > 0
    stored = store.read("option_candles").select("instrument_id").distinct()
    assert store.watermarks("option_candles").count() == stored.count() >= loaded.select("instrument_id").distinct().count()


def test_one_pass_stores_what_two_loads_would(spark, scratch):
    """Options listed both as expired and as active, with differing lifetimes; responses are made up."""
    def copy(number, active, first, last):
        terms = {"instrument_id": number, "instrument_name": f"BTC-{number}", "is_active": active, "is_complete": False,
                 "creation_timestamp": ts(f"2024-01-01 00:{first:02d}:00"), "expiration_timestamp": ts(f"2024-01-01 00:{last:02d}:00")}
        return tuple(terms.get(name) for name in CATALOG_NAMES)

    def response(number, minutes):
        ticks, values = [ms(f"2024-01-01 00:{minute:02d}:00") for minute in minutes], [1.0] * len(minutes)
        request = {"instrument_name": f"BTC-{number}", "instrument_id": number}
        return int(number), "option_candles", request, ts("2024-01-02"), option_body(ticks, values, values, values, values, values), None

    catalog = [copy("1", False, 10, 20), copy("1", True, 0, 30), copy("2", False, 10, 20), copy("2", True, 0, 15), copy("3", False, 0, 9),
               copy("4", True, 5, 9), copy("5", False, 10, 20), copy("5", True, 0, 30)]
    landed = payloads_df(spark, [response(number, range(0, 40, 3)) for number in "134"] + [response("2", [3, 12, 18]), response("5", [3, 6, 27])])
    spark.createDataFrame(catalog, CATALOG_DDL).write.parquet(f"{scratch}/catalog")
    stores = [Store(spark, f"{scratch}/{name}", {"option_catalog": f"{scratch}/catalog"}) for name in ("one", "two")]
    ingest.option_load_cycle(stores[0], landed)
    for is_active in (False, True):
        ingest.load_options(stores[1], landed, is_active, False, f"load-{is_active}")
    kept = [sorted((row.instrument_id, row.timestamp.minute) for row in store.read("option_candles").collect()) for store in stores]
    assert kept[0] == kept[1] and ("1", 3) not in kept[0] and ("5", 3) in kept[0]
