"""Catalog lifecycle boundaries: expiry day, completion at expiry, load windows."""

from optlake.operators import catalog as cat
from optlake.operators import planning as plan
from optlake.sources.schemas import CATALOG_DDL, OPTION_CANDLE_DDL
from tests.conftest import ts


def catalog_rows(spark, rows):
    """Catalog rows made up for the test: (id, name, creation, expiry, is_active, is_complete)."""
    full = []
    for i, name, created, expiry, active, complete in rows:
        full.append((i, name, "reversed", "option", "call", "btc_usd", "BTC", "BTC", "USD", "BTC", "week", "[]",
                     40000.0, 1.0, 0.0001, 0.1, 0.0003, 0.0003, 0.0003, 0.0001, 25.0, ts(created), ts(expiry),
                     None, active, complete, False))
    return spark.createDataFrame(full, CATALOG_DDL)


def candle_rows(spark, rows):
    """Candle rows made up for the test: (id, name, timestamp)."""
    return spark.createDataFrame([(ts(t), 1.0, 1.0, 1.0, 1.0, 1.0, n, i, f"{i}-x", None, None, None)
                                  for i, n, t in rows], OPTION_CANDLE_DDL)


NAME = "BTC-5JAN24-40000-C"


def test_fetch_plan_boundaries(spark):
    catalog = catalog_rows(spark, [
        ("1", NAME, "2024-01-01 00:00:00", "2024-01-05 08:00:00", True, False),
        ("2", "B", "2024-01-01 00:00:00", "2024-01-05 08:00:00", True, False),
        ("3", "C", "2024-01-01 00:00:00", "2024-01-05 08:00:00", True, False),
        ("4", "D", "2024-01-01 00:00:00", "2024-01-05 08:00:00", True, False),
        ("5", "E", "2024-01-01 00:00:00", "2024-01-05 08:00:00", None, False),
    ])
    candles = candle_rows(spark, [("1", NAME, "2024-01-01 00:01:00"), ("3", "C", "2024-01-05 08:00:00"),
                                  ("4", "D", "2024-01-05 07:59:00"), ("5", "E", "2024-01-01 00:00:00")])
    windows = {r.instrument_id: (r.start_timestamp, r.end_timestamp)
               for r in plan.option_fetch_plan(catalog, candles).collect()}
    assert windows == {
        "1": (ts("2024-01-01 00:02:00"), ts("2024-01-05 08:00:00")),
        "2": (ts("2024-01-01 00:00:00"), ts("2024-01-05 08:00:00")),
        "4": (ts("2024-01-05 08:00:00"), ts("2024-01-05 08:00:00")),
    }
    marks = {r.instrument_id for r in plan.instrument_watermarks(catalog, candles).collect()}
    assert marks == {"1", "3", "4"}
    complete = {r.instrument_id for r in cat.mark_complete(catalog, candles).collect()}
    assert complete == {"3"}


def test_expiry_waits_for_the_next_day(spark):
    catalog = catalog_rows(spark, [("1", NAME, "2024-01-01 00:00:00", "2024-01-05 08:00:00", True, False)])
    assert cat.expire_instruments(catalog, "2024-01-05 12:00:00").count() == 0
    assert cat.expire_instruments(catalog, "2024-01-06 00:00:00").count() == 1


def test_refresh_never_reactivates_and_completes_by_name(spark):
    catalog = catalog_rows(spark, [
        ("1", NAME, "2024-01-01 00:00:00", "2024-01-05 08:00:00", False, None),
        ("1", NAME, "2024-01-01 00:00:00", "2024-01-05 08:00:00", None, False),
        ("2", "LATER", "2024-01-01 00:00:00", "2024-03-05 08:00:00", None, True),
    ])
    candles = candle_rows(spark, [("1", NAME, "2024-01-05 08:00:00")])
    out = cat.refresh_status(catalog, candles, "2024-02-01 00:00:00").orderBy("instrument_id").collect()
    assert [(r.is_active, r.is_complete) for r in out] == [(False, True), (False, True), (None, True)]


def test_work_order_is_consecutive(spark):
    rows = [(str(i), f"N{i}", "2024-01-01 00:00:00", f"2024-01-{1 + i % 20:02d} 08:00:00", True, False)
            for i in range(1, 60)]
    catalog = catalog_rows(spark, rows)
    candles = candle_rows(spark, [(str(i), f"N{i}", "2024-01-01 00:00:00") for i in range(1, 60)])
    order = plan.fetch_work_order(catalog, candles).orderBy("work_rank").collect()
    assert [r.work_rank for r in order] == list(range(1, 60))
    keys = [(r.expiration_timestamp, r.instrument_id) for r in order]
    assert keys == sorted(keys, key=lambda k: (-k[0].timestamp(), k[1]))


def test_apply_updates_by_key(spark):
    table = spark.createDataFrame([(1, "a", 10), (1, "a", 10), (2, "b", 20), (3, "c", 30)], "k int, name string, v int")
    changes = spark.createDataFrame([(1, 11), (3, None), (9, 99)], "k int, v int")
    out = sorted(tuple(r) for r in cat.apply_updates(table, changes, ["k"], ["v"]).collect())
    assert out == [(1, "a", 11), (1, "a", 11), (2, "b", 20), (3, "c", None)]
