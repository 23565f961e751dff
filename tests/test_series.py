"""Gap reports, completeness and request paging on small hand-built series."""

from optlake import jobs
from optlake.operators import planning as plan
from optlake.operators import quality as q
from optlake.sources.schemas import INDEX_CANDLE_DDL
from tests.conftest import ts


def index_rows(spark, times, name="BTCUSDT"):
    """Index bars made up for the test, one per given time."""
    return spark.createDataFrame([(f"binance-{name}-{i}", name, "binance", ts(t), 1.0, 2.0, 0.5, 1.5)
                                  for i, t in enumerate(times)], INDEX_CANDLE_DDL)


def test_gaps_and_leading_gap(spark):
    bars = index_rows(spark, ["2024-01-01 00:03:00", "2024-01-01 00:04:00", "2024-01-01 00:04:00",
                              "2024-01-01 00:08:00", "2024-01-01 00:10:00"])
    gaps = sorted((r.gap_start, r.gap_end, r.minutes) for r in q.index_gaps(bars).collect())
    assert gaps == [(ts("2024-01-01 00:05:00"), ts("2024-01-01 00:07:00"), 3),
                    (ts("2024-01-01 00:09:00"), ts("2024-01-01 00:09:00"), 1)]
    lead = q.leading_gaps(bars).collect()
    assert [(r.gap_start, r.gap_end, r.minutes) for r in lead] == [
        (ts("2024-01-01 00:00:00"), ts("2024-01-01 00:02:00"), 3)]
    mm = q.missing_minutes(bars).collect()[0]
    # Law: bars + gap minutes + leading minutes fill 1 January 00:00 to the last bar.
    assert mm.bars + mm.gap_minutes + mm.leading_minutes == 11


def test_backfill_pages_cover_each_missing_minute_once(spark):
    times = ["2024-01-01 00:00:00", "2024-01-01 20:00:00", "2024-01-02 00:00:00"]
    bars = index_rows(spark, times)
    pages = q.gap_backfill_plan(bars, page_size=500).collect()
    covered = []
    for p in pages:
        n = int((p.page_end - p.page_start).total_seconds() // 60) + 1
        assert n == p.bars <= 500
        covered += [p.page_start.timestamp() + 60 * k for k in range(n)]
    assert len(covered) == len(set(covered)) == 1199 + 239


def test_index_fetch_plan_example(spark):
    bars = index_rows(spark, ["2024-01-01 00:00:00"])
    pages = plan.index_fetch_plan(bars, "2024-01-01 20:01:00").orderBy("page_no").collect()
    assert [(p.page_start, p.bars) for p in pages] == [
        (ts("2024-01-01 00:01:00"), 500), (ts("2024-01-01 08:21:00"), 500), (ts("2024-01-01 16:41:00"), 200)]
    assert pages[-1].page_end == ts("2024-01-01 20:00:00")


def test_first_incomplete_year(spark):
    bars = index_rows(spark, ["2023-12-31 23:59:00", "2024-03-01 10:00:00"]).unionByName(
        index_rows(spark, ["2023-12-31 23:59:00"], "ETHUSDT"))
    out = {r.index_name: (r.year, r.last_bar) for r in q.first_incomplete_year(bars, 2023, "2024-04-01").collect()}
    assert out == {"BTCUSDT": (2024, ts("2024-03-01 10:00:00")), "ETHUSDT": (2024, None)}
    assert q.first_incomplete_year(bars, 2025, "2024-04-01").count() == 0


def test_daily_coverage_includes_empty_days(spark):
    bars = index_rows(spark, ["2024-01-01 00:00:00", "2024-01-03 00:00:00", "2024-01-03 00:01:00"])
    out = sorted((r.day.isoformat(), r.bars, r.missing) for r in q.index_daily_coverage(bars).collect())
    assert out == [("2024-01-01", 1, 1439), ("2024-01-02", 0, 1440), ("2024-01-03", 2, 1438)]


def test_index_slice_pushes_filters_to_the_scan(spark, data_dir, capsys):
    jobs.index_slice(spark, f"{data_dir}/sf0.01").explain(mode="formatted")
    plan_text = capsys.readouterr().out
    assert "EqualTo(index_name,BTCUSDT)" in plan_text
    assert "GreaterThanOrEqual(timestamp" in plan_text
