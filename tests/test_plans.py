"""Physical plans stay in the JVM, push filters down and avoid single-partition windows."""

import contextlib
import io
import re

import pytest

from optlake import jobs

PLANNED = [
    "filter_instruments", "conform_instruments", "expire_instruments", "mark_complete", "mark_not_found",
    "currency_list", "decode_instruments", "latest_listings", "instrument_coverage", "catalog_candle_orphans",
    "instrument_watermarks", "option_fetch_plan", "candles_in_windows", "index_watermarks",
    "index_fetch_plan", "classify_payloads", "decode_option_candles", "decode_index_candles", "index_quotes",
    "volatility_history", "new_bars", "write_counts", "tag_option_candles", "tag_index_candles",
    "price_index_legacy_diff", "index_slice", "distinct_years", "index_gaps", "leading_gaps",
    "missing_minutes", "index_daily_coverage", "first_incomplete_year", "gap_backfill_plan",
    "bar_duplicate_audit", "bar_sanity_audit", "latest_option_bar", "option_snapshot", "index_price_at",
    "resample_option_candles", "resample_index_candles", "underlying_activity",
    "approx_active_instruments_daily", "approx_bar_range_quantiles", "option_bars_with_underlying",
    "landing_report", "load_run_log", "append_cycle_log", "stage_profile", "session_stats", "running_totals",
    "index_quote_staleness",
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_global_window(spark, data_dir, name):
    text = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    physical = text.split("== Physical Plan ==")[1]
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in physical
    for spec in re.findall(r"windowspecdefinition\(([^)]*)", physical):
        # A partitioned window lists partition columns before the ordering.
        assert not spec.strip().startswith(("timestamp", "day DESC", "hour DESC")) or "," in spec


def test_filters_reach_the_scan(spark, data_dir):
    text = _plan(jobs.filter_instruments(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(is_active), IsNotNull(is_complete), EqualTo(is_active,true)" in text
    text = _plan(jobs.option_fetch_plan(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"ReadSchema: struct<timestamp:timestamp,instrument_id:string>", text)


def test_work_order_gathers_only_partition_counts(spark, data_dir):
    lines = _plan(jobs.fetch_work_order(spark, f"{data_dir}/sf0.001")).split("== Physical Plan ==")[1].splitlines()
    gathers = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert gathers, "offsets are computed over the partition counts"
    for i in gathers:
        # Only the table of row counts per partition (one row per partition) is gathered.
        assert re.search(r"HashAggregate\(keys=\[_part", lines[i + 1])
