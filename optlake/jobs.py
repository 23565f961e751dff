"""Runnable jobs over a folder of stored tables.

Every function takes a session and the folder holding the
``<table>.parquet`` tables (``option_catalog``, ``option_candles``,
``index_candles``, ``payloads``, ``price_lookups``, ``run_log``) and returns
the job's result as a DataFrame. Jobs that write (catalog versions, candle
loads, year partitions) write below a new folder under the session's
checkpoint root and return what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from optlake.operators import requests
from optlake.operators import analytics as an
from optlake.operators import candles as cd
from optlake.operators import catalog as cat
from optlake.operators import landing
from optlake.operators import planning as plan
from optlake.operators import quality as q
from optlake.operators import runstats as rs
from optlake.operators import comovement, settlement, smile
from optlake.operators import volatility as vol
from optlake.plans import catalog_jobs, compaction, cycle, ingest, lake
from optlake.plans.store import Store, store_over
from optlake.session import work_folder
from optlake.sources import payloads as pl
from optlake.sources import runlog
from optlake.sources.tables import read_table
from optlake.streaming import streams

# Point in time the reports are evaluated at unless told otherwise.
AS_OF = "2024-04-01 00:00:00"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    # Calendar days, hours and years are UTC in every job, whatever session they run in.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return read_table(spark, root, name)


def _store(spark: SparkSession, root: str, job: str) -> Store:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return store_over(spark, root, work_folder(spark, job))


# ------------------------------------------------------------------ catalog

def filter_instruments(spark, root, is_active=True, is_complete=False):
    """Catalog rows with the given active and complete flags (NULL matches neither)."""
    return cat.filter_instruments(_t(spark, root, "option_catalog"), is_active, is_complete)


def conform_instruments(spark, root):
    """The stored catalog in its typed schema, tick-size steps repaired to JSON."""
    return cat.conform_instruments(_t(spark, root, "option_catalog"))


def expire_instruments(spark, root, as_of=AS_OF):
    """Instruments a status refresh at ``as_of`` turns inactive."""
    return cat.expire_instruments(_t(spark, root, "option_catalog"), as_of)


def mark_complete(spark, root):
    """Incomplete instruments whose last stored bar reaches expiry."""
    return cat.mark_complete(_t(spark, root, "option_catalog"), _t(spark, root, "option_candles"))


def mark_not_found(spark, root):
    """Instruments the exchange rejected as unknown, dated and deactivated."""
    return cat.mark_not_found(_t(spark, root, "option_catalog"), _t(spark, root, "payloads"))


def apply_catalog_updates(spark, root):
    """The catalog with not-found updates applied, written as a new version."""
    store = _store(spark, root, "apply_catalog_updates")
    return catalog_jobs.apply_not_found(store, _t(spark, root, "payloads"))


def refresh_status(spark, root, as_of=AS_OF):
    """The catalog after expiring and completing, written as a new version."""
    store = _store(spark, root, "refresh_status")
    return catalog_jobs.refresh_status(store, as_of)


def currency_list(spark, root):
    """Currencies reported by landed currency-list responses."""
    return pl.currency_list(_t(spark, root, "payloads"))


def decode_instruments(spark, root):
    """Typed catalog rows, one per element of every landed instrument listing."""
    return pl.decode_instruments(_t(spark, root, "payloads")).drop("fetched_at")


def latest_listings(spark, root):
    """One current listing per instrument, an expired listing winning a clash."""
    return cat.latest_listings(_t(spark, root, "payloads"))


def sync_catalog(spark, root):
    """The catalog plus newly listed instruments, written as a new version."""
    store = _store(spark, root, "sync_catalog")
    return catalog_jobs.sync_catalog(store, _t(spark, root, "payloads"))


def listing_history(spark, root):
    """From when to when the exchange listed each instrument with which terms."""
    return cat.listing_history(_t(spark, root, "payloads"))


def instrument_coverage(spark, root):
    """First and last stored bar per instrument name and whether bars reach expiry."""
    return cat.instrument_coverage(_t(spark, root, "option_catalog"), _t(spark, root, "option_candles"))


def catalog_candle_orphans(spark, root):
    """Stored bar series whose instrument is missing from the catalog."""
    return cat.catalog_candle_orphans(_t(spark, root, "option_catalog"), _t(spark, root, "option_candles"))


# ------------------------------------------------------------------ planning

def instrument_watermarks(spark, root, is_active=True, is_complete=False):
    """Last stored bar per selected instrument that has bars."""
    return plan.instrument_watermarks(_t(spark, root, "option_catalog"), _t(spark, root, "option_candles"),
                                      is_active, is_complete)


def option_fetch_plan(spark, root, is_active=True, is_complete=False):
    """Window of bars still to load per selected option."""
    return plan.option_fetch_plan(_t(spark, root, "option_catalog"), _t(spark, root, "option_candles"),
                                  is_active, is_complete)


def fetch_work_order(spark, root, is_active=True, is_complete=False):
    """The selected instruments' watermarks ranked latest expiry first."""
    return plan.fetch_work_order(_t(spark, root, "option_catalog"), _t(spark, root, "option_candles"),
                                 is_active, is_complete)


def candles_in_windows(spark, root, is_active=True, is_complete=False):
    """Landed option bars inside their instrument's planned window."""
    windows = option_fetch_plan(spark, root, is_active, is_complete)
    return plan.candles_in_windows(pl.decode_option_candles(_t(spark, root, "payloads")), windows)


def index_watermarks(spark, root, year=None):
    """Last stored bar per exchange and index symbol."""
    return plan.index_watermarks(_t(spark, root, "index_candles"), year)


def index_fetch_plan(spark, root, end=AS_OF, interval="1m", page_size=500):
    """Request pages of closed index bars from each watermark to ``end``."""
    return plan.index_fetch_plan(_t(spark, root, "index_candles"), end, interval, page_size)


# ------------------------------------------------------------------ decoding and loading

def classify_payloads(spark, root):
    """Outcome class and bar count of every landed candle response."""
    return pl.classify_payloads(_t(spark, root, "payloads")).select("payload_id", "endpoint", "status", "bars")


def decode_option_candles(spark, root):
    """One row per bar of every 'ok' option candle response."""
    return pl.decode_option_candles(_t(spark, root, "payloads"))


def decode_index_candles(spark, root):
    """One row per bar of every index candle response."""
    return pl.decode_index_candles(_t(spark, root, "payloads"))


def index_quotes(spark, root):
    """Index prices from landed quote responses."""
    return pl.index_quotes(_t(spark, root, "payloads"))


def volatility_history(spark, root):
    """Hourly volatility per currency, the latest fetch winning."""
    return an.volatility_history(_t(spark, root, "payloads"))


def new_bars(spark, root):
    """Landed option bars not yet stored, first write wins."""
    bars = pl.decode_option_candles(_t(spark, root, "payloads"), with_position=True)
    return cd.new_option_bars(bars, _t(spark, root, "option_candles"))


def write_counts(spark, root):
    """Bars written and rejected per landed option candle response."""
    bars = pl.decode_option_candles(_t(spark, root, "payloads"), with_position=True)
    return cd.write_counts(bars, _t(spark, root, "option_candles"), ["instrument_id", "timestamp"])


def ingest_option_candles(spark, root, is_active=True, is_complete=False):
    """Load the selected options' missing bars once; the appended rows."""
    store = _store(spark, root, "ingest_option_candles")
    return ingest.ingest_option_candles(store, _t(spark, root, "payloads"), is_active, is_complete)


def compact_option_candles(spark, root):
    """The stored option candles rewritten into few files, each bar once and with its tags."""
    return compaction.compact_option_candles(_store(spark, root, "compact_option_candles"))


def ingest_index_candles(spark, root, interval="1m"):
    """Load new closed index bars once, routed by year; the appended rows."""
    store = _store(spark, root, "ingest_index_candles")
    return ingest.ingest_index_candles(store, _t(spark, root, "payloads"), interval)


def index_backfill_until_current(spark, root):
    """Page forward from each index watermark until no series advances."""
    store = _store(spark, root, "index_backfill")
    return ingest.index_backfill_until_current(store, _t(spark, root, "payloads"))


def write_index_by_year(spark, root):
    """De-duplicated index bars written one partition per year, read back."""
    return ingest.write_index_by_year(_t(spark, root, "index_candles"),
                                      work_folder(spark, "index_by_year") + "/index_candles")


def tag_option_candles(spark, root):
    """Stored option bars re-tagged, with the legacy tag alongside."""
    return cd.retag_option_candles(_t(spark, root, "option_candles"))


def tag_index_candles(spark, root):
    """Stored index bars tagged for the shared market-data table."""
    return cd.tag_index_candles(_t(spark, root, "index_candles"))


def price_index_legacy_diff(spark, root):
    """Names whose price-index tag differs from the legacy rule."""
    return cd.price_index_legacy_diff(_t(spark, root, "option_candles"))


# ------------------------------------------------------------------ index series quality

def index_slice(spark, root, index_name="BTCUSDT", year=2024, exchange=None):
    """One symbol's stored bars for one calendar year."""
    return q.index_slice(_t(spark, root, "index_candles"), index_name, year, exchange)


def distinct_years(spark, root):
    """Calendar years per index series with row and bar counts."""
    return q.distinct_years(_t(spark, root, "index_candles"))


def index_gaps(spark, root, year=None):
    """Holes between consecutive bars inside each index series-year."""
    return q.index_gaps(_t(spark, root, "index_candles"), year)


def leading_gaps(spark, root, year=None):
    """Missing minutes from 1 January to each series' first bar of the year."""
    return q.leading_gaps(_t(spark, root, "index_candles"), year)


def missing_minutes(spark, root):
    """Per index series and year: bars, hole minutes and leading minutes."""
    return q.missing_minutes(_t(spark, root, "index_candles"))


def index_daily_coverage(spark, root):
    """Stored and missing minutes per index series and day."""
    return q.index_daily_coverage(_t(spark, root, "index_candles"))


def common_outages(spark, root, min_series=2):
    """Spans in which several series of an exchange lack bars at once."""
    return q.common_outages(_t(spark, root, "index_candles"), min_series)


def first_incomplete_year(spark, root, start_year=2023, as_of=AS_OF):
    """First year from ``start_year`` not ending on 31 December 23:59, per series."""
    return q.first_incomplete_year(_t(spark, root, "index_candles"), start_year, as_of)


def gap_backfill_plan(spark, root, page_size=500):
    """Request pages that refetch every missing index minute."""
    return q.gap_backfill_plan(_t(spark, root, "index_candles"), page_size)


def bar_duplicate_audit(spark, root):
    """Series with repeated bar keys: repeats and conflicting copies."""
    return q.bar_duplicate_audit(_t(spark, root, "option_candles"), _t(spark, root, "index_candles"))


def bar_sanity_audit(spark, root):
    """Stored rows breaking price sanity, with the first failing rule."""
    return q.bar_sanity_audit(_t(spark, root, "option_candles"), _t(spark, root, "index_candles"))


# ------------------------------------------------------------------ point in time and reports

def latest_option_bar(spark, root, as_of=AS_OF):
    """Latest stored bar at or before ``as_of`` per option."""
    return an.latest_option_bar(_t(spark, root, "option_candles"), as_of)


def option_snapshot(spark, root, as_of=AS_OF):
    """Per option: terms, last bar, underlying price, volatility and maturity."""
    return an.option_snapshot(_t(spark, root, "option_catalog"), _t(spark, root, "option_candles"),
                              _t(spark, root, "payloads"), as_of)


def index_price_at(spark, root, as_of=AS_OF):
    """Index price at each lookup time, from a quote or the first bar after."""
    return an.index_price_at(_t(spark, root, "price_lookups"), _t(spark, root, "index_candles"),
                             _t(spark, root, "payloads"), as_of)


def resample_option_candles(spark, root, interval="5m"):
    """Stored option bars as coarser candles per instrument."""
    return an.resample_option_candles(_t(spark, root, "option_candles"), interval)


def resample_index_candles(spark, root, interval="1h"):
    """Stored index bars as coarser candles per series."""
    return an.resample_index_candles(_t(spark, root, "index_candles"), interval)


def top_option_series(spark, root, k=20):
    """The ``k`` option instruments with the most distinct bars."""
    return an.top_option_series(_t(spark, root, "option_candles"), k)


def underlying_activity(spark, root):
    """Instruments, rows and bars per underlying, with its share of rows."""
    return an.underlying_activity(_t(spark, root, "option_candles"))


def approx_active_instruments_daily(spark, root):
    """Estimated distinct instruments with bars per day."""
    return an.approx_active_instruments_daily(_t(spark, root, "option_candles"))


def approx_bar_range_quantiles(spark, root):
    """Estimated quantiles of the relative bar range per underlying."""
    return an.approx_bar_range_quantiles(_t(spark, root, "option_candles"))


def option_bars_with_underlying(spark, root):
    """Each option bar with its underlying index close of the same minute."""
    return an.option_bars_with_underlying(_t(spark, root, "option_candles"), _t(spark, root, "index_candles"))


def realized_volatility(spark, root):
    """Yearly volatility of each index series per UTC day, from its minute bars."""
    return vol.realized_volatility(_t(spark, root, "index_candles"))


def implied_volatility_surface(spark, root, as_of=AS_OF):
    """Volatility implied by the last bar of every option that expires after ``as_of``."""
    return vol.implied_volatility_surface(_t(spark, root, "option_catalog"), _t(spark, root, "option_candles"),
                                          _t(spark, root, "payloads"), as_of)


def decayed_volatility(spark, root, half_life=60.0):
    """Volatility of each index at every minute, older returns fading."""
    return vol.decayed_volatility(_t(spark, root, "index_candles"), half_life)


def index_lead_lag(spark, root, max_lag=30, min_returns=500):
    """Per pair of index series: which one moves first, and how closely the other follows."""
    return comovement.index_lead_lag(_t(spark, root, "index_candles"), max_lag, min_returns)


def implied_forwards(spark, root, as_of=AS_OF):
    """Forward price and discount per underlying and expiry, from calls and puts with equal strikes."""
    return vol.implied_forwards(implied_volatility_surface(spark, root, as_of))


def fitted_volatility_smile(spark, root, as_of=AS_OF):
    """Smooth volatility smile per underlying and expiry, fitted to the implied volatilities."""
    return smile.fitted_volatility_smile(implied_volatility_surface(spark, root, as_of))


def settle_expired_options(spark, root, as_of=AS_OF):
    """Delivery price and payoff of every expired option."""
    return settlement.settle_expired_options(_t(spark, root, "option_catalog"), _t(spark, root, "index_candles"), as_of)


def option_backtest_table(spark, root, as_of=AS_OF):
    """Every option at every hour of its life, as it was known then, with its final payoff."""
    return settlement.option_backtest_table(_t(spark, root, "option_catalog"), _t(spark, root, "option_candles"),
                                            _t(spark, root, "index_candles"), as_of)


def landing_report(spark, root):
    """Per candle endpoint and fetch day: responses, outcomes and bars."""
    return landing.landing_report(_t(spark, root, "payloads"))


# ------------------------------------------------------------------ run log

def load_run_log(spark, root):
    """Typed cycle records parsed from run-log lines."""
    return runlog.load_run_log(_t(spark, root, "run_log"))


def append_cycle_log(spark, root):
    """Cycle records rendered back into run-log lines and appended, one file per session."""
    target = work_folder(spark, "run_log") + "/run_log"
    runlog.append_to_run_log(runlog.load_run_log(_t(spark, root, "run_log")), target)
    return runlog.read_run_log_files(spark, f"{target}/*/*")


def stage_profile(spark, root):
    """Per cycle and stage: seconds and memory peaks."""
    return rs.stage_profile(runlog.load_run_log(_t(spark, root, "run_log")))


def session_stats(spark, root):
    """Per collector session: cycles, time and throughput."""
    return rs.session_stats(runlog.load_run_log(_t(spark, root, "run_log")))


def running_totals(spark, root):
    """Cycle number and cumulative running time within each session."""
    return rs.running_totals(runlog.load_run_log(_t(spark, root, "run_log")))


# ------------------------------------------------------------------ lake and SQL

# Default question asked of the lake: activity per underlying and feed, and how much of it the catalog lists.
LAKE_SUMMARY_SQL = """
WITH per_series AS (
  SELECT price_index, instrument_type, coalesce(instrument_id, index_name) AS series, instrument_id,
         count(*) AS rows, min(timestamp) AS first_bar, max(timestamp) AS last_bar
  FROM market_data
  GROUP BY price_index, instrument_type, coalesce(instrument_id, index_name), instrument_id
), listed AS (SELECT DISTINCT instrument_id FROM option_catalog)
SELECT price_index, instrument_type, sum(rows) AS rows, count(DISTINCT series) AS series,
       count(DISTINCT listed.instrument_id) AS listed_series,
       min(first_bar) AS first_bar, max(last_bar) AS last_bar
FROM per_series LEFT JOIN listed ON per_series.instrument_id = listed.instrument_id
GROUP BY price_index, instrument_type
"""


def sql_over_lake(spark, root, sql=LAKE_SUMMARY_SQL, args=None):
    """A user's SELECT over the catalog, both candle tables and the unified lake view."""
    catalog = _t(spark, root, "option_catalog")
    options = _t(spark, root, "option_candles")
    indexes = _t(spark, root, "index_candles")
    tables = {"option_catalog": catalog, "option_candles": options, "index_candles": indexes,
              "market_data": lake.unified_market_data(options, indexes)}
    return lake.sql_over_tables(spark, sql, tables, args)


# ------------------------------------------------------------------ streaming

def _stream_store(spark, root, job):
    store = _store(spark, root, job)
    return store, store.path(f"_checkpoints/{job}")


def stream_new_option_bars(spark, root):
    """Newly landed option bars appended as responses stream in."""
    store, ckpt = _stream_store(spark, root, "stream_new_option_bars")
    return streams.stream_new_option_bars(store, f"{root}/payloads*.parquet", ckpt)


def stream_new_index_bars(spark, root):
    """Newly landed index bars appended by year as responses stream in."""
    store, ckpt = _stream_store(spark, root, "stream_new_index_bars")
    return streams.stream_new_index_bars(store, f"{root}/payloads*.parquet", ckpt)


def stream_resampled_candles(spark, root, interval="1h"):
    """Coarser index candles revised as new bars stream in."""
    store, ckpt = _stream_store(spark, root, "stream_resampled_candles")
    return streams.stream_resampled_candles(store, f"{root}/payloads*.parquet", ckpt, interval)


def stream_index_watermarks(spark, root):
    """Running last bar per index series over a stream of stored bars."""
    store, ckpt = _stream_store(spark, root, "stream_index_watermarks")
    return streams.stream_index_watermarks(spark, f"{root}/index_candles*.parquet",
                                           store.path("index_watermarks"), ckpt)


def stream_payload_rejects(spark, root):
    """Candle responses that yield no bars, quarantined as they stream in."""
    store, ckpt = _stream_store(spark, root, "stream_payload_rejects")
    return streams.stream_payload_rejects(spark, f"{root}/payloads*.parquet", store.path("payload_rejects"), ckpt)


def stream_catalog_changes(spark, root):
    """Newly listed instruments added as listing responses stream in."""
    store, ckpt = _stream_store(spark, root, "stream_catalog_changes")
    return streams.stream_catalog_changes(store, f"{root}/payloads*.parquet", ckpt)


def ingest_stream(spark, root, as_of=AS_OF):
    """The whole collector cycle per micro-batch; the per-step report."""
    store, ckpt = _stream_store(spark, root, "ingest_stream")
    return streams.ingest_stream(store, f"{root}/payloads*.parquet", ckpt, as_of)


# ------------------------------------------------------------------ collector cycle pieces

def market_data_lake(spark, root):
    """Option and index bars written into the partitioned shared lake, read back."""
    target = work_folder(spark, "market_data") + "/market_data"
    data = lake.unified_market_data(_t(spark, root, "option_candles"), _t(spark, root, "index_candles"))
    lake.write_market_data(data, target)
    return lake.read_market_data(spark, target)


def listing_requests(spark, root):
    """Listing requests to land next (expired, then active) for every reported currency."""
    return catalog_jobs.listing_requests(_t(spark, root, "payloads"))


def collector_cycle(spark, root, as_of=AS_OF):
    """One whole collection cycle over the landed responses; rows written and failed per stage."""
    return cycle.collector_cycle(_store(spark, root, "collector_cycle"), _t(spark, root, "payloads"), as_of)


def option_load_cycle(spark, root):
    """The collector's option load: expired instruments first, then active ones, on one store."""
    store = _store(spark, root, "option_load_cycle")
    return ingest.option_load_cycle(store, _t(spark, root, "payloads"))


def index_quote_staleness(spark, root, as_of=AS_OF):
    """Age at ``as_of`` of the latest quote and the latest stored bar per price index."""
    return an.index_quote_staleness(_t(spark, root, "index_candles"), _t(spark, root, "payloads"), as_of)


def candle_requests(spark, root, end=AS_OF):
    """Exchange requests for every planned option window, index page and index gap page."""
    return requests.candle_requests(_t(spark, root, "option_catalog"), _t(spark, root, "option_candles"),
                                    _t(spark, root, "index_candles"), _t(spark, root, "payloads"), end)
