"""One whole collection cycle over landed responses, with its report and run-log record."""

from __future__ import annotations

import resource
import time
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optlake.operators.catalog import select_instruments
from optlake.plans import catalog_jobs, ingest
from optlake.plans.store import Store, new_id
from optlake.sources import payloads as pl
from optlake.sources import runlog

REPORT_DDL = "stage_no int, stage string, rows_written bigint, rows_failed bigint"
_RECORD_DDL = ("file_name string, line_no int, log_timestamp timestamp, session_start timestamp, running_time double, "
               "iteration_start timestamp, iteration_end timestamp, iteration_duration double, data_written bigint, "
               "data_failed bigint, memory_usage map<string,array<double>>")
# Stages that write bars; the run log's counters are their sums.
_BAR_STAGES = ("expired_options", "active_options", "indexes")


def collector_cycle(store: Store, payloads: DataFrame, as_of: datetime | str,
                    session_start: datetime | None = None) -> DataFrame:
    """Catalog, status, expired options, active options, indexes: each on the store the last one left.

    Returns one row per stage: catalog rows added, catalog rows with a changed
    flag, then bars appended; and beside them the listings that added no row
    and the decoded bars that were not appended. The cycle's record goes to
    the run log of the session that began at ``session_start`` (UTC; this
    cycle's start unless given). Running it again adds no instrument and no bar.
    """
    load_id = new_id()
    began = datetime.now(timezone.utc)

    def catalog() -> tuple[int, int]:
        before = store.catalog().count()
        added = catalog_jobs.sync_catalog(store, payloads).count() - before
        return added, pl.decode_instruments(payloads).count() - added

    def status() -> tuple[int, int]:
        before = store.catalog()
        return catalog_jobs.refresh_status(store, as_of).exceptAll(before).count(), 0

    def options(is_active: bool) -> tuple[int, int]:
        qualifying = select_instruments(store.catalog(), is_active, False)
        landed = pl.decode_option_candles(payloads).join(qualifying, "instrument_id", "left_semi").count()
        name = "active" if is_active else "expired"
        added = ingest.load_options(store, payloads, is_active, False, f"{load_id}-{name}").count()
        return added, landed - added

    def indexes() -> tuple[int, int]:
        added = ingest.ingest_index_candles(store, payloads, load_id=f"{load_id}-index").count()
        return added, pl.decode_index_candles(payloads).count() - added

    stages: dict[str, Callable[[], tuple[int, int]]] = {
        "catalog": catalog, "status": status, "expired_options": lambda: options(False),
        "active_options": lambda: options(True), "indexes": indexes}
    ingest.quarantine(store, payloads, load_id)
    report, usage = [], {}
    for number, (stage, run) in enumerate(stages.items(), start=1):
        clock = time.monotonic()
        report.append((number, stage, *run()))
        usage[stage] = [_peak_mib(), round(time.monotonic() - clock, 3)]
    _log_cycle(store, report, usage, began, session_start or began)
    return store.spark.createDataFrame(report, REPORT_DDL)


def _peak_mib() -> float:
    """Peak memory of the Python process that runs the cycle, in MiB."""
    return round(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss / 1024, 1)


def _log_cycle(store: Store, report: list[tuple], usage: dict[str, list[float]], began: datetime,
               session_start: datetime) -> None:
    if session_start.tzinfo is None:
        session_start = session_start.replace(tzinfo=timezone.utc)
    ended = datetime.now(timezone.utc)
    written, failed = (sum(row[i] for row in report if row[1] in _BAR_STAGES) for i in (2, 3))
    record = (f"{session_start:%Y%m%d-%H%M}.csv", 1, ended, session_start, (ended - session_start) / timedelta(seconds=1),
              began, ended, (ended - began) / timedelta(seconds=1), written, failed, usage)
    runlog.append_to_run_log(store.spark.createDataFrame([record], _RECORD_DDL), store.path("run_log"))
