"""Run-log parsing, rendering and statistics."""

from optlake.operators import runstats as rs
from optlake.sources import runlog
from tests.conftest import ts

HEADER = runlog.HEADER
# Run-log lines made up for the test, including a blank line and a truncated record.
LINES = [
    ("20240810-0030.csv", 1, HEADER),
    ("20240810-0030.csv", 2, "2024-08-10 00:51:44.213111|2024-08-10 00:30:40.082231|0:21:04.138809|"
                            "2024-08-10 00:30:40.082231|2024-08-10 00:51:44.213040|0:21:04.130809|3980|2444|"
                            '{"option_load": [300.5, 259.0], "index_load": [2500.0, 187.6]}'),
    ("20240810-0030.csv", 3, ""),
    ("20240810-0030.csv", 4, "2024-08-11 01:00:00.000000|2024-08-10 00:30:40.082231|1 day, 0:29:19.917769|"
                            "2024-08-11 00:00:00|2024-08-11 01:00:00.000000|1:00:00.000000|10|0|"
                            '{"option_load_db": [100.0, 3600.0]}'),
    # A session cut short: the last record is truncated.
    ("20240810-0030.csv", 5, "2024-08-11 02:00:00.000000|2024-08-10 00:30:40.082231|1 day, 1:2"),
    ("20240901-0000.csv", 1, HEADER),
    ("20240901-0000.csv", 2, "2024-09-01 00:10:00.5|2024-09-01 00:00:00.000000|2 days, 0:10:00.5|"
                            "2024-09-01 00:00:00.000000|2024-09-01 00:10:00.500000|2 days, 0:10:00.5|7|1|{}"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no int, line string")


def test_parse_and_quarantine(spark):
    records, rejects = runlog.parse_run_log(_lines(spark))
    recs = {(r.file_name, r.line_no): r for r in records.collect()}
    assert set(recs) == {("20240810-0030.csv", 2), ("20240810-0030.csv", 4), ("20240901-0000.csv", 2)}
    assert recs[("20240810-0030.csv", 4)].running_time == 86400 + 29 * 60 + 19.917769
    assert recs[("20240901-0000.csv", 2)].iteration_duration == 2 * 86400 + 600.5
    assert recs[("20240810-0030.csv", 2)].memory_usage["option_load"] == [300.5, 259.0]
    reasons = {(r.file_name, r.line_no): r.reason for r in rejects.collect()}
    assert reasons[("20240810-0030.csv", 5)] == "unparsable"
    assert reasons[("20240810-0030.csv", 3)] == "blank"


def test_render_round_trip(spark):
    records = runlog.load_run_log(_lines(spark))
    rendered = runlog.append_cycle_log(records)
    headers = rendered.where("line_no = 1").collect()
    assert {h.line for h in headers} == {HEADER}
    back = runlog.load_run_log(rendered)
    strip = ["log_timestamp", "session_start", "running_time", "iteration_start", "iteration_end",
             "iteration_duration", "data_written", "data_failed"]
    a = sorted(tuple(r) for r in records.select(*strip).collect())
    b = sorted(tuple(r) for r in back.select(*strip).collect())
    assert a == b
    assert "1 day, 0:29:19.917769" in " ".join(r.line for r in rendered.collect())


def test_files_round_trip(spark, scratch):
    records = runlog.load_run_log(_lines(spark))
    rendered = runlog.append_cycle_log(records)
    runlog.write_run_log(rendered, f"{scratch}/log")
    lines = runlog.read_run_log_files(spark, f"{scratch}/log/*/*")
    assert sorted(tuple(r) for r in lines.collect()) == sorted(tuple(r) for r in rendered.collect())
    assert runlog.load_run_log(lines).count() == records.count()


def test_statistics(spark):
    records = runlog.load_run_log(_lines(spark))
    stats = {r.session_start: r for r in rs.session_stats(records).collect()}
    s = stats[ts("2024-08-10 00:30:40.082231")]
    assert s.cycles == 2 and s.rows_failed == 2444
    assert s.mean_minutes == round((1264.130809 + 3600) / 60 / 2, 2)
    empty = stats[ts("2024-09-01 00:00:00")]
    assert empty.rows_per_minute is not None
    totals = sorted((r.cycle_no, r.cumulative_seconds) for r in rs.running_totals(records).collect()
                    if r.file_name == "20240810-0030.csv")
    assert totals == [(1, 1264.130809), (2, 1264.130809 + 3600.0)]
    prof = rs.stage_profile(records).collect()
    cycle = [p for p in prof if p.iteration_start == ts("2024-08-10 00:30:40.082231")]
    assert {p.cycle_memory_mib for p in cycle} == {2800.5}
