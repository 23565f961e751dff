"""The collector's run log: pipe-delimited cycle records, parsed and rendered.

A file holds one session: a header line (with a space after each pipe) and
one record per cycle with nine fields — four timestamps, two durations
(``H:MM:SS.ffffff`` optionally preceded by ``N day(s), ``), two counters and
a JSON object mapping stage name to ``[MiB peak, seconds]``.
Parsing and rendering are column expressions; a file is read with its line
numbers by splitting each file's text in Spark.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Header line written at the top of every run-log file.
HEADER = ("log_timestamp| session_start| running_time| iteration_start| iteration_end| "
          "iteration_duration| data_written| data_failed| memory_usage")
FIELDS = ["log_timestamp", "session_start", "running_time", "iteration_start", "iteration_end",
          "iteration_duration", "data_written", "data_failed", "memory_usage"]
TIMESTAMP_FIELDS = ["log_timestamp", "session_start", "iteration_start", "iteration_end"]
DURATION_FIELDS = ["running_time", "iteration_duration"]
COUNTER_FIELDS = ["data_written", "data_failed"]
MEMORY_TYPE = "map<string,array<double>>"

_TS_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
_DUR_RE = r"^(?:(\d+) days?, )?(\d+):(\d{2}):(\d{2}(?:\.\d{1,6})?)$"
_INT_RE = r"^-?\d+$"


def _timestamp(s: Column) -> Column:
    return F.when(s.rlike(_TS_RE), F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")))


def _duration(s: Column) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(s, _DUR_RE, i)
    days = F.when(part(1) == "", F.lit(0.0)).otherwise(part(1).cast("double"))
    secs = days * 86400 + part(2).cast("double") * 3600 + part(3).cast("double") * 60 + part(4).cast("double")
    return F.when(s.rlike(_DUR_RE), secs)


def _memory(s: Column) -> Column:
    parsed = F.from_json(s, MEMORY_TYPE)
    pairs_ok = F.forall(F.map_values(parsed), lambda v: (F.size(v) == 2) & v[0].isNotNull() & v[1].isNotNull())
    return F.when(F.try_parse_json(s).isNotNull() & F.startswith(s, F.lit("{"))
                  & F.coalesce(pairs_ok, F.lit(False)), parsed)


def parse_run_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into typed cycle records and quarantined lines.

    Returns ``(records, rejects)``; rejects keep ``file_name``, ``line_no``,
    the line and a ``reason`` ('blank', 'header' or 'unparsable').
    """
    parts = F.split(F.col("line"), r"\|")
    staged = lines.select("file_name", "line_no", "line", parts.alias("_p"))
    typed = []
    for i, name in enumerate(FIELDS):
        field = F.trim(F.get(F.col("_p"), i))
        if name in TIMESTAMP_FIELDS:
            typed.append(_timestamp(field).alias(name))
        elif name in DURATION_FIELDS:
            typed.append(_duration(field).alias(name))
        elif name in COUNTER_FIELDS:
            typed.append(F.when(field.rlike(_INT_RE), field.try_cast("bigint")).alias(name))
        else:
            typed.append(_memory(field).alias(name))
    parsed = staged.select("file_name", "line_no", "line", F.size("_p").alias("_n"), *typed)
    complete = F.col("_n") == 9
    for name in FIELDS:
        complete = complete & F.col(name).isNotNull()
    reason = (F.when(F.trim(F.col("line")) == "", "blank")
              .when(F.startswith(F.ltrim(F.col("line")), F.lit("log_timestamp")), "header")
              .when(~F.coalesce(complete, F.lit(False)), "unparsable"))
    classified = parsed.withColumn("reason", F.when(F.col("line").isNull(), "blank").otherwise(reason))
    records = classified.where(F.col("reason").isNull()).select("file_name", "line_no", *FIELDS)
    rejects = classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return records, rejects


def load_run_log(lines: DataFrame) -> DataFrame:
    """Typed cycle records of every record line."""
    return parse_run_log(lines)[0]


def _fmt_duration(seconds: Column) -> Column:
    micros = F.round(seconds * F.lit(1_000_000)).cast("bigint")
    days = F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
    rest = micros - days * F.lit(86_400_000_000)
    h = F.floor(rest / F.lit(3_600_000_000)).cast("bigint")
    m = F.floor((rest % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("bigint")
    s = F.floor((rest % F.lit(60_000_000)) / F.lit(1_000_000)).cast("bigint")
    us = rest % F.lit(1_000_000)
    clock = F.format_string("%d:%02d:%02d.%06d", h, m, s, us)
    prefix = F.when(days == 1, F.lit("1 day, ")).when(days > 1, F.concat(days.cast("string"), F.lit(" days, ")))
    return F.concat(F.coalesce(prefix, F.lit("")), clock)


def _fmt_ts(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def _fmt_memory(memory: Column) -> Column:
    """Stage map as the collector writes it: ``{"stage": [MiB, seconds], ...}`` with spaces."""
    def entry(e: Column) -> Column:
        key = F.regexp_extract(F.to_json(F.array(e["key"])), r"^\[(.*)\]$", 1)
        values = F.array_join(F.transform(e["value"], lambda v: v.cast("string")), ", ")
        return F.concat(key, F.lit(": ["), values, F.lit("]"))
    return F.concat(F.lit("{"), F.array_join(F.transform(F.map_entries(memory), entry), ", "), F.lit("}"))


def render_record(records: DataFrame) -> Column:
    """The run-log line of a typed record (nine fields joined by '|')."""
    fields = []
    for name in FIELDS:
        if name in TIMESTAMP_FIELDS:
            fields.append(_fmt_ts(F.col(name)))
        elif name in DURATION_FIELDS:
            fields.append(_fmt_duration(F.col(name)))
        elif name in COUNTER_FIELDS:
            fields.append(F.col(name).cast("string"))
        else:
            fields.append(_fmt_memory(F.col(name)))
    return F.concat_ws("|", *fields)


def append_cycle_log(records: DataFrame, written: DataFrame | None = None) -> DataFrame:
    """Records rendered back into run-log lines that continue each session's file.

    ``written`` holds the lines of the log so far. A session without any gets
    the header as line 1; records follow the last line in order of
    ``iteration_start``, then original ``line_no``. The window is partitioned
    by file (one session).
    """
    w = Window.partitionBy("file_name").orderBy("iteration_start", "line_no")
    body = records.select("file_name", (F.row_number().over(w) + 1).cast("int").alias("line_no"),
                          render_record(records).alias("line"))
    sessions = records.select("file_name").distinct()
    if written is not None:
        last = written.groupBy("file_name").agg(F.max("line_no").alias("_last"))
        body = body.join(last, "file_name", "left") \
            .withColumn("line_no", F.col("line_no") + F.coalesce(F.col("_last") - 1, F.lit(0))).drop("_last")
        sessions = sessions.join(last, "file_name", "left_anti")
    headers = sessions.select("file_name", F.lit(1).alias("line_no"), F.lit(HEADER).alias("line"))
    return headers.unionByName(body)


def append_to_run_log(records: DataFrame, path: str) -> None:
    """Append cycle records to the run log below ``path``; one writer at a time."""
    try:
        written = read_run_log_files(records.sparkSession, f"{path}/*/*")
    except AnalysisException:
        written = None
    write_run_log(append_cycle_log(records, written), path)


def read_run_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of run-log files (``file_name``, 1-based ``line_no``, ``line``).

    Each file is one small session log, or one append to it, read whole and
    split into numbered lines.
    """
    source = F.input_file_name()
    files = spark.read.text(path, wholetext=True).where(F.col("value") != "").select(
        _session_file_name(source).alias("file_name"),
        F.coalesce(F.regexp_extract(source, r"/from_line=(\d+)/", 1).try_cast("int"), F.lit(1)).alias("first"),
        F.regexp_replace("value", r"\r?\n\z", "").alias("value"))
    lines = files.select("file_name", "first", F.posexplode(F.split("value", "\r?\n")).alias("i", "line"))
    return lines.select("file_name", (F.col("first") + F.col("i")).cast("int").alias("line_no"), "line")


def _session_file_name(path: Column) -> Column:
    """The session's file name: the ``file_name=<name>`` folder a writer made, else the file itself."""
    folder = F.regexp_extract(path, r"/file_name=([^/]+)/", 1)
    plain = F.element_at(F.split(path, "/"), -1)
    return F.when(folder != "", F.url_decode(folder)).otherwise(plain)


def write_run_log(lines: DataFrame, path: str) -> None:
    """Append rendered lines, one text file per session, under ``path/file_name=<name>/from_line=<first>``."""
    first = F.min("line_no").over(Window.partitionBy("file_name"))
    ordered = lines.withColumn("from_line", first).repartition("file_name") \
        .sortWithinPartitions("file_name", "from_line", "line_no")
    ordered.select("file_name", "from_line", "line").write.mode("append").partitionBy("file_name", "from_line").text(path)
