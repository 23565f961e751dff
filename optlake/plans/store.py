"""Where a deployment's tables live.

A stored table is read from an optional read-only base location (for example
an existing extract) plus the table's folder below the store's writable
root. Jobs only ever add folders below the root: candle loads append a
``load_id=<id>`` partition, catalog refreshes write a new
``version=<id>`` folder. A load that is replayed with the same id
overwrites only its own partition, so a retried micro-batch cannot add a key
twice.

Beside each candle table the store keeps two small logs: ``<table>_watermarks``
(the last bar time per series recorded by every load, read instead of
rescanning the bars) and ``<table>_stream`` (candidate copies written by
streaming loads, of which the best per key belongs to the table).

Compaction starts a new generation of a table: its rows, rewritten into few files,
take the place of the base, and later loads go to a folder of their own. A one-row log
names the current generation, so readers see the old one until the new one is whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from optlake.functions.columns import timestamp_of
from optlake.sources.schemas import (
    CATALOG_DDL,
    CATALOG_NAMES,
    INDEX_CANDLE_DDL,
    INDEX_CANDLE_NAMES,
    OPTION_CANDLE_DDL,
    OPTION_CANDLE_NAMES,
)

# Key of each table's streamed-candidate log.
STREAM_KEYS = {
    "option_candles": ["instrument_id", "timestamp"],
    "index_candles": ["exchange", "index_name", "timestamp"],
    "option_catalog": ["instrument_id"],
}

# Year partition column of each table's appended loads.
YEAR_PARTITION = {"option_candles": "p_year", "index_candles": "year"}

# Key of each table's high-water marks (last stored bar time).
WATERMARK_KEYS = {
    "option_candles": ["instrument_id"],
    "index_candles": ["exchange", "index_name"],
}

# Schema (DDL and column order) of each stored table.
STORED = {
    "option_catalog": (CATALOG_DDL, CATALOG_NAMES),
    "option_candles": (OPTION_CANDLE_DDL, OPTION_CANDLE_NAMES),
    "index_candles": (INDEX_CANDLE_DDL, INDEX_CANDLE_NAMES),
}


# Stands for the base catalog where no written version is current.
BASE_CATALOG = ""

# Load ids of marks derived from a whole table start with this.
BOOTSTRAP = "b"


def new_id() -> str:
    """A fresh load or version id: UTC time first, so ids sort in creation order.

    The leading letter keeps partition discovery from reading an id as a number.
    """
    now = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"v{now}-{uuid.uuid4().hex[:8]}"


@dataclass
class Store:
    """Stored tables: read-only ``base`` locations plus folders below ``root``."""

    spark: SparkSession
    root: str
    base: Mapping[str, str] = field(default_factory=dict)
    catalog_version: str | None = None

    def path(self, name: str) -> str:
        """Folder of table or log ``name`` below the store's root."""
        return f"{self.root.rstrip('/')}/{name}"

    def generation(self, name: str) -> str | None:
        """Name of the current generation of a table; None while it was never compacted."""
        try:
            return self.spark.read.parquet(self.path(f"{name}_generations")).agg(F.max("load_id")).first()[0]
        except AnalysisException:
            return None

    def loads_path(self, name: str) -> str:
        """Folder of a table's loads, or of its streamed candidates, in the current generation."""
        table = name.removesuffix("_stream")
        generation = self.generation(table) if table in WATERMARK_KEYS else None
        return self.path(name if generation is None else f"{table}_compacted/{generation}/{name}")

    def _base(self, name: str) -> DataFrame | None:
        """Rows that the current generation started with."""
        generation = self.generation(name)
        if generation is not None:
            return self.spark.read.parquet(self.path(f"{name}_compacted/{generation}/rows"))
        return self.spark.read.parquet(self.base[name]) if name in self.base else None

    def replace(self, name: str, rows: DataFrame) -> None:
        """Start a new generation of a candle table with ``rows``, in few files ordered by time.

        Nothing may write to the table meanwhile. If the job ends early, the old
        generation stays current; its files are never removed here.
        """
        generation = new_id()
        rows.repartitionByRange("timestamp").sortWithinPartitions("timestamp") \
            .write.parquet(self.path(f"{name}_compacted/{generation}/rows"))
        self.write_load(f"{name}_generations", self.spark.range(1), generation, [])

    def _read_folder(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.loads_path(name))
        except AnalysisException:
            return None

    def read(self, name: str, exclude_load: str | None = None, include_streams: bool = True,
             time_range: tuple[int | datetime, int | datetime] | None = None) -> DataFrame:
        """The whole stored table: base rows, every batch load and the streamed rows.

        Streamed rows live in ``<name>_stream`` as a log of candidate copies;
        only the winning copy of each key is part of the table. ``time_range``
        (inclusive; epoch microseconds, or UTC datetimes) limits the read: a timestamp range for Parquet row-group
        skipping, plus a year filter on the loads' year partitions so folders
        of other years are never listed.
        """
        if name == "option_catalog":
            return self.catalog()
        ddl, names = STORED[name]
        in_range = F.lit(True)
        in_years = F.lit(True)
        if time_range is not None:
            lo, hi = (F.timestamp_micros(F.lit(bound)) if isinstance(bound, int) else timestamp_of(bound) for bound in time_range)
            in_range = F.col("timestamp").between(lo, hi)
            in_years = F.col(YEAR_PARTITION[name]).between(F.year(lo), F.year(hi))
        parts = []
        base = self._base(name)
        if base is not None:
            parts.append(base.where(in_range).select(*names))
        appended = self._read_folder(name)
        if appended is not None:
            if exclude_load is not None:
                appended = appended.where(F.col("load_id") != exclude_load)
            parts.append(appended.where(in_years & in_range).select(*names))
        if include_streams:
            streamed = self.read_log_winners(f"{name}_stream", STREAM_KEYS[name], where=in_range)
            if streamed is not None:
                parts.append(streamed.select(*names))
        if not parts:
            return self.spark.createDataFrame([], ddl)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def use_catalog_without(self, load_id: str) -> None:
        """Make the latest catalog version current that the load ``load_id`` did not write."""
        versions = self._read_folder("option_catalog")
        if versions is not None:
            latest = versions.where(~F.col("version").contains(load_id)).agg(F.max("version")).first()[0]
            self.catalog_version = BASE_CATALOG if latest is None else str(latest)

    def catalog(self, include_streams: bool = True) -> DataFrame:
        """The current catalog version (the base catalog until one is written), with streamed instruments.

        The current version is the one with the greatest name; names start with
        the UTC time of writing.
        """
        if self.catalog_version is None:
            versions = self._read_folder("option_catalog")
            if versions is not None:
                latest = versions.agg(F.max("version")).first()[0]
                self.catalog_version = None if latest is None else str(latest)
        if self.catalog_version not in (None, BASE_CATALOG):
            stored = self.spark.read.parquet(f"{self.path('option_catalog')}/version={self.catalog_version}").select(*CATALOG_NAMES)
        elif "option_catalog" in self.base:
            stored = self.spark.read.parquet(self.base["option_catalog"]).select(*CATALOG_NAMES)
        else:
            stored = self.spark.createDataFrame([], CATALOG_DDL)
        streamed = self.read_log_winners("option_catalog_stream", STREAM_KEYS["option_catalog"]) if include_streams else None
        if streamed is None:
            return stored
        return stored.unionByName(streamed.select(*CATALOG_NAMES).join(stored.select("instrument_id"), "instrument_id", "left_anti")
                                  .select(*CATALOG_NAMES))

    def write_catalog(self, catalog: DataFrame, version: str | None = None) -> DataFrame:
        """Write ``catalog`` as a new version, make it current and return it as stored."""
        version = version or new_id()
        target = f"{self.path('option_catalog')}/version={version}"
        catalog.select(*CATALOG_NAMES).write.mode("overwrite").parquet(target)
        self.catalog_version = version
        return self.catalog()

    def write_load(self, name: str, rows: DataFrame, load_id: str, partition_by: list[str]) -> None:
        """Write ``rows`` as load ``load_id`` of table ``name``.

        Re-running the same load id replaces its own partition only.
        """
        out = rows.withColumn("load_id", F.lit(load_id))
        if partition_by:
            # Cluster by the partition folders; adaptive execution splits hot ones.
            out = out.hint("rebalance", *partition_by)
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_id", *partition_by).parquet(self.loads_path(name)))

    def append(self, name: str, rows: DataFrame, load_id: str, partition_by: list[str]) -> DataFrame:
        """Write ``rows`` as load ``load_id`` of table ``name`` and return exactly those rows."""
        self.write_load(name, rows, load_id, partition_by)
        try:
            return self.spark.read.parquet(f"{self.loads_path(name)}/load_id={load_id}").select(*rows.columns)
        except AnalysisException:
            return self.spark.createDataFrame([], rows.schema)

    def watermarks(self, name: str, exclude_load: str | None = None) -> DataFrame:
        """Last stored bar time per series, from the table's high-water-mark log.

        Every load records the maxima of the rows it appended, so planning
        reads a table with one row per series and load instead of scanning the
        bars. The first call on a store derives the log from the whole table.
        A load that failed after writing bars but before recording them
        leaves a mark that is too early; that only re-requests bars, which
        the stored-key check then rejects.
        """
        keys = WATERMARK_KEYS[name]
        log_name = f"{name}_watermarks"
        log = self._read_folder(log_name)
        if log is None:
            start = self.read(name, exclude_load=exclude_load, include_streams=True)
            self.record_watermarks(name, start, f"{BOOTSTRAP}{new_id()}")
            log = self._read_folder(log_name)
        if log is None:
            key_types = {"instrument_id": "string", "exchange": "string", "index_name": "string"}
            ddl = ", ".join(f"{k} {key_types[k]}" for k in keys) + ", max_timestamp timestamp"
            return self.spark.createDataFrame([], ddl)
        if exclude_load is not None:
            log = log.where(F.col("load_id") != exclude_load)
        return log.groupBy(*keys).agg(F.max("max_timestamp").alias("max_timestamp"))

    def keys_touching(self, name: str, batch_keys: DataFrame, keys: list[str],
                      exclude_load: str | None = None,
                      bounds: tuple[int | None, int | None] | None = None,
                      include_streams: bool = True) -> DataFrame:
        """Stored keys that also occur in the batch, reading only the batch's time range.

        ``bounds`` (least and greatest batch time, epoch microseconds) saves recomputing them when
        the caller already has them.
        """
        lo, hi = bounds if bounds is not None else batch_keys.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
        if lo is None:
            return batch_keys.select(*keys).limit(0)
        stored = self.read(name, exclude_load=exclude_load, include_streams=include_streams, time_range=(lo, hi))
        return stored.select(*keys).join(batch_keys, keys, "left_semi").distinct()

    def record_watermarks(self, name: str, rows: DataFrame, load_id: str) -> None:
        """Append the per-series maxima of ``rows`` to the table's high-water-mark log.

        The first record of a store also derives the marks of what it held before.
        """
        keys = WATERMARK_KEYS[name]
        if not load_id.startswith(BOOTSTRAP) and self._read_folder(f"{name}_watermarks") is None:
            self.watermarks(name, exclude_load=load_id)
        maxima = rows.groupBy(*keys).agg(F.max("timestamp").alias("max_timestamp"))
        self.write_load(f"{name}_watermarks", maxima, load_id, [])

    def append_log(self, name: str, rows: DataFrame, load_id: str) -> None:
        """Append side records (quarantine, load reports) under their load id."""
        self.write_load(name, rows, load_id, [])

    def read_log(self, name: str) -> DataFrame | None:
        """Rows of a log table."""
        return self._read_folder(name)

    def read_log_winners(self, name: str, keys: list[str], where: Column | None = None) -> DataFrame | None:
        """The best candidate (least ``_rank``) per key of a candidate log.

        ``where`` may only test key columns, so filtering before picking is exact.
        """
        log = self._read_folder(name)
        if log is None:
            return None
        if where is not None:
            log = log.where(where)
        others = [c for c in log.columns if c not in (*keys, "_rank")]
        best = log.groupBy(*keys).agg(F.min(F.struct("_rank", *others)).alias("_w"))
        return best.select(*keys, "_w.*")


def store_over(spark: SparkSession, tables_root: str, work_root: str) -> Store:
    """A store whose base tables are the ``<name>.parquet`` tables of ``tables_root``."""
    base = {n: f"{tables_root.rstrip('/')}/{n}.parquet"
            for n in ("option_catalog", "option_candles", "index_candles", "payloads", "price_lookups",
                      "run_log")}
    return Store(spark, work_root, base)
