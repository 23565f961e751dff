"""Run a query's reference SQL in DuckDB and compare it with the Spark result."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import duckdb

TABLES = ("option_catalog", "option_candles", "index_candles", "payloads", "price_lookups", "run_log")
JSON_COLUMNS = {"tick_size_steps", "memory_usage"}


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value, column: str):
    if value is None:
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, bool):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, column) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, column)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v, column) for v in value)
    return value


def normalise(columns: list[str], rows) -> list[tuple]:
    out = [tuple(_norm(v, c) for v, c in zip(r, columns)) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, sql: str, root: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows (as multisets), else a short report."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(sql, root)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs duckdb {d_cols}"
    a, b = normalise(s_cols, s_rows), normalise(d_cols, d_rows)
    if a == b:
        return None
    only_a = [r for r in a if r not in b][:limit]
    only_b = [r for r in b if r not in a][:limit]
    return f"{len(a)} spark rows vs {len(b)} duckdb rows; spark only {only_a}; duckdb only {only_b}"
