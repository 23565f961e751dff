"""Pick one row per key with a deterministic priority, as an aggregate.

``min(struct(...))`` over a key is a hash aggregate with map-side partial
aggregation, so a hot key is combined inside each task before the shuffle
instead of being sorted in one task as a window would.
Descending fields are stored negated and restored afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A priority is a list of (column name, "asc" | "desc").
Priority = Sequence[tuple[str, str]]


def _key(name: str, direction: str, dtype: str) -> Column:
    col = F.col(name)
    if direction == "asc":
        return col
    if dtype == "timestamp":
        return -F.unix_micros(col)
    if dtype in ("double", "bigint", "int", "float"):
        return -col
    raise ValueError(f"cannot order {name} ({dtype}) descending inside a struct")


def ordered_struct(df, priority: Priority, carry: Sequence[str] = ()) -> Column:
    """Struct whose natural ascending order is ``priority``; ``carry`` columns ride along."""
    types = dict(df.dtypes)
    fields = [_key(n, d, types[n]).alias(f"k{i}") for i, (n, d) in enumerate(priority)]
    fields += [F.col(c).alias(f"c_{c}") for c in carry]
    return F.struct(*fields)


def restore(best: str, df_types: dict[str, str], priority: Priority, carry: Sequence[str] = ()) -> list[Column]:
    """Columns of the chosen row, back under their own names and types."""
    out = []
    for i, (name, direction) in enumerate(priority):
        field = F.col(f"{best}.k{i}")
        if direction == "desc":
            field = F.timestamp_micros(-field) if df_types[name] == "timestamp" else -field
        out.append(field.alias(name))
    out += [F.col(f"{best}.c_{c}").alias(c) for c in carry]
    return out


def best_by(df, keys: Sequence[str], priority: Priority, carry: Sequence[str] = ()):
    """One row per ``keys``: the first row under ``priority`` (ties by ``carry``)."""
    types = dict(df.dtypes)
    chosen = df.groupBy(*keys).agg(F.min(ordered_struct(df, priority, carry)).alias("_best"))
    return chosen.select(*[F.col(k) for k in keys], *restore("_best", types, priority, carry))
