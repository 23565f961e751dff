"""Reading input tables and cutting lineage with written intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from optlake.session import work_folder


TEXTS_AT_ONCE = 256
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    A lost executor then costs a reread of files that every executor reaches,
    and later steps start from the stored rows instead of recomputing them. Shuffle
    files that led to the rows are freed once these are written.
    """
    session = df.sparkSession
    path, before = work_folder(session, name), session.conf.get(FREE_SHUFFLES, "false")
    session.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        session.conf.set(FREE_SHUFFLES, before)
    return session.read.schema(df.schema).parquet(path)


def few_at_a_time(texts: pa.Array) -> Iterator[list[str | None]]:
    """Runs of consecutive texts as Python strings, so that a batch of long texts isn't copied as a whole."""
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        yield texts.slice(first, TEXTS_AT_ONCE).to_pylist()


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows sorted by ``keys`` as frames of whole groups, with the bounds of the groups in each.

    For inputs with very many small groups, where a Python call for each would
    cost more than the work. Memory holds a batch and one group.
    """
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        own = rows[keys]
        starts = np.flatnonzero((own != own.shift()).any(axis=1))
        if not len(starts):
            continue
        held = rows.iloc[starts[-1]:]
        if len(starts) > 1:
            yield rows.iloc[:starts[-1]], starts
    if held is not None:
        yield held, np.array([0, len(held)])
