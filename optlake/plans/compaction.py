"""Rewrite stored candles that many small loads have scattered over many files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from optlake.operators.candles import dedupe_option_bars, tag_option_candles
from optlake.plans.store import Store


def compact_option_candles(store: Store) -> DataFrame:
    """Replace the stored option candles by few files with each bar once; the rows as stored.

    Of differing copies the one kept is the one that every report counts, so reports
    don't change. Missing and outdated tags are repaired. Loads must wait until the job
    ends; if it fails, the table stays as it was. Files of the old generation remain for
    readers that started before, until the table's owner removes them.
    """
    store.replace("option_candles", tag_option_candles(dedupe_option_bars(store.read("option_candles"))))
    return store.read("option_candles")
