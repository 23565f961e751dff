"""Catalog jobs: sync new listings, refresh lifecycle flags, apply rejections.

The catalog is small, so every job writes a complete new version rather than
updating in place (Spark cannot overwrite a path it is reading).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optlake.operators import catalog as cat
from optlake.operators.ranking import consecutive_rank
from optlake.plans.store import Store
from optlake.sources import payloads as pl


def sync_catalog(store: Store, payloads: DataFrame, version: str | None = None) -> DataFrame:
    """Add newly listed instruments (incomplete) to the catalog and write the new version.

    Currencies and listings are decoded from the landed responses; instruments
    already stored keep their rows and flags, so re-running over the same
    payloads adds nothing.
    """
    current = store.catalog()
    return store.write_catalog(cat.sync_catalog(current, payloads), version)


def listing_requests(payloads: DataFrame, kind: str = "option") -> DataFrame:
    """Listing requests to land next, ready for ``fetch_payloads``: expired, then active, for every reported currency.

    Their payload ids follow the greatest landed one.
    """
    currencies = pl.currency_list(payloads)
    flags = F.explode(F.array(F.lit("true"), F.lit("false"))).alias("expired")
    reqs = consecutive_rank(currencies.select("currency", flags), [F.col("expired").desc(), F.col("currency").asc()], name="number")
    last = payloads.agg(F.coalesce(F.max("payload_id"), F.lit(0)).alias("last"))
    return reqs.join(F.broadcast(last)).select((F.col("last") + F.col("number")).alias("payload_id"), F.lit("instruments").alias("endpoint"),
                       F.create_map(F.lit("currency"), F.col("currency"), F.lit("kind"), F.lit(kind),
                                    F.lit("expired"), F.col("expired")).alias("request"))


def refresh_status(store: Store, as_of: datetime | str, version: str | None = None) -> DataFrame:
    """Expire, then complete, and write the refreshed catalog as a new version."""
    refreshed = cat.refresh_status(store.catalog(), None, as_of, watermarks=store.watermarks("option_candles"))
    return store.write_catalog(refreshed, version)


def apply_not_found(store: Store, payloads: DataFrame, version: str | None = None) -> DataFrame:
    """Date and deactivate rejected instruments and write the new catalog version."""
    current = store.catalog()
    updates = cat.mark_not_found(current, payloads)
    return store.write_catalog(cat.apply_catalog_updates(current, updates), version)
