"""Option catalog lifecycle: selection, repair, expiry, completion and rejections.

The catalog is a small dimension (one row per listed option, a few hundred
thousand at most) while candles are the large fact table. Every operator that
needs candles reduces them to one row per instrument first (a partial hash
aggregate) and joins the catalog to that, so the join never sees raw bars and
adaptive execution can broadcast whichever side it measures as small.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optlake.functions.columns import timestamp_of
from optlake.functions.ordering import best_by
from optlake.sources import payloads as pl
from optlake.sources.schemas import CATALOG_NAMES


def flags_match(is_active: bool, is_complete: bool) -> Column:
    """Rows with both flags equal to the given values; a NULL flag matches neither."""
    return (F.col("is_active") == F.lit(is_active)) & (F.col("is_complete") == F.lit(is_complete))


def filter_instruments(catalog: DataFrame, is_active: bool = True, is_complete: bool = False) -> DataFrame:
    """Catalog rows with the given flags, copies kept and columns unchanged."""
    return catalog.where(flags_match(is_active, is_complete))


def select_instruments(catalog: DataFrame, is_active: bool = True, is_complete: bool = False) -> DataFrame:
    """One row per instrument id having a catalog row with the given flags."""
    rows = catalog.where(flags_match(is_active, is_complete))
    return (rows.groupBy("instrument_id")
            .agg(F.min(F.struct("instrument_name", "creation_timestamp", "expiration_timestamp")).alias("r"))
            .select("instrument_id", "r.instrument_name", "r.creation_timestamp", "r.expiration_timestamp"))


def last_bars(candles: DataFrame) -> DataFrame:
    """Greatest stored bar time per instrument id (copies and untagged rows included)."""
    return candles.groupBy("instrument_id").agg(F.max("timestamp").alias("max_timestamp"))


def repair_tick_steps(text: Column) -> Column:
    """Turn a JSON string holding a Python-style list into that list as JSON.

    ``"[{'above_price': 0.005}]"`` (quoted, single quotes) becomes
    ``[{"above_price": 0.005}]``; text that already is a JSON array, or that
    cannot be repaired into one, is returned unchanged.
    """
    inner = F.get_json_object(F.concat(F.lit('{"v":'), text, F.lit("}")), "$.v")
    fixed = F.regexp_replace(inner, "'", '"')
    for word, json_word in (("True", "true"), ("False", "false"), ("None", "null")):
        fixed = F.regexp_replace(fixed, rf"\b{word}\b", json_word)
    quoted = F.startswith(F.trim(text), F.lit('"')) & F.startswith(F.ltrim(inner), F.lit("["))
    ok = F.coalesce(quoted & F.try_parse_json(fixed).isNotNull(), F.lit(False))
    return F.when(ok, fixed).otherwise(text)


def conform_instruments(catalog: DataFrame) -> DataFrame:
    """The stored catalog in its fixed typed schema with tick-size steps repaired."""
    return catalog.select(*[repair_tick_steps(F.col(c)).alias(c) if c == "tick_size_steps" else F.col(c)
                            for c in CATALOG_NAMES])


def expire_instruments(catalog: DataFrame, as_of: datetime | str) -> DataFrame:
    """Instruments a status refresh at ``as_of`` turns inactive.

    An option expires once its expiry lies before midnight of the ``as_of``
    day, so one expiring earlier that day stays active until the next day.
    """
    cutoff = F.date_trunc("day", timestamp_of(as_of))
    rows = catalog.where((F.col("is_active") == F.lit(True)) & (F.col("expiration_timestamp") < cutoff))
    return (rows.groupBy("instrument_id")
            .agg(F.min(F.struct("instrument_name", "expiration_timestamp")).alias("r"))
            .select("instrument_id", "r.instrument_name", "r.expiration_timestamp"))


def mark_complete(catalog: DataFrame, candles: DataFrame) -> DataFrame:
    """Not-yet-complete instruments whose last stored bar is at or after expiry."""
    open_rows = catalog.where(~F.coalesce(F.col("is_complete"), F.lit(False)))
    joined = open_rows.join(last_bars(candles), "instrument_id") \
        .where(F.col("expiration_timestamp") <= F.col("max_timestamp"))
    return (joined.groupBy("instrument_id")
            .agg(F.min(F.struct("instrument_name", "expiration_timestamp", "max_timestamp")).alias("r"))
            .select("instrument_id", "r.instrument_name", "r.expiration_timestamp",
                    F.col("r.max_timestamp").alias("last_bar")))


def completed_names(catalog: DataFrame, candles: DataFrame | None,
                    watermarks: DataFrame | None = None) -> DataFrame:
    """Names of catalog instruments with a stored bar at or after their expiry.

    ``watermarks`` (``instrument_id``, ``max_timestamp``), when given, replaces
    the scan of ``candles`` for the last bar per instrument.
    """
    last = watermarks if watermarks is not None else last_bars(candles)
    joined = catalog.select("instrument_id", "instrument_name", "expiration_timestamp").join(last, "instrument_id")
    return (joined.where(F.col("max_timestamp") >= F.col("expiration_timestamp"))
            .select("instrument_name").distinct())


def refresh_status(catalog: DataFrame, candles: DataFrame | None, as_of: datetime | str,
                   watermarks: DataFrame | None = None) -> DataFrame:
    """Expire, then complete: the catalog with its two lifecycle flags refreshed.

    ``is_active`` turns false once the expiry lies before the ``as_of`` day and
    is never set true; ``is_complete`` turns true for every row whose name has
    bars reaching expiry, ignoring holes and ``is_active``, and never resets.
    """
    cutoff = F.date_trunc("day", timestamp_of(as_of))
    expired = catalog.withColumn(
        "is_active", F.when(F.col("expiration_timestamp") < cutoff, F.lit(False)).otherwise(F.col("is_active")))
    done = completed_names(catalog, candles, watermarks).withColumn("_done", F.lit(True))
    out = expired.join(done, "instrument_name", "left").withColumn(
        "is_complete", F.when(F.col("_done"), F.lit(True)).otherwise(F.col("is_complete")))
    return out.select(*CATALOG_NAMES)


def mark_not_found(catalog: DataFrame, payloads: DataFrame) -> DataFrame:
    """Catalog instruments the exchange rejected as unknown, dated and deactivated.

    ``not_found`` is the UTC day start of the earliest rejection of the name.
    """
    rejected = (pl.option_rejections(payloads).where(F.col("instrument_name").isNotNull())
                .groupBy("instrument_name").agg(F.min("fetched_at").alias("first_rejected")))
    names = catalog.select("instrument_id", "instrument_name").distinct()
    return (names.join(rejected, "instrument_name")
            .groupBy("instrument_id")
            .agg(F.min(F.struct("first_rejected", "instrument_name")).alias("r"))
            .select("instrument_id", "r.instrument_name",
                    F.date_trunc("day", F.col("r.first_rejected")).alias("not_found"),
                    F.lit(False).alias("is_active")))


def apply_updates(table: DataFrame, changes: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Keyed column updates as a new snapshot of ``table``.

    ``changes`` holds one row per key with new values for ``columns``; every
    row of ``table`` whose key has a change takes those values (NULL values
    included), all other rows and columns stay as they are, and changes for
    keys absent from ``table`` are ignored. A left join on the keys: the
    changes side is usually small and is broadcast when its measured size
    allows.
    """
    renamed = changes.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                             *[F.col(c).alias(f"_u_{c}") for c in columns], F.lit(True).alias("_hit"))
    cond = None
    for k in keys:
        term = table[k] == renamed[f"_k_{k}"]
        cond = term if cond is None else cond & term
    joined = table.join(renamed, cond, "left")
    return joined.select(*[F.when(F.col("_hit"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c)
                           if c in columns else F.col(c) for c in table.columns])


def apply_catalog_updates(catalog: DataFrame, updates: DataFrame,
                          columns: tuple[str, ...] = ("not_found", "is_active")) -> DataFrame:
    """Apply per-instrument updates (one row per instrument id) to every catalog row."""
    return apply_updates(catalog.select(*CATALOG_NAMES), updates, ["instrument_id"], list(columns))


def latest_listing_rows(listings: DataFrame) -> DataFrame:
    """One listing per instrument id: an expired listing first, then latest fetch, then greatest payload."""
    ranked = listings.withColumn("_from_active", F.when(F.col("listed_expired"), 0).otherwise(1))
    carry = [c for c in ranked.columns if c not in ("_from_active", "fetched_at", "payload_id", "instrument_id")]
    best = best_by(ranked.where(F.col("instrument_id").isNotNull()), ["instrument_id"],
                   [("_from_active", "asc"), ("fetched_at", "desc"), ("payload_id", "desc")], carry)
    return best.withColumn("from_expired_listing", F.col("_from_active") == 0)


def latest_listings(payloads: DataFrame) -> DataFrame:
    """Current listing per instrument across expired and active listing responses."""
    best = latest_listing_rows(pl.decode_instruments(payloads))
    return best.select("instrument_id", "instrument_name", "expiration_timestamp", "is_active",
                       "from_expired_listing", "payload_id")


def new_catalog_rows(catalog: DataFrame, payloads: DataFrame) -> DataFrame:
    """Listed instruments absent from the catalog, as incomplete catalog rows."""
    best = latest_listing_rows(pl.decode_instruments(payloads))
    known = catalog.select("instrument_id").distinct()
    return best.join(known, "instrument_id", "left_anti").select(*CATALOG_NAMES)


def sync_catalog(catalog: DataFrame, payloads: DataFrame) -> DataFrame:
    """The catalog plus every newly listed instrument; stored rows keep their flags."""
    return catalog.select(*CATALOG_NAMES).unionByName(new_catalog_rows(catalog, payloads))


def instrument_coverage(catalog: DataFrame, candles: DataFrame) -> DataFrame:
    """First and last stored bar per instrument name, and whether the bars reach expiry."""
    per_id = candles.groupBy("instrument_id").agg(F.min("timestamp").alias("first_bar"),
                                                   F.max("timestamp").alias("last_bar"))
    cat = catalog.select("instrument_id", "instrument_name", "creation_timestamp",
                         "expiration_timestamp").distinct()
    agg = (cat.join(per_id, "instrument_id")
           .groupBy("instrument_name")
           .agg(F.min("first_bar").alias("first_bar"), F.max("last_bar").alias("last_bar"),
                F.min("creation_timestamp").alias("creation_timestamp"),
                F.min("expiration_timestamp").alias("expiration_timestamp")))
    return agg.withColumn("reaches_expiry", F.col("last_bar") >= F.col("expiration_timestamp"))


def catalog_candle_orphans(catalog: DataFrame, candles: DataFrame) -> DataFrame:
    """Stored bar series whose instrument id is missing from the catalog."""
    per_id = candles.groupBy("instrument_id").agg(
        F.min("instrument_name").alias("instrument_name"), F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_bar"), F.max("timestamp").alias("last_bar"))
    known = catalog.select("instrument_id").distinct()
    return per_id.join(known, "instrument_id", "left_anti")


def one_copy(catalog: DataFrame) -> DataFrame:
    """The terms an option is priced by, once per id: latest expiry, then greatest name, strike, option type and instrument type."""
    return catalog.groupBy("instrument_id").agg(F.max(F.struct(
        "expiration_timestamp", "instrument_name", "strike", "option_type", "instrument_type")).alias("t")).select("instrument_id", "t.*")


def listing_history(payloads: DataFrame) -> DataFrame:
    """From when to when the exchange listed each instrument with which terms, over all landed listings.

    An interval starts with the first listing that differs from the one before it and
    lasts until the next; the latest is open. Of listings fetched at the same time one
    counts: an expired one first, then the greatest payload and place. Tick-size steps
    are compared as JSON, so their spelling doesn't matter.
    """
    terms = [name for name in CATALOG_NAMES if name not in ("instrument_id", "is_complete", "not_found")]
    listings = pl.decode_instruments(payloads, with_position=True).where(F.col("instrument_id").isNotNull())
    chosen = listings.groupBy("instrument_id", "fetched_at").agg(F.max(F.struct(
        F.coalesce("listed_expired", F.lit(False)), "payload_id", "listing_no", *terms)).alias("t")).select("instrument_id", "fetched_at", "t.*")
    steps = F.coalesce(F.to_json(F.try_parse_json("tick_size_steps")), F.col("tick_size_steps"))
    compared = F.struct(*(steps.alias(name) if name == "tick_size_steps" else F.col(name) for name in terms))
    in_time = Window.partitionBy("instrument_id").orderBy("fetched_at")
    changes = chosen.withColumn("compared", compared).withColumn("before", F.lag("compared").over(in_time)) \
        .where(F.col("before").isNull() | ~F.col("compared").eqNullSafe(F.col("before")))
    return changes.select("instrument_id", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_time).alias("valid_to"), *terms)
