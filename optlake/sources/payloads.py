"""Decode landed exchange responses into typed rows.

Payload rows carry the endpoint, the request parameters the body omits
(``request`` map), the fetch time, the raw JSON ``body`` and a transport
``error``. Decoding is pure DataFrame work: ``from_json`` with fixed schemas,
then ``inline``/``explode`` of the arrays, so it runs in the JVM and scales
with the number of landed payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optlake.functions.columns import from_epoch_ms, index_data_id
from optlake.sources.schemas import CATALOG_COLUMNS

# Transport errors recorded on landing, and the class each maps to.
TRANSPORT_ERRORS = {"RequestTimeout": "timeout", "OnMaintenance": "maintenance", "BadRequest": "bad_request"}

_OPTION_ARRAYS = ("ticks", "open", "high", "low", "close", "volume")
_OPTION_BODY = ("struct<result:struct<status:string, ticks:array<double>, open:array<double>, "
                "high:array<double>, low:array<double>, close:array<double>, volume:array<double>>, "
                "error:struct<data:struct<reason:string>>>")
_LISTING_FIELDS = [n for n, _ in CATALOG_COLUMNS if n not in ("is_complete", "not_found")]
_LISTING_BODY = "struct<result:array<struct<" + ", ".join(f"{n}:string" for n in _LISTING_FIELDS) + ">>>"


def request(name: str) -> Column:
    """Value of one request parameter (NULL when absent)."""
    return F.col("request").getItem(name)


def body_parses() -> Column:
    """True when the whole body is valid JSON (truncated bodies are not)."""
    return F.try_parse_json(F.col("body")).isNotNull()


def landed(payloads: DataFrame, endpoint: str) -> DataFrame:
    """Payloads of one endpoint that arrived without a transport error and parse as JSON."""
    return payloads.where((F.col("endpoint") == endpoint) & F.col("error").isNull()
                          & F.col("body").isNotNull() & body_parses())


# ---------------------------------------------------------------- option candles

def _option_parsed(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("_b", F.from_json("body", _OPTION_BODY))


def _option_ok(parsed: Column) -> Column:
    """Status 'ok' with six equal, non-empty arrays."""
    sizes = [F.size(parsed["result"][a]) for a in _OPTION_ARRAYS]
    same = sizes[0] > 0
    for s in sizes[1:]:
        same = same & (s == sizes[0])
    return (parsed["result"]["status"] == "ok") & F.coalesce(same, F.lit(False))


def decode_option_candles(payloads: DataFrame, with_position: bool = False) -> DataFrame:
    """One row per bar of every 'ok' option candle response.

    Bars are the positions of the parallel ``ticks/open/high/low/close/volume``
    arrays; the instrument comes from the request. Nothing is de-duplicated.
    ``with_position`` adds ``bar_no`` (position in the response) so copies
    inside one response stay distinguishable.
    """
    src = _option_parsed(landed(payloads, "option_candles"))
    src = src.where(_option_ok(F.col("_b")))
    zipped = F.arrays_zip(*[F.col(f"_b.result.{a}").alias(a) for a in _OPTION_ARRAYS])
    bars = src.select(
        "payload_id", "fetched_at",
        request("instrument_id").alias("instrument_id"),
        request("instrument_name").alias("instrument_name"),
        F.posexplode(zipped).alias("bar_no", "bar"))
    cols = [
        "payload_id", "fetched_at", "instrument_id", "instrument_name",
        from_epoch_ms(F.col("bar.ticks")).alias("timestamp"),
        *[F.col(f"bar.{a}").alias(a) for a in ("open", "high", "low", "close", "volume")],
    ]
    if with_position:
        cols.append("bar_no")
    return bars.select(*cols)


def option_rejections(payloads: DataFrame) -> DataFrame:
    """Option candle requests the exchange rejected as an unknown instrument.

    The rejection is read from the JSON-RPC error body, whatever transport
    error was recorded with it.
    """
    src = _option_parsed(payloads.where((F.col("endpoint") == "option_candles")
                                        & F.col("body").isNotNull() & body_parses()))
    return src.where(F.col("_b.error.data.reason") == "instrument not found").select(
        "payload_id", "fetched_at", request("instrument_name").alias("instrument_name"),
        request("instrument_id").alias("instrument_id"))


# ---------------------------------------------------------------- index candles

def _index_bars() -> Column:
    """The body's bars as arrays of numbers.

    A body with anything but numbers in it is read again, and of each bar only the
    first five elements: a volume may be written as text, times and prices may not.
    """
    def number(value: Column) -> Column:
        return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.try_variant_get(value, "$", "double"))

    any_type = F.from_json("body", "array<array<variant>>")
    return F.coalesce(F.from_json("body", "array<array<double>>"),
                      F.transform(any_type, lambda bar: F.transform(F.slice(bar, 1, 5), number)))


def _index_ok(arr: Column) -> Column:
    """Every element is an array of at least five numbers."""
    good = F.forall(arr, lambda e: (F.size(e) >= 5) & F.forall(F.slice(e, 1, 5), lambda v: v.isNotNull()))
    return arr.isNotNull() & F.coalesce(good, F.lit(False))


def decode_index_candles(payloads: DataFrame, exchange: str = "binance",
                         with_position: bool = False) -> DataFrame:
    """One row per bar of every index candle response of positional arrays.

    ``[epoch ms, open, high, low, close, volume]``; the volume is dropped and
    the symbol comes from the request. An empty array gives no rows.
    """
    src = landed(payloads, "index_candles").withColumn("_a", _index_bars())
    src = src.where(_index_ok(F.col("_a")) & (F.size("_a") > 0))
    bars = src.select("payload_id", "fetched_at", request("symbol").alias("index_name"),
                      request("startTime").alias("start_time"),
                      F.posexplode("_a").alias("bar_no", "v"))
    ts = from_epoch_ms(F.col("v")[0])
    cols = [
        "payload_id", "fetched_at",
        index_data_id(F.lit(exchange), F.col("index_name"), ts).alias("data_id"),
        "index_name", F.lit(exchange).alias("exchange"), ts.alias("timestamp"),
        F.col("v")[1].alias("open"), F.col("v")[2].alias("high"),
        F.col("v")[3].alias("low"), F.col("v")[4].alias("close"),
    ]
    if with_position:
        cols += ["bar_no", "start_time"]
    return bars.select(*cols)


# ---------------------------------------------------------------- classification

def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Outcome class and bar count of every candle response.

    Transport errors first (timeout, maintenance, bad_request, any other 'error');
    then a missing or unparsable body is 'error'; option bodies give 'no_data' or 'ok' (equal,
    non-empty arrays); index bodies give 'no_data' for ``[]`` or 'ok' when every
    element is an array of at least five numbers; anything else is 'error'.
    """
    src = payloads.where(F.col("endpoint").isin("option_candles", "index_candles"))
    parses = F.col("body").isNotNull() & body_parses()
    opt = F.from_json("body", _OPTION_BODY)
    src = src.withColumn("_o", F.when(F.col("endpoint") == "option_candles", opt)) \
             .withColumn("_i", F.when(F.col("endpoint") == "index_candles", _index_bars()))
    transport = F.col("error")
    status = (
        F.when(transport == "RequestTimeout", "timeout")
        .when(transport == "OnMaintenance", "maintenance")
        .when(transport == "BadRequest", "bad_request")
        .when(transport.isNotNull(), "error")
        .when(~F.coalesce(parses, F.lit(False)), "error")
        .when(F.col("endpoint") == "option_candles",
              F.when(F.col("_o.result.status") == "no_data", "no_data")
              .when(_option_ok(F.col("_o")), "ok").otherwise("error"))
        .when(F.col("_i").isNotNull() & (F.size("_i") == 0), "no_data")
        .when(_index_ok(F.col("_i")), "ok")
        .otherwise("error")
    )
    bars = F.when(F.col("endpoint") == "option_candles", F.size("_o.result.ticks")).otherwise(F.size("_i"))
    return (src.withColumn("status", status)
            .select("payload_id", "endpoint", "status",
                    F.when(F.col("status") == "ok", bars).otherwise(F.lit(0)).cast("int").alias("bars"),
                    "fetched_at", "request"))


# ---------------------------------------------------------------- catalog listings

def currency_list(payloads: DataFrame) -> DataFrame:
    """Distinct currencies reported by currency-list responses."""
    src = landed(payloads, "currencies").select(
        F.from_json("body", "struct<result:array<struct<currency:string>>>").alias("_b"))
    return (src.select(F.explode("_b.result").alias("e"))
            .where(F.col("e.currency").isNotNull())
            .select(F.col("e.currency").alias("currency")).distinct())


def _typed_listing(col: str, name: str, dtype: str) -> Column:
    """Listing field ``name`` (read as text) converted to its catalog type; NULL if it does not convert.

    The integer id keeps its decimal text, epoch-millisecond times become timestamps.
    """
    raw = F.col(f"{col}.{name}")
    if name == "instrument_id":
        return F.coalesce(raw.try_cast("bigint").cast("string"), raw).alias(name)
    if dtype == "timestamp":
        return F.timestamp_millis(raw.try_cast("double").try_cast("bigint")).alias(name)
    if dtype == "string":
        return raw.alias(name)
    return raw.try_cast(dtype).alias(name)


def decode_instruments(payloads: DataFrame, with_position: bool = False) -> DataFrame:
    """Typed catalog rows, one per element of every instrument listing.

    Fields map by name onto the catalog columns: epoch-ms times become
    timestamps, the integer id its decimal text, nested tick-size steps JSON
    text; a value that does not convert is NULL. Listings set ``is_complete``
    false and ``not_found`` NULL. ``listed_expired`` is the request's flag.
    ``with_position`` adds ``listing_no``, the element's place in its response.
    """
    src = landed(payloads, "instruments").select(
        "payload_id", "fetched_at",
        (F.lower(request("expired")) == "true").alias("listed_expired"),
        F.from_json("body", _LISTING_BODY).alias("_b"))
    rows = src.select("payload_id", "fetched_at", "listed_expired", F.posexplode("_b.result").alias("listing_no", "e"))
    out = []
    for name, dtype in CATALOG_COLUMNS:
        if name == "is_complete":
            out.append(F.lit(False).alias(name))
        elif name == "not_found":
            out.append(F.lit(None).cast("timestamp").alias(name))
        else:
            out.append(_typed_listing("e", name, dtype))
    return rows.select("payload_id", "listed_expired", *out, "fetched_at", *(["listing_no"] if with_position else []))


# ---------------------------------------------------------------- quotes and volatility

def index_quotes(payloads: DataFrame) -> DataFrame:
    """Index prices from quote responses, stamped with their fetch time."""
    src = landed(payloads, "index_quote").select(
        "payload_id", request("index_name").alias("price_index"), "fetched_at",
        F.from_json("body", "struct<result:struct<index_price:double>>").alias("_b"))
    return (src.where(F.col("_b.result.index_price").isNotNull())
            .select("payload_id", "price_index", "fetched_at",
                    F.col("_b.result.index_price").alias("index_price")))


def volatility_readings(payloads: DataFrame) -> DataFrame:
    """Every (currency, timestamp, volatility %) element of volatility history responses."""
    src = landed(payloads, "volatility").select(
        "payload_id", "fetched_at", request("currency").alias("currency"),
        F.from_json("body", "array<struct<timestamp:double, volatility:double>>").alias("_a"))
    rows = src.select("payload_id", "fetched_at", "currency", F.explode("_a").alias("e"))
    return (rows.where(F.col("e.timestamp").isNotNull() & F.col("e.volatility").isNotNull())
            .select("payload_id", "fetched_at", "currency",
                    from_epoch_ms(F.col("e.timestamp")).alias("timestamp"),
                    F.col("e.volatility").alias("volatility")))
