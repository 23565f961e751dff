"""Fixed schemas of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Option catalog columns in stored order, with their Spark types.
CATALOG_COLUMNS = [
    ("instrument_id", "string"), ("instrument_name", "string"), ("instrument_type", "string"),
    ("kind", "string"), ("option_type", "string"), ("price_index", "string"),
    ("base_currency", "string"), ("quote_currency", "string"), ("counter_currency", "string"),
    ("settlement_currency", "string"), ("settlement_period", "string"), ("tick_size_steps", "string"),
    ("strike", "double"), ("contract_size", "double"), ("tick_size", "double"),
    ("min_trade_amount", "double"), ("maker_commission", "double"), ("taker_commission", "double"),
    ("block_trade_commission", "double"), ("block_trade_tick_size", "double"),
    ("block_trade_min_trade_amount", "double"), ("creation_timestamp", "timestamp"),
    ("expiration_timestamp", "timestamp"), ("not_found", "timestamp"), ("is_active", "boolean"),
    ("is_complete", "boolean"), ("rfq", "boolean"),
]
CATALOG_NAMES = [n for n, _ in CATALOG_COLUMNS]
CATALOG_DDL = ", ".join(f"{n} {t}" for n, t in CATALOG_COLUMNS)

OPTION_CANDLE_COLUMNS = [
    ("timestamp", "timestamp"), ("open", "double"), ("high", "double"), ("low", "double"),
    ("close", "double"), ("volume", "double"), ("instrument_name", "string"),
    ("instrument_id", "string"), ("data_id", "string"), ("exchange", "string"),
    ("price_index", "string"), ("instrument_type", "string"),
]
OPTION_CANDLE_NAMES = [n for n, _ in OPTION_CANDLE_COLUMNS]
OPTION_CANDLE_DDL = ", ".join(f"{n} {t}" for n, t in OPTION_CANDLE_COLUMNS)

INDEX_CANDLE_COLUMNS = [
    ("data_id", "string"), ("index_name", "string"), ("exchange", "string"),
    ("timestamp", "timestamp"), ("open", "double"), ("high", "double"), ("low", "double"),
    ("close", "double"),
]
INDEX_CANDLE_NAMES = [n for n, _ in INDEX_CANDLE_COLUMNS]
INDEX_CANDLE_DDL = ", ".join(f"{n} {t}" for n, t in INDEX_CANDLE_COLUMNS)

PAYLOAD_DDL = ("payload_id bigint, endpoint string, request map<string,string>, "
               "fetched_at timestamp, body string, error string")
PRICE_LOOKUP_DDL = "lookup_id bigint, price_index string, lookup_time timestamp"
RUN_LOG_DDL = "file_name string, line_no int, line string"

# Priorities that pick one stored copy when a bar key is repeated with different values.
OPTION_BAR_PRIORITY = [("volume", "desc"), ("close", "desc"), ("high", "desc"),
                       ("open", "desc"), ("low", "asc")]
INDEX_BAR_PRIORITY = [("high", "desc"), ("low", "asc"), ("close", "desc"), ("open", "desc")]
# Among landed copies of one key, the earliest fetch wins, then the least payload id.
LANDED_PRIORITY = [("fetched_at", "asc"), ("payload_id", "asc")]

OPTION_KEY = ["instrument_id", "timestamp"]
INDEX_KEY = ["exchange", "index_name", "timestamp"]


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` in order, casting (NULL where a column is missing)."""
    have = set(df.columns)
    return df.select(*[(F.col(n).cast(t) if n in have else F.lit(None).cast(t)).alias(n)
                       for n, t in columns])
