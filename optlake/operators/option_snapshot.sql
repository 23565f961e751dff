-- Per option with a bar by 2024-04-01: terms, last bar, underlying quote, volatility and hours to expiry.
WITH bar AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY instrument_id
             ORDER BY timestamp DESC, volume DESC, close DESC, high DESC, open DESC, low ASC) AS rn
    FROM option_candles WHERE timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00') WHERE rn = 1
), terms AS (
  SELECT instrument_id, arg_min(struct_pack(instrument_name, option_type, expiration_timestamp, strike, base_currency),
                                (instrument_name, option_type, expiration_timestamp, strike, base_currency)) AS t
  FROM option_catalog GROUP BY 1
), quotes AS (
  SELECT price_index, index_price FROM (
    SELECT request['index_name'] AS price_index, CAST(body::JSON -> 'result' ->> 'index_price' AS DOUBLE) AS index_price,
           row_number() OVER (PARTITION BY request['index_name'] ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM payloads
    WHERE endpoint = 'index_quote' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
      AND json_type(body::JSON -> 'result' -> 'index_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
      AND fetched_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00') WHERE rn = 1
), readings AS (
  SELECT currency, timestamp, volatility FROM (
    SELECT request['currency'] AS currency,
           make_timestamp(CAST(CAST(v ->> 'timestamp' AS DOUBLE) AS BIGINT) * 1000) AS timestamp,
           CAST(v ->> 'volatility' AS DOUBLE) AS volatility,
           row_number() OVER (PARTITION BY request['currency'], v ->> 'timestamp' ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM payloads, unnest(CAST(body::JSON AS JSON[])) t(v)
    WHERE endpoint = 'volatility' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
      AND json_type(body::JSON) = 'ARRAY') WHERE rn = 1 AND volatility IS NOT NULL
), vol AS (
  SELECT currency, arg_max(volatility, timestamp) AS volatility FROM readings
  WHERE timestamp <= TIMESTAMP '2024-04-01 00:00:00' GROUP BY 1
)
SELECT b.instrument_id, t.t.instrument_name AS instrument_name, t.t.option_type AS option_type,
       lower(regexp_extract(t.t.instrument_name, '^([^-_]*)', 1)) || '_usd' AS underlying_market,
       t.t.expiration_timestamp AS expiration_timestamp, b.timestamp, t.t.strike AS strike,
       v.volatility / 100 AS implied_volatility, q.index_price AS underlying_price,
       b.open, b.high, b.low, b.close, b.volume,
       (epoch_us(t.t.expiration_timestamp) - epoch_us(b.timestamp)) / 3600000000.0 AS maturity
FROM bar b JOIN terms t USING (instrument_id)
LEFT JOIN quotes q ON q.price_index = lower(regexp_extract(t.t.instrument_name, '^([^-_]*)', 1)) || '_usd'
LEFT JOIN vol v ON v.currency = t.t.base_currency
