-- Age at 2024-04-01 of the latest quote and of the latest stored index bar per price index.
WITH q AS (
  SELECT request['index_name'] AS price_index, max(fetched_at) AS quote_fetched_at
  FROM payloads
  WHERE endpoint = 'index_quote' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body::JSON -> 'result' -> 'index_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
    AND fetched_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  GROUP BY 1
), b AS (
  SELECT replace(lower(index_name), 'usdt', '_usd') AS price_index, max(timestamp) AS last_bar
  FROM index_candles WHERE timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00' GROUP BY 1
)
SELECT coalesce(q.price_index, b.price_index) AS price_index, q.quote_fetched_at,
       (epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(q.quote_fetched_at)) / 1000000.0 AS quote_fetched_at_age_seconds,
       b.last_bar,
       (epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(b.last_bar)) / 1000000.0 AS last_bar_age_seconds
FROM q FULL OUTER JOIN b ON q.price_index = b.price_index
