-- Series with a repeated bar key: rows, keys, exact repeats and keys with conflicting copies.
WITH o AS (
  SELECT instrument_id AS series, timestamp, count(*) AS n,
         count(DISTINCT (timestamp, open, high, low, close, volume, instrument_name, instrument_id, data_id,
                         exchange, price_index, instrument_type)) AS variants
  FROM option_candles GROUP BY 1, 2
), i AS (
  SELECT exchange || '/' || index_name AS series, timestamp, count(*) AS n,
         count(DISTINCT (data_id, index_name, exchange, timestamp, open, high, low, close)) AS variants
  FROM index_candles GROUP BY 1, 2
), k AS (
  SELECT 'option' AS source, * FROM o UNION ALL SELECT 'index' AS source, * FROM i
)
SELECT source, series, CAST(sum(n) AS BIGINT) AS rows, count(*) AS keys,
       CAST(sum(n) - sum(variants) AS BIGINT) AS exact_repeats, count(*) FILTER (WHERE variants > 1) AS conflicting_keys
FROM k GROUP BY 1, 2 HAVING max(n) > 1
