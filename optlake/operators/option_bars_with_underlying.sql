-- Each distinct option bar with the same-minute close of its underlying index.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY instrument_id, timestamp
                 ORDER BY volume DESC, close DESC, high DESC, open DESC, low ASC) AS rn FROM option_candles) WHERE rn = 1
), i AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exchange, index_name, timestamp
                 ORDER BY high DESC, low ASC, close DESC, open DESC) AS rn FROM index_candles) WHERE rn = 1
), u AS (
  SELECT replace(lower(index_name), 'usdt', '_usd') AS price_index, timestamp, arg_min(close, exchange) AS underlying_close
  FROM i GROUP BY 1, 2
)
SELECT o.instrument_id, o.timestamp, o.close, lower(regexp_extract(o.instrument_name, '^([^-_]*)', 1)) || '_usd' AS price_index,
       u.underlying_close
FROM o LEFT JOIN u ON u.price_index = lower(regexp_extract(o.instrument_name, '^([^-_]*)', 1)) || '_usd'
                  AND u.timestamp = o.timestamp
