-- Closed landed index bars whose key is not stored, earliest fetch then least payload winning, with their year.
WITH p AS (
  SELECT payload_id, fetched_at, request['symbol'] AS index_name, body::JSON AS j
  FROM payloads
  WHERE endpoint = 'index_candles' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body::JSON) = 'ARRAY'
), e AS (
  SELECT payload_id, fetched_at, index_name, i, j -> CAST(i AS INTEGER) AS v
  FROM p, range(CAST(json_array_length(j) AS BIGINT)) t(i)
), bad AS (
  SELECT DISTINCT payload_id FROM e
  WHERE json_type(v) <> 'ARRAY' OR json_array_length(v) < 5 OR try_cast(v ->> 0 AS DOUBLE) IS NULL
     OR try_cast(v ->> 1 AS DOUBLE) IS NULL OR try_cast(v ->> 2 AS DOUBLE) IS NULL
     OR try_cast(v ->> 3 AS DOUBLE) IS NULL OR try_cast(v ->> 4 AS DOUBLE) IS NULL
), bars AS (
  SELECT payload_id, fetched_at, i, index_name, 'binance' AS exchange,
         make_timestamptz(CAST(CAST(v ->> 0 AS DOUBLE) AS BIGINT) * 1000) AS timestamp,
         CAST(v ->> 1 AS DOUBLE) AS open, CAST(v ->> 2 AS DOUBLE) AS high,
         CAST(v ->> 3 AS DOUBLE) AS low, CAST(v ->> 4 AS DOUBLE) AS close
  FROM e WHERE payload_id NOT IN (SELECT payload_id FROM bad)
), win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exchange, index_name, timestamp
                                              ORDER BY fetched_at, payload_id, i) AS rn
                 FROM bars WHERE timestamp + INTERVAL 1 MINUTE <= fetched_at) WHERE rn = 1
)
SELECT 'binance-' || index_name || '-' || CAST(epoch_ms(timestamp) AS VARCHAR) AS data_id, index_name, exchange,
       timestamp, open, high, low, close, CAST(year(timestamp) AS INTEGER) AS year
FROM win w WHERE NOT EXISTS (
  SELECT 1 FROM index_candles s WHERE s.exchange = w.exchange AND s.index_name = w.index_name AND s.timestamp = w.timestamp)
