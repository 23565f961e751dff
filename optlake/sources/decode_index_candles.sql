-- One row per element of every index candle response whose elements all hold five numbers.
WITH p AS (
  SELECT payload_id, fetched_at, request['symbol'] AS index_name, body::JSON AS j
  FROM payloads
  WHERE endpoint = 'index_candles' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body::JSON) = 'ARRAY'
), e AS (
  SELECT payload_id, fetched_at, index_name, j -> CAST(i AS INTEGER) AS v, json_array_length(j) AS n
  FROM p, range(CAST(json_array_length(j) AS BIGINT)) t(i)
), bad AS (
  SELECT DISTINCT payload_id FROM e
  WHERE json_type(v) <> 'ARRAY' OR json_array_length(v) < 5
     OR try_cast(v ->> 0 AS DOUBLE) IS NULL OR try_cast(v ->> 1 AS DOUBLE) IS NULL
     OR try_cast(v ->> 2 AS DOUBLE) IS NULL OR try_cast(v ->> 3 AS DOUBLE) IS NULL
     OR try_cast(v ->> 4 AS DOUBLE) IS NULL
)
SELECT payload_id, fetched_at,
       'binance-' || index_name || '-' || CAST(CAST(CAST(v ->> 0 AS DOUBLE) AS BIGINT) AS VARCHAR) AS data_id,
       index_name, 'binance' AS exchange,
       make_timestamp(CAST(CAST(v ->> 0 AS DOUBLE) AS BIGINT) * 1000) AS timestamp,
       CAST(v ->> 1 AS DOUBLE) AS open, CAST(v ->> 2 AS DOUBLE) AS high,
       CAST(v ->> 3 AS DOUBLE) AS low, CAST(v ->> 4 AS DOUBLE) AS close
FROM e WHERE payload_id NOT IN (SELECT payload_id FROM bad)
