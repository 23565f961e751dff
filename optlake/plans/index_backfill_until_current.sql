-- Rounds of paging from each series' watermark through landed responses until no series advances.
WITH RECURSIVE p AS (
  SELECT payload_id, fetched_at, request['symbol'] AS index_name,
         try_cast(request['startTime'] AS BIGINT) AS start_ms, body::JSON AS j
  FROM payloads
  WHERE endpoint = 'index_candles' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body::JSON) = 'ARRAY'
), e AS (
  SELECT payload_id, fetched_at, index_name, start_ms, i, j -> CAST(i AS INTEGER) AS v
  FROM p, range(CAST(json_array_length(j) AS BIGINT)) t(i)
), bad AS (
  SELECT DISTINCT payload_id FROM e
  WHERE json_type(v) <> 'ARRAY' OR json_array_length(v) < 5 OR try_cast(v ->> 0 AS DOUBLE) IS NULL
     OR try_cast(v ->> 1 AS DOUBLE) IS NULL OR try_cast(v ->> 2 AS DOUBLE) IS NULL
     OR try_cast(v ->> 3 AS DOUBLE) IS NULL OR try_cast(v ->> 4 AS DOUBLE) IS NULL
), bars AS (
  SELECT payload_id, fetched_at, start_ms, i, index_name, 'binance' AS exchange,
         make_timestamptz(CAST(CAST(v ->> 0 AS DOUBLE) AS BIGINT) * 1000) AS timestamp,
         CAST(v ->> 1 AS DOUBLE) AS open, CAST(v ->> 2 AS DOUBLE) AS high,
         CAST(v ->> 3 AS DOUBLE) AS low, CAST(v ->> 4 AS DOUBLE) AS close
  FROM e WHERE payload_id NOT IN (SELECT payload_id FROM bad)
), closed AS (SELECT * FROM bars WHERE timestamp + INTERVAL 1 MINUTE <= fetched_at),
rounds(exchange, index_name, wm, rnd) AS (
  SELECT exchange, index_name, max(timestamp), 0 FROM index_candles GROUP BY exchange, index_name
  UNION ALL
  SELECT exchange, index_name, new_wm, rnd + 1 FROM (
    SELECT r.exchange, r.index_name, r.rnd, max(c.timestamp) AS new_wm
    FROM rounds r JOIN closed c ON c.exchange = r.exchange AND c.index_name = r.index_name
      AND c.start_ms IN (epoch_ms(r.wm), epoch_ms(r.wm) + 60000) AND c.timestamp > r.wm
    GROUP BY r.exchange, r.index_name, r.rnd)
), taken AS (
  SELECT c.*, r.rnd + 1 AS round,
         row_number() OVER (PARTITION BY c.exchange, c.index_name, c.timestamp ORDER BY c.fetched_at, c.payload_id, c.i) AS rn
  FROM rounds r JOIN closed c ON c.exchange = r.exchange AND c.index_name = r.index_name
    AND c.start_ms IN (epoch_ms(r.wm), epoch_ms(r.wm) + 60000) AND c.timestamp > r.wm
)
SELECT 'binance-' || index_name || '-' || CAST(epoch_ms(timestamp) AS VARCHAR) AS data_id, index_name, exchange,
       timestamp, open, high, low, close, CAST(round AS INTEGER) AS round
FROM taken WHERE rn = 1
