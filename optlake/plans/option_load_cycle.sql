-- Option load as the collector runs it: the expired pass, then the active pass on top of what the first one appended.
WITH p AS (
  SELECT payload_id, fetched_at, request['instrument_id'] AS instrument_id,
         request['instrument_name'] AS instrument_name, body::JSON -> 'result' AS r
  FROM payloads
  WHERE endpoint = 'option_candles' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
), ok AS (
  SELECT *, json_array_length(r -> 'ticks') AS n FROM p
  WHERE r ->> 'status' = 'ok' AND n > 0
    AND json_array_length(r -> 'open') = n AND json_array_length(r -> 'high') = n
    AND json_array_length(r -> 'low') = n AND json_array_length(r -> 'close') = n
    AND json_array_length(r -> 'volume') = n
), bars AS (
  SELECT payload_id, fetched_at, instrument_id, instrument_name, i,
         make_timestamptz(CAST(CAST(r -> 'ticks' ->> CAST(i AS INTEGER) AS DOUBLE) AS BIGINT) * 1000) AS timestamp,
         CAST(r -> 'open' ->> CAST(i AS INTEGER) AS DOUBLE) AS open,
         CAST(r -> 'high' ->> CAST(i AS INTEGER) AS DOUBLE) AS high,
         CAST(r -> 'low' ->> CAST(i AS INTEGER) AS DOUBLE) AS low,
         CAST(r -> 'close' ->> CAST(i AS INTEGER) AS DOUBLE) AS close,
         CAST(r -> 'volume' ->> CAST(i AS INTEGER) AS DOUBLE) AS volume
  FROM ok, range(CAST(n AS BIGINT)) t(i)
), closed AS (SELECT * FROM bars WHERE timestamp + INTERVAL 1 MINUTE <= fetched_at),
sel AS (
  SELECT is_active AS a, instrument_id,
         arg_min(struct_pack(instrument_name, creation_timestamp, expiration_timestamp),
                 (instrument_name, creation_timestamp, expiration_timestamp)) AS c
  FROM option_catalog WHERE is_active IS NOT NULL AND is_complete = false GROUP BY 1, 2
), last0 AS (SELECT instrument_id, max(timestamp) AS m FROM option_candles GROUP BY 1),
plan1 AS (
  SELECT s.instrument_id, coalesce(l.m + INTERVAL 1 MINUTE, s.c.creation_timestamp) AS s, s.c.expiration_timestamp AS e
  FROM sel s LEFT JOIN last0 l USING (instrument_id) WHERE s.a = false
), win1 AS (
  SELECT * FROM (
    SELECT b.*, row_number() OVER (PARTITION BY b.instrument_id, b.timestamp ORDER BY b.fetched_at, b.payload_id, b.i) AS rn
    FROM closed b JOIN plan1 USING (instrument_id) WHERE b.timestamp BETWEEN plan1.s AND plan1.e) w
  WHERE rn = 1 AND NOT EXISTS (
    SELECT 1 FROM option_candles o WHERE o.instrument_id = w.instrument_id AND o.timestamp = w.timestamp)
), stored1 AS (
  SELECT instrument_id, timestamp FROM option_candles UNION ALL SELECT instrument_id, timestamp FROM win1
), last1 AS (SELECT instrument_id, max(timestamp) AS m FROM stored1 GROUP BY 1),
plan2 AS (
  SELECT s.instrument_id, coalesce(l.m + INTERVAL 1 MINUTE, s.c.creation_timestamp) AS s, s.c.expiration_timestamp AS e
  FROM sel s LEFT JOIN last1 l USING (instrument_id) WHERE s.a = true
), win2 AS (
  SELECT * FROM (
    SELECT b.*, row_number() OVER (PARTITION BY b.instrument_id, b.timestamp ORDER BY b.fetched_at, b.payload_id, b.i) AS rn
    FROM closed b JOIN plan2 USING (instrument_id) WHERE b.timestamp BETWEEN plan2.s AND plan2.e) w
  WHERE rn = 1 AND NOT EXISTS (
    SELECT 1 FROM stored1 o WHERE o.instrument_id = w.instrument_id AND o.timestamp = w.timestamp)
), won AS (SELECT * FROM win1 UNION ALL SELECT * FROM win2)
SELECT timestamp, open, high, low, close, volume, instrument_name, instrument_id,
       instrument_id || '-' || CAST(epoch_ms(timestamp) AS VARCHAR) || '.0' AS data_id, 'deribit' AS exchange,
       lower(regexp_extract(instrument_name, '^([^-_]*)', 1)) || '_usd' AS price_index, 'option' AS instrument_type
FROM won
