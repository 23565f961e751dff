-- Landed option bars whose key is not stored; earliest fetch, then least payload id, wins.
WITH p AS (
  SELECT payload_id, fetched_at, request['instrument_id'] AS instrument_id,
         request['instrument_name'] AS instrument_name, body::JSON -> 'result' AS r
  FROM payloads
  WHERE endpoint = 'option_candles' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
), ok AS (
  SELECT *, json_array_length(r -> 'ticks') AS n FROM p
  WHERE r ->> 'status' = 'ok' AND json_array_length(r -> 'ticks') > 0
    AND json_array_length(r -> 'open') = n AND json_array_length(r -> 'high') = n
    AND json_array_length(r -> 'low') = n AND json_array_length(r -> 'close') = n
    AND json_array_length(r -> 'volume') = n
), bars AS (
  SELECT payload_id, fetched_at, instrument_id, instrument_name, i AS bar_no,
         make_timestamp(CAST(CAST(r -> 'ticks' ->> CAST(i AS INTEGER) AS DOUBLE) AS BIGINT) * 1000) AS timestamp,
         CAST(r -> 'open' ->> CAST(i AS INTEGER) AS DOUBLE) AS open,
         CAST(r -> 'high' ->> CAST(i AS INTEGER) AS DOUBLE) AS high,
         CAST(r -> 'low' ->> CAST(i AS INTEGER) AS DOUBLE) AS low,
         CAST(r -> 'close' ->> CAST(i AS INTEGER) AS DOUBLE) AS close,
         CAST(r -> 'volume' ->> CAST(i AS INTEGER) AS DOUBLE) AS volume
  FROM ok, range(CAST(n AS BIGINT)) t(i)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY instrument_id, timestamp ORDER BY fetched_at, payload_id, bar_no) AS rn
  FROM bars
)
SELECT payload_id, fetched_at, instrument_id, instrument_name, timestamp, open, high, low, close, volume
FROM ranked b
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM option_candles s WHERE s.instrument_id = b.instrument_id AND s.timestamp = b.timestamp)
