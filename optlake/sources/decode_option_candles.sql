-- One row per bar of every 'ok' option candle response with six equal, non-empty arrays.
WITH p AS (
  SELECT payload_id, fetched_at, request['instrument_id'] AS instrument_id,
         request['instrument_name'] AS instrument_name, body::JSON -> 'result' AS r
  FROM payloads
  WHERE endpoint = 'option_candles' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
), ok AS (
  SELECT *, json_array_length(r -> 'ticks') AS n FROM p
  WHERE r ->> 'status' = 'ok' AND json_array_length(r -> 'ticks') > 0
    AND json_array_length(r -> 'open') = json_array_length(r -> 'ticks')
    AND json_array_length(r -> 'high') = json_array_length(r -> 'ticks')
    AND json_array_length(r -> 'low') = json_array_length(r -> 'ticks')
    AND json_array_length(r -> 'close') = json_array_length(r -> 'ticks')
    AND json_array_length(r -> 'volume') = json_array_length(r -> 'ticks')
)
SELECT payload_id, fetched_at, instrument_id, instrument_name,
       make_timestamp(CAST(CAST(r -> 'ticks' ->> CAST(i AS INTEGER) AS DOUBLE) AS BIGINT) * 1000) AS timestamp,
       CAST(r -> 'open' ->> CAST(i AS INTEGER) AS DOUBLE) AS open,
       CAST(r -> 'high' ->> CAST(i AS INTEGER) AS DOUBLE) AS high,
       CAST(r -> 'low' ->> CAST(i AS INTEGER) AS DOUBLE) AS low,
       CAST(r -> 'close' ->> CAST(i AS INTEGER) AS DOUBLE) AS close,
       CAST(r -> 'volume' ->> CAST(i AS INTEGER) AS DOUBLE) AS volume
FROM ok, range(CAST(n AS BIGINT)) t(i)
