-- Decoded option bars inside the fetch-plan window of their instrument (active, incomplete).
WITH sel AS (
  SELECT instrument_id, min(creation_timestamp) AS creation_timestamp, min(expiration_timestamp) AS expiration_timestamp
  FROM option_catalog WHERE is_active = true AND is_complete = false GROUP BY instrument_id
), last AS (SELECT instrument_id, max(timestamp) AS max_timestamp FROM option_candles GROUP BY instrument_id),
plan AS (
  SELECT instrument_id, coalesce(max_timestamp + INTERVAL 1 MINUTE, creation_timestamp) AS s,
         expiration_timestamp AS e
  FROM sel LEFT JOIN last USING (instrument_id)
), p AS (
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
  SELECT payload_id, fetched_at, instrument_id, instrument_name,
         make_timestamp(CAST(CAST(r -> 'ticks' ->> CAST(i AS INTEGER) AS DOUBLE) AS BIGINT) * 1000) AS timestamp,
         CAST(r -> 'open' ->> CAST(i AS INTEGER) AS DOUBLE) AS open,
         CAST(r -> 'high' ->> CAST(i AS INTEGER) AS DOUBLE) AS high,
         CAST(r -> 'low' ->> CAST(i AS INTEGER) AS DOUBLE) AS low,
         CAST(r -> 'close' ->> CAST(i AS INTEGER) AS DOUBLE) AS close,
         CAST(r -> 'volume' ->> CAST(i AS INTEGER) AS DOUBLE) AS volume
  FROM ok, range(CAST(n AS BIGINT)) t(i)
)
SELECT b.* FROM bars b JOIN plan USING (instrument_id)
WHERE b.timestamp BETWEEN plan.s AND plan.e AND plan.s <= plan.e
