-- Per option candle response: bars written under first-write-wins and bars rejected.
WITH p AS (
  SELECT payload_id, fetched_at, request['instrument_id'] AS instrument_id, body::JSON -> 'result' AS r
  FROM payloads
  WHERE endpoint = 'option_candles' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
), ok AS (
  SELECT *, json_array_length(r -> 'ticks') AS n FROM p
  WHERE r ->> 'status' = 'ok' AND n > 0
    AND json_array_length(r -> 'open') = n AND json_array_length(r -> 'high') = n
    AND json_array_length(r -> 'low') = n AND json_array_length(r -> 'close') = n
    AND json_array_length(r -> 'volume') = n
), bars AS (
  SELECT payload_id, fetched_at, instrument_id, i AS bar_no,
         make_timestamp(CAST(CAST(r -> 'ticks' ->> CAST(i AS INTEGER) AS DOUBLE) AS BIGINT) * 1000) AS timestamp
  FROM ok, range(CAST(n AS BIGINT)) t(i)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY instrument_id, timestamp ORDER BY fetched_at, payload_id, bar_no) AS rn
  FROM bars
), flagged AS (
  SELECT payload_id, rn = 1 AND NOT EXISTS (
    SELECT 1 FROM option_candles s WHERE s.instrument_id = b.instrument_id AND s.timestamp = b.timestamp) AS w
  FROM ranked b
)
SELECT payload_id, CAST(count(*) FILTER (WHERE w) AS BIGINT) AS written,
       CAST(count(*) FILTER (WHERE NOT w) AS BIGINT) AS rejected
FROM flagged GROUP BY payload_id
