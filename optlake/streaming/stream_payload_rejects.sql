-- Streamed result: candle responses that yield no bars, with their class and series.
WITH p AS (
  SELECT payload_id, endpoint, error, body, fetched_at,
         CASE WHEN endpoint = 'option_candles' THEN request['instrument_name'] ELSE request['symbol'] END AS series,
         body IS NOT NULL AND json_valid(body) AS parses
  FROM payloads WHERE endpoint IN ('option_candles', 'index_candles')
), o AS (
  SELECT *, CASE WHEN parses THEN body::JSON END AS j FROM p
), idx AS (
  SELECT o.payload_id,
         bool_and((json_type(o.j -> CAST(i AS INTEGER)) = 'ARRAY')
                  AND json_array_length(o.j -> CAST(i AS INTEGER)) >= 5
                  AND try_cast(o.j -> CAST(i AS INTEGER) ->> 0 AS DOUBLE) IS NOT NULL
                  AND try_cast(o.j -> CAST(i AS INTEGER) ->> 1 AS DOUBLE) IS NOT NULL
                  AND try_cast(o.j -> CAST(i AS INTEGER) ->> 2 AS DOUBLE) IS NOT NULL
                  AND try_cast(o.j -> CAST(i AS INTEGER) ->> 3 AS DOUBLE) IS NOT NULL
                  AND try_cast(o.j -> CAST(i AS INTEGER) ->> 4 AS DOUBLE) IS NOT NULL) AS all_ok
  FROM o, range(CAST(json_array_length(o.j) AS BIGINT)) t(i)
  WHERE o.endpoint = 'index_candles' AND o.parses AND json_type(o.j) = 'ARRAY'
  GROUP BY o.payload_id
), s AS (
  SELECT o.payload_id, o.endpoint, o.fetched_at, o.series,
    CASE
      WHEN error = 'RequestTimeout' THEN 'timeout'
      WHEN error = 'OnMaintenance' THEN 'maintenance'
      WHEN error = 'BadRequest' THEN 'bad_request'
      WHEN error IS NOT NULL THEN 'error'
      WHEN NOT coalesce(parses, false) THEN 'error'
      WHEN o.endpoint = 'option_candles' THEN
        CASE WHEN (j -> 'result' ->> 'status') = 'no_data' THEN 'no_data'
             WHEN (j -> 'result' ->> 'status') = 'ok'
                  AND json_array_length(j -> 'result' -> 'ticks') > 0
                  AND json_array_length(j -> 'result' -> 'open') = json_array_length(j -> 'result' -> 'ticks')
                  AND json_array_length(j -> 'result' -> 'high') = json_array_length(j -> 'result' -> 'ticks')
                  AND json_array_length(j -> 'result' -> 'low') = json_array_length(j -> 'result' -> 'ticks')
                  AND json_array_length(j -> 'result' -> 'close') = json_array_length(j -> 'result' -> 'ticks')
                  AND json_array_length(j -> 'result' -> 'volume') = json_array_length(j -> 'result' -> 'ticks')
             THEN 'ok' ELSE 'error' END
      WHEN json_type(j) = 'ARRAY' AND json_array_length(j) = 0 THEN 'no_data'
      WHEN coalesce(idx.all_ok, false) THEN 'ok'
      ELSE 'error' END AS status,
    CASE WHEN o.endpoint = 'option_candles' THEN json_array_length(j -> 'result' -> 'ticks')
         ELSE json_array_length(j) END AS n
  FROM o LEFT JOIN idx USING (payload_id)
)
SELECT payload_id, endpoint, status, fetched_at, series FROM s WHERE status <> 'ok'
