-- Holes between consecutive distinct bars inside each series and calendar year.
WITH t AS (SELECT DISTINCT exchange, index_name, timestamp, year(timestamp) AS y FROM index_candles),
p AS (
  SELECT *, lag(timestamp) OVER (PARTITION BY exchange, index_name, y ORDER BY timestamp) AS prev FROM t
)
SELECT exchange, index_name, prev + INTERVAL 1 MINUTE AS gap_start, timestamp - INTERVAL 1 MINUTE AS gap_end,
       CAST((epoch_us(timestamp) - epoch_us(prev)) // 60000000 - 1 AS BIGINT) AS minutes
FROM p WHERE prev IS NOT NULL AND epoch_us(timestamp) - epoch_us(prev) > 60000000
