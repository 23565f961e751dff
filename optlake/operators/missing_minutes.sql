-- Per series and year: distinct bars, minutes in holes and minutes before the first bar.
WITH t AS (SELECT DISTINCT exchange, index_name, timestamp, year(timestamp) AS y FROM index_candles),
p AS (SELECT *, lag(timestamp) OVER (PARTITION BY exchange, index_name, y ORDER BY timestamp) AS prev FROM t),
g AS (
  SELECT exchange, index_name, y,
         sum(CASE WHEN prev IS NOT NULL AND epoch_us(timestamp) - epoch_us(prev) > 60000000
                  THEN (epoch_us(timestamp) - epoch_us(prev)) // 60000000 - 1 ELSE 0 END) AS gap_minutes,
         count(*) AS bars, min(timestamp) AS first_bar
  FROM p GROUP BY 1, 2, 3
)
SELECT exchange, index_name, CAST(y AS INTEGER) AS year, bars, CAST(gap_minutes AS BIGINT) AS gap_minutes,
       CAST((epoch_us(first_bar) - epoch_us(make_timestamp(y, 1, 1, 0, 0, 0))) // 60000000 AS BIGINT) AS leading_minutes
FROM g
