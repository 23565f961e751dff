-- Pages of at most 500 minutes covering every hole and leading gap.
WITH t AS (SELECT DISTINCT exchange, index_name, timestamp, year(timestamp) AS y FROM index_candles),
p AS (SELECT *, lag(timestamp) OVER (PARTITION BY exchange, index_name, y ORDER BY timestamp) AS prev FROM t),
gaps AS (
  SELECT exchange, index_name, epoch_us(prev) + 60000000 AS s_us,
         (epoch_us(timestamp) - epoch_us(prev)) // 60000000 - 1 AS n
  FROM p WHERE prev IS NOT NULL AND epoch_us(timestamp) - epoch_us(prev) > 60000000
  UNION ALL
  SELECT exchange, index_name, epoch_us(make_timestamp(y, 1, 1, 0, 0, 0)) AS s_us,
         (epoch_us(min(timestamp)) - epoch_us(make_timestamp(y, 1, 1, 0, 0, 0))) // 60000000 AS n
  FROM t GROUP BY exchange, index_name, y
  HAVING min(timestamp) > make_timestamp(y, 1, 1, 0, 0, 0)
), pg AS (SELECT *, p AS page FROM gaps, range(CAST((n + 499) // 500 AS BIGINT)) t(p))
SELECT exchange, index_name, make_timestamp(s_us + page * 500 * 60000000) AS page_start,
       make_timestamp(s_us + (page * 500 + least(500, n - page * 500) - 1) * 60000000) AS page_end,
       CAST(least(500, n - page * 500) AS INTEGER) AS bars
FROM pg
