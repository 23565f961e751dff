-- Minutes from 1 January up to each series' first bar of the year.
WITH f AS (
  SELECT exchange, index_name, year(timestamp) AS y, min(timestamp) AS first_bar FROM index_candles GROUP BY 1, 2, 3
)
SELECT exchange, index_name, CAST(y AS INTEGER) AS year, make_timestamp(y, 1, 1, 0, 0, 0) AS gap_start,
       first_bar - INTERVAL 1 MINUTE AS gap_end,
       CAST((epoch_us(first_bar) - epoch_us(make_timestamp(y, 1, 1, 0, 0, 0))) // 60000000 AS BIGINT) AS minutes
FROM f WHERE first_bar > make_timestamp(y, 1, 1, 0, 0, 0)
