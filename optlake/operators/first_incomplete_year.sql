-- First year from 2023 (to 2024, the year of the as-of time) whose last bar is not 31 December 23:59.
WITH series AS (SELECT DISTINCT exchange, index_name FROM index_candles),
yearly AS (
  SELECT exchange, index_name, year(timestamp) AS y, max(timestamp) AS last_bar FROM index_candles GROUP BY 1, 2, 3
), spine AS (SELECT exchange, index_name, y FROM series, range(2023, 2025) t(y)),
checked AS (
  SELECT s.exchange, s.index_name, s.y, yr.last_bar FROM spine s
  LEFT JOIN yearly yr ON s.exchange = yr.exchange AND s.index_name = yr.index_name AND s.y = yr.y
), inc AS (
  SELECT *, row_number() OVER (PARTITION BY exchange, index_name ORDER BY y) AS rn FROM checked
  WHERE last_bar IS NULL OR last_bar <> make_timestamptz(CAST(y AS BIGINT), 12, 31, 23, 59, 0, 'UTC')
)
SELECT exchange, index_name, CAST(y AS INTEGER) AS year, last_bar FROM inc WHERE rn = 1
