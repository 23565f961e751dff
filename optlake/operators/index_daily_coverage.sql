-- Stored and missing minutes per series and UTC day from its first to last bar.
WITH d AS (
  SELECT exchange, index_name, CAST(timestamp AS DATE) AS day, count(DISTINCT timestamp) AS bars
  FROM index_candles GROUP BY 1, 2, 3
), s AS (SELECT exchange, index_name, min(day) AS d0, max(day) AS d1 FROM d GROUP BY 1, 2),
spine AS (
  SELECT exchange, index_name, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM s
)
SELECT exchange, index_name, day, CAST(coalesce(bars, 0) AS INTEGER) AS bars,
       CAST(1440 - coalesce(bars, 0) AS INTEGER) AS missing
FROM spine LEFT JOIN d USING (exchange, index_name, day)
