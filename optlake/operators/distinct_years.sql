-- Years per index series with row and distinct-bar counts.
SELECT exchange, index_name, CAST(year(timestamp) AS INTEGER) AS year, count(*) AS rows,
       count(DISTINCT timestamp) AS bars
FROM index_candles GROUP BY 1, 2, 3
