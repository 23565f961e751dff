-- Yearly volatility per index series and UTC day from log returns of consecutive stored minutes.
WITH b AS (
  SELECT * FROM (
    SELECT exchange, index_name, timestamp, close,
           row_number() OVER (PARTITION BY exchange, index_name, timestamp ORDER BY high DESC, low, close DESC, open DESC) AS rn
    FROM index_candles) WHERE rn = 1
), r AS (
  SELECT n.exchange, n.index_name, CAST(n.timestamp AS DATE) AS day, ln(n.close / p.close) AS ret
  FROM b n JOIN b p ON n.exchange = p.exchange AND n.index_name = p.index_name AND n.timestamp = p.timestamp + INTERVAL 1 MINUTE
  WHERE n.close > 0 AND p.close > 0 AND isfinite(n.close) AND isfinite(p.close)
)
SELECT exchange, index_name, day, count(*) AS returns, sqrt(avg(ret * ret) * 525600) AS volatility
FROM r GROUP BY 1, 2, 3
