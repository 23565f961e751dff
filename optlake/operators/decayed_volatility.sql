-- Every return of a series up to each minute, weighted by its age (half after an hour).
WITH b AS (
  SELECT * FROM (
    SELECT exchange, index_name, timestamp, close,
           row_number() OVER (PARTITION BY exchange, index_name, timestamp ORDER BY high DESC, low, close DESC, open DESC) AS rn
    FROM index_candles) WHERE rn = 1
), r AS (
  SELECT n.exchange, n.index_name, n.timestamp, ln(n.close / p.close) AS ret
  FROM b n JOIN b p ON n.exchange = p.exchange AND n.index_name = p.index_name AND n.timestamp = p.timestamp + INTERVAL 1 MINUTE
  WHERE n.close > 0 AND p.close > 0 AND isfinite(n.close) AND isfinite(p.close)
)
SELECT n.exchange, n.index_name, n.timestamp,
       sqrt(525600 * sum(o.ret * o.ret * power(0.5, (epoch_us(n.timestamp) - epoch_us(o.timestamp)) / 3600000000.0))
            / sum(power(0.5, (epoch_us(n.timestamp) - epoch_us(o.timestamp)) / 3600000000.0))) AS volatility
FROM r n JOIN r o ON n.exchange = o.exchange AND n.index_name = o.index_name AND o.timestamp <= n.timestamp
GROUP BY 1, 2, 3
