-- Correlation of the minute returns of every two series at every lag up to half an hour; the greatest of each pair.
WITH b AS (
  SELECT * FROM (
    SELECT exchange, index_name, timestamp, close,
           row_number() OVER (PARTITION BY exchange, index_name, timestamp ORDER BY high DESC, low, close DESC, open DESC) AS rn
    FROM index_candles) WHERE rn = 1
), r AS (
  SELECT n.exchange, n.index_name, epoch_us(n.timestamp) AS us, ln(n.close / p.close) AS ret
  FROM b n JOIN b p ON n.exchange = p.exchange AND n.index_name = p.index_name AND n.timestamp = p.timestamp + INTERVAL 1 MINUTE
  WHERE n.close > 0 AND p.close > 0 AND isfinite(n.close) AND isfinite(p.close)
), lags AS (SELECT CAST(unnest(generate_series(-30, 30)) AS INTEGER) AS lag),
shifted AS (SELECT r.*, lag, us - lag * 60000000 AS meets FROM r, lags),
c AS (
  SELECT x.exchange AS exchange_a, x.index_name AS index_name_a, y.exchange AS exchange_b, y.index_name AS index_name_b, y.lag,
         corr(x.ret, y.ret) AS correlation, count(*) AS returns, var_pop(x.ret) AS va, var_pop(y.ret) AS vb
  FROM r x JOIN shifted y ON x.us = y.meets AND (x.exchange < y.exchange OR (x.exchange = y.exchange AND x.index_name < y.index_name))
  GROUP BY 1, 2, 3, 4, 5
)
SELECT exchange_a, index_name_a, exchange_b, index_name_b, lag, correlation, returns
FROM (SELECT *, row_number() OVER (PARTITION BY exchange_a, index_name_a, exchange_b, index_name_b
                                   ORDER BY correlation DESC, abs(lag), lag DESC) AS place
      FROM c WHERE returns >= 500 AND va > 0 AND vb > 0)
WHERE place = 1
