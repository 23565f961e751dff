-- Hourly candles per exchange and symbol from de-duplicated one-minute bars.
WITH b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exchange, index_name, timestamp
                 ORDER BY high DESC, low ASC, close DESC, open DESC) AS rn FROM index_candles) WHERE rn = 1
)
SELECT exchange, index_name, make_timestamp(epoch_us(timestamp) // 3600000000 * 3600000000) AS bucket_start,
       arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
       count(*) AS bars
FROM b GROUP BY 1, 2, 3
