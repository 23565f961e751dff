-- Five-minute candles per instrument from de-duplicated one-minute bars.
WITH b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY instrument_id, timestamp
                 ORDER BY volume DESC, close DESC, high DESC, open DESC, low ASC) AS rn FROM option_candles) WHERE rn = 1
)
SELECT instrument_id, make_timestamp(epoch_us(timestamp) // 300000000 * 300000000) AS bucket_start,
       arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
       sum(volume) AS volume, count(*) AS bars
FROM b GROUP BY 1, 2
