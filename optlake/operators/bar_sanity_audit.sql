-- Stored rows breaking price sanity, with the first failing rule.
WITH o AS (
  SELECT 'option' AS source, instrument_id AS series, timestamp,
    CASE WHEN open IS NULL OR isnan(open) OR open <= 0 OR high IS NULL OR isnan(high) OR high <= 0
              OR low IS NULL OR isnan(low) OR low <= 0 OR close IS NULL OR isnan(close) OR close <= 0 THEN 'price'
         WHEN high < greatest(open, close) OR low > least(open, close) THEN 'range'
         WHEN volume IS NULL OR volume < 0 THEN 'volume'
         WHEN epoch_us(timestamp) % 60000000 <> 0 THEN 'minute' END AS reason
  FROM option_candles
), i AS (
  SELECT 'index' AS source, index_name AS series, timestamp,
    CASE WHEN open IS NULL OR isnan(open) OR open <= 0 OR high IS NULL OR isnan(high) OR high <= 0
              OR low IS NULL OR isnan(low) OR low <= 0 OR close IS NULL OR isnan(close) OR close <= 0 THEN 'price'
         WHEN high < greatest(open, close) OR low > least(open, close) THEN 'range'
         WHEN epoch_us(timestamp) % 60000000 <> 0 THEN 'minute' END AS reason
  FROM index_candles
)
SELECT * FROM o WHERE reason IS NOT NULL UNION ALL SELECT * FROM i WHERE reason IS NOT NULL
