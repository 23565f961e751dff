-- Both feeds tagged in one table, with the four lake partition columns.
WITH o AS (
  SELECT timestamp, open, high, low, close, volume, instrument_name, instrument_id,
         instrument_id || '-' || CAST(epoch_ms(timestamp) AS VARCHAR) || '.0' AS data_id, 'deribit' AS exchange,
         lower(regexp_extract(instrument_name, '^([^-_]*)', 1)) || '_usd' AS price_index, 'option' AS instrument_type,
         CAST(NULL AS VARCHAR) AS index_name
  FROM option_candles
), i AS (
  SELECT timestamp, open, high, low, close, CAST(NULL AS DOUBLE) AS volume, CAST(NULL AS VARCHAR) AS instrument_name,
         CAST(NULL AS VARCHAR) AS instrument_id, data_id, exchange, replace(lower(index_name), 'usdt', '_usd') AS price_index,
         'index' AS instrument_type, index_name
  FROM index_candles
), u AS (SELECT * FROM o UNION ALL SELECT * FROM i)
SELECT *, exchange AS "p-exchange", price_index AS "p-price_index", CAST(year(timestamp) AS INTEGER) AS "p-year",
       instrument_type AS "p-instrument_type"
FROM u
