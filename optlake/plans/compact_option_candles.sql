-- Every stored option bar once, with the tags that its name implies.
SELECT timestamp, open, high, low, close, volume, instrument_name, instrument_id,
       instrument_id || '-' || CAST(epoch_ms(timestamp) AS VARCHAR) || '.0' AS data_id, 'deribit' AS exchange,
       lower(regexp_extract(instrument_name, '^([^-_]*)', 1)) || '_usd' AS price_index, 'option' AS instrument_type
FROM (
  SELECT *, row_number() OVER (PARTITION BY instrument_id, timestamp
                               ORDER BY volume DESC, close DESC, high DESC, open DESC, low, instrument_name) AS copy
  FROM option_candles
) WHERE copy = 1
