-- Stored option bars re-tagged: exchange, price index, type, bar id and the legacy tag.
SELECT timestamp, open, high, low, close, volume, instrument_name, instrument_id,
       instrument_id || '-' || CAST(epoch_ms(timestamp) AS VARCHAR) || '.0' AS data_id,
       'deribit' AS exchange,
       lower(regexp_extract(instrument_name, '^([^-_]*)', 1)) || '_usd' AS price_index,
       'option' AS instrument_type,
       lower(substr(instrument_name, 1, 3)) || '_usd' AS legacy_price_index
FROM option_candles
