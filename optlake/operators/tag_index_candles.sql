-- Stored index bars with their price index and type.
SELECT data_id, index_name, exchange, timestamp, open, high, low, close,
       replace(lower(index_name), 'usdt', '_usd') AS price_index, 'index' AS instrument_type
FROM index_candles
