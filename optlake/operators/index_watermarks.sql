-- Last stored bar per exchange and symbol.
SELECT exchange, index_name, max(timestamp) AS max_timestamp FROM index_candles GROUP BY 1, 2
