-- Names whose price-index tag differs from the legacy three-character rule.
SELECT instrument_name,
       lower(regexp_extract(instrument_name, '^([^-_]*)', 1)) || '_usd' AS price_index,
       lower(substr(instrument_name, 1, 3)) || '_usd' AS legacy_price_index,
       list_sort(list_distinct(list(price_index) FILTER (WHERE price_index IS NOT NULL))) AS stored_tags
FROM option_candles
GROUP BY instrument_name
HAVING lower(regexp_extract(instrument_name, '^([^-_]*)', 1)) <> lower(substr(instrument_name, 1, 3))
