-- Bar series whose instrument id is missing from the catalog.
SELECT instrument_id, min(instrument_name) AS instrument_name, count(*) AS rows,
       min(timestamp) AS first_bar, max(timestamp) AS last_bar
FROM option_candles
WHERE instrument_id NOT IN (SELECT instrument_id FROM option_catalog WHERE instrument_id IS NOT NULL)
GROUP BY instrument_id
