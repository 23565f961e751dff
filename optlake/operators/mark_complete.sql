-- Incomplete instruments whose last stored bar reaches expiry.
WITH last AS (SELECT instrument_id, max(timestamp) AS last_bar FROM option_candles GROUP BY instrument_id)
SELECT instrument_id, min(instrument_name) AS instrument_name, min(expiration_timestamp) AS expiration_timestamp,
       max(last_bar) AS last_bar
FROM option_catalog JOIN last USING (instrument_id)
WHERE coalesce(is_complete, false) = false AND expiration_timestamp <= last_bar
GROUP BY instrument_id
