-- Watermarks ranked latest expiry first (NULL first), ties by id.
WITH sel AS (
  SELECT instrument_id, min(instrument_name) AS instrument_name,
         min(expiration_timestamp) AS expiration_timestamp
  FROM option_catalog WHERE is_active = true AND is_complete = false GROUP BY instrument_id
), last AS (SELECT instrument_id, max(timestamp) AS max_timestamp FROM option_candles GROUP BY instrument_id),
wm AS (SELECT * FROM sel JOIN last USING (instrument_id))
SELECT CAST(row_number() OVER (ORDER BY expiration_timestamp DESC NULLS FIRST, instrument_id) AS INTEGER) AS work_rank,
       instrument_id, instrument_name, expiration_timestamp, max_timestamp
FROM wm
