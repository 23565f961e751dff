-- Last stored bar per active, incomplete catalog instrument that has bars.
WITH sel AS (
  SELECT instrument_id, min(instrument_name) AS instrument_name,
         min(creation_timestamp) AS creation_timestamp, min(expiration_timestamp) AS expiration_timestamp
  FROM option_catalog WHERE is_active = true AND is_complete = false GROUP BY instrument_id
), last AS (SELECT instrument_id, max(timestamp) AS max_timestamp FROM option_candles GROUP BY instrument_id)
SELECT instrument_name, instrument_id, true AS is_active, creation_timestamp, expiration_timestamp, max_timestamp
FROM sel JOIN last USING (instrument_id)
