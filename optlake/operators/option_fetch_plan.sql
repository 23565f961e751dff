-- Load window per active, incomplete option: after the last bar (or from creation) to expiry.
WITH sel AS (
  SELECT instrument_id, min(instrument_name) AS instrument_name,
         min(creation_timestamp) AS creation_timestamp, min(expiration_timestamp) AS expiration_timestamp
  FROM option_catalog WHERE is_active = true AND is_complete = false GROUP BY instrument_id
), last AS (SELECT instrument_id, max(timestamp) AS max_timestamp FROM option_candles GROUP BY instrument_id),
plan AS (
  SELECT instrument_id, instrument_name,
         coalesce(max_timestamp + INTERVAL 1 MINUTE, creation_timestamp) AS start_timestamp,
         expiration_timestamp AS end_timestamp
  FROM sel LEFT JOIN last USING (instrument_id)
)
SELECT * FROM plan WHERE start_timestamp <= end_timestamp
