-- Instruments a refresh on 2024-04-01 turns inactive: active with expiry before that day.
SELECT instrument_id, min(instrument_name) AS instrument_name, min(expiration_timestamp) AS expiration_timestamp
FROM option_catalog
WHERE is_active = true AND expiration_timestamp < TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY instrument_id
