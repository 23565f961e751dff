-- First and last bar per catalog instrument name and whether the bars reach expiry.
WITH cat AS (SELECT DISTINCT instrument_id, instrument_name, creation_timestamp, expiration_timestamp FROM option_catalog),
per_id AS (SELECT instrument_id, min(timestamp) AS first_bar, max(timestamp) AS last_bar FROM option_candles GROUP BY 1),
agg AS (
  SELECT instrument_name, min(first_bar) AS first_bar, max(last_bar) AS last_bar,
         min(creation_timestamp) AS creation_timestamp, min(expiration_timestamp) AS expiration_timestamp
  FROM cat JOIN per_id USING (instrument_id) GROUP BY instrument_name
)
SELECT *, last_bar >= expiration_timestamp AS reaches_expiry FROM agg
