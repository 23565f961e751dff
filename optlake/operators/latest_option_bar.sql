-- Latest bar at or before 2024-04-01 per instrument id (copies resolved by volume, close, high, open, low).
SELECT instrument_id, instrument_name, timestamp, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY instrument_id
           ORDER BY timestamp DESC, volume DESC, close DESC, high DESC, open DESC, low ASC, instrument_name) AS rn
  FROM option_candles WHERE timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00')
WHERE rn = 1
