-- BTCUSDT bars of 2024, copies kept.
SELECT * FROM index_candles
WHERE index_name = 'BTCUSDT' AND timestamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND timestamp < TIMESTAMPTZ '2025-01-01 00:00:00+00'
