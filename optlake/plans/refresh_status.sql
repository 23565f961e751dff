-- Catalog after expiring (before the 2024-04-01 day) and completing (bars reach expiry).
WITH last AS (SELECT instrument_id, max(timestamp) AS last_bar FROM option_candles GROUP BY instrument_id),
done AS (
  SELECT DISTINCT instrument_name FROM option_catalog c JOIN last l USING (instrument_id)
  WHERE l.last_bar >= c.expiration_timestamp
)
SELECT instrument_id, instrument_name, instrument_type, kind, option_type, price_index, base_currency,
       quote_currency, counter_currency, settlement_currency, settlement_period, tick_size_steps, strike,
       contract_size, tick_size, min_trade_amount, maker_commission, taker_commission, block_trade_commission,
       block_trade_tick_size, block_trade_min_trade_amount, creation_timestamp, expiration_timestamp, not_found,
       CASE WHEN expiration_timestamp < TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN false ELSE is_active END AS is_active,
       CASE WHEN instrument_name IN (SELECT instrument_name FROM done) THEN true ELSE is_complete END AS is_complete,
       rfq
FROM option_catalog
