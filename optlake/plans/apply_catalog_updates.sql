-- Catalog with not-found updates applied by instrument id.
WITH rejected AS (
  SELECT request['instrument_name'] AS instrument_name, min(fetched_at) AS first_rejected
  FROM payloads
  WHERE endpoint = 'option_candles' AND body IS NOT NULL AND json_valid(body)
    AND (body::JSON -> 'error' -> 'data' ->> 'reason') = 'instrument not found'
  GROUP BY 1
), upd AS (
  SELECT c.instrument_id, min(c.instrument_name) AS instrument_name, date_trunc('day', min(r.first_rejected)) AS not_found,
         false AS is_active
  FROM (SELECT DISTINCT instrument_id, instrument_name FROM option_catalog) c
  JOIN rejected r USING (instrument_name) GROUP BY c.instrument_id
)
SELECT c.instrument_id, c.instrument_name, c.instrument_type, c.kind, c.option_type, c.price_index, c.base_currency, c.quote_currency, c.counter_currency, c.settlement_currency, c.settlement_period, c.tick_size_steps, c.strike, c.contract_size, c.tick_size, c.min_trade_amount, c.maker_commission, c.taker_commission, c.block_trade_commission, c.block_trade_tick_size, c.block_trade_min_trade_amount, c.creation_timestamp, c.expiration_timestamp, CASE WHEN u.instrument_id IS NOT NULL THEN u.not_found ELSE c.not_found END AS not_found, CASE WHEN u.instrument_id IS NOT NULL THEN u.is_active ELSE c.is_active END AS is_active, c.is_complete, c.rfq
FROM option_catalog c LEFT JOIN upd u ON c.instrument_id = u.instrument_id
