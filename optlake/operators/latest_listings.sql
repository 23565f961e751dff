-- Current listing per instrument: expired listing first, then latest fetch, then greatest payload.
WITH listing AS (
  SELECT payload_id, fetched_at, lower(request['expired']) = 'true' AS listed_expired,
         coalesce(CAST(try_cast(e ->> 'instrument_id' AS BIGINT) AS VARCHAR), e ->> 'instrument_id') AS instrument_id,
         e ->> 'instrument_name' AS instrument_name,
         e ->> 'instrument_type' AS instrument_type,
         e ->> 'kind' AS kind,
         e ->> 'option_type' AS option_type,
         e ->> 'price_index' AS price_index,
         e ->> 'base_currency' AS base_currency,
         e ->> 'quote_currency' AS quote_currency,
         e ->> 'counter_currency' AS counter_currency,
         e ->> 'settlement_currency' AS settlement_currency,
         e ->> 'settlement_period' AS settlement_period,
         CASE WHEN json_type(e -> 'tick_size_steps') = 'VARCHAR' THEN e ->> 'tick_size_steps' ELSE CAST(e -> 'tick_size_steps' AS VARCHAR) END AS tick_size_steps,
         try_cast(e ->> 'strike' AS DOUBLE) AS strike,
         try_cast(e ->> 'contract_size' AS DOUBLE) AS contract_size,
         try_cast(e ->> 'tick_size' AS DOUBLE) AS tick_size,
         try_cast(e ->> 'min_trade_amount' AS DOUBLE) AS min_trade_amount,
         try_cast(e ->> 'maker_commission' AS DOUBLE) AS maker_commission,
         try_cast(e ->> 'taker_commission' AS DOUBLE) AS taker_commission,
         try_cast(e ->> 'block_trade_commission' AS DOUBLE) AS block_trade_commission,
         try_cast(e ->> 'block_trade_tick_size' AS DOUBLE) AS block_trade_tick_size,
         try_cast(e ->> 'block_trade_min_trade_amount' AS DOUBLE) AS block_trade_min_trade_amount,
         make_timestamp(CAST(try_cast(e ->> 'creation_timestamp' AS DOUBLE) AS BIGINT) * 1000) AS creation_timestamp,
         make_timestamp(CAST(try_cast(e ->> 'expiration_timestamp' AS DOUBLE) AS BIGINT) * 1000) AS expiration_timestamp,
         CAST(NULL AS TIMESTAMP) AS not_found,
         try_cast(e ->> 'is_active' AS BOOLEAN) AS is_active,
         false AS is_complete,
         try_cast(e ->> 'rfq' AS BOOLEAN) AS rfq
  FROM payloads, unnest(CAST(body::JSON -> 'result' AS JSON[])) t(e)
  WHERE endpoint = 'instruments' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body::JSON -> 'result') = 'ARRAY'
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY coalesce(listed_expired, false) DESC,
                                 fetched_at DESC, payload_id DESC) AS rn
    FROM listing WHERE instrument_id IS NOT NULL) WHERE rn = 1
)
SELECT instrument_id, instrument_name, expiration_timestamp, is_active, coalesce(listed_expired, false) AS from_expired_listing, payload_id FROM best
