-- Changes of each instrument's listing terms, in the order in which listings were fetched.
WITH p AS (
  SELECT payload_id, fetched_at, coalesce(lower(request['expired']) = 'true', false) AS expired, body::JSON AS j
  FROM payloads WHERE endpoint = 'instruments' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
), e AS (
  SELECT payload_id, fetched_at, expired, i, j -> 'result' -> CAST(i AS INTEGER) AS v
  FROM p, range(CAST(json_array_length(j -> 'result') AS BIGINT)) t(i)
), chosen AS (
  SELECT * FROM (
    SELECT *, v ->> 'instrument_id' AS id, row_number() OVER (PARTITION BY v ->> 'instrument_id', fetched_at
                                                            ORDER BY expired DESC, payload_id DESC, i DESC) AS copy
    FROM e WHERE (v ->> 'instrument_id') IS NOT NULL) WHERE copy = 1
), terms AS (
  SELECT id AS instrument_id, fetched_at, v ->> 'instrument_name' AS instrument_name, v ->> 'instrument_type' AS instrument_type,
         v ->> 'kind' AS kind, v ->> 'option_type' AS option_type, v ->> 'price_index' AS price_index, v ->> 'base_currency' AS base_currency,
         v ->> 'quote_currency' AS quote_currency, v ->> 'counter_currency' AS counter_currency, v ->> 'settlement_currency' AS settlement_currency,
         v ->> 'settlement_period' AS settlement_period, v ->> 'tick_size_steps' AS tick_size_steps,
         try_cast(v ->> 'strike' AS DOUBLE) AS strike, try_cast(v ->> 'contract_size' AS DOUBLE) AS contract_size,
         try_cast(v ->> 'tick_size' AS DOUBLE) AS tick_size, try_cast(v ->> 'min_trade_amount' AS DOUBLE) AS min_trade_amount,
         try_cast(v ->> 'maker_commission' AS DOUBLE) AS maker_commission, try_cast(v ->> 'taker_commission' AS DOUBLE) AS taker_commission,
         try_cast(v ->> 'block_trade_commission' AS DOUBLE) AS block_trade_commission,
         try_cast(v ->> 'block_trade_tick_size' AS DOUBLE) AS block_trade_tick_size,
         try_cast(v ->> 'block_trade_min_trade_amount' AS DOUBLE) AS block_trade_min_trade_amount,
         make_timestamp(CAST(v ->> 'creation_timestamp' AS BIGINT) * 1000) AS creation_timestamp,
         make_timestamp(CAST(v ->> 'expiration_timestamp' AS BIGINT) * 1000) AS expiration_timestamp,
         try_cast(v ->> 'is_active' AS BOOLEAN) AS is_active, try_cast(v ->> 'rfq' AS BOOLEAN) AS rfq
  FROM chosen
), changes AS (
  SELECT * FROM (SELECT *, lag(t) OVER w AS before, row_number() OVER w AS place
                 FROM (SELECT *, to_json(struct_pack(a := instrument_name, b := instrument_type, c := kind, d := option_type, e := price_index,
                         f := base_currency, g := quote_currency, h := counter_currency, i := settlement_currency, j := settlement_period,
                         k := tick_size_steps, l := strike, m := contract_size, n := tick_size, o := min_trade_amount, p := maker_commission,
                         q := taker_commission, r := block_trade_commission, s := block_trade_tick_size, t := block_trade_min_trade_amount,
                         u := creation_timestamp, v := expiration_timestamp, w := is_active, x := rfq)) AS t FROM terms)
                 WINDOW w AS (PARTITION BY instrument_id ORDER BY fetched_at))
  WHERE place = 1 OR t <> before
)
SELECT instrument_id, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY instrument_id ORDER BY fetched_at) AS valid_to,
       * EXCLUDE (instrument_id, fetched_at, t, before, place)
FROM changes
