-- Report of one collector cycle over the landed payloads (one micro-batch): rows each step wrote.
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
),
synced AS (
  SELECT instrument_id, instrument_name, instrument_type, kind, option_type, price_index, base_currency, quote_currency, counter_currency, settlement_currency, settlement_period, tick_size_steps, strike, contract_size, tick_size, min_trade_amount, maker_commission, taker_commission, block_trade_commission, block_trade_tick_size, block_trade_min_trade_amount, creation_timestamp, expiration_timestamp, not_found, is_active, is_complete, rfq FROM option_catalog
  UNION ALL
  SELECT instrument_id, instrument_name, instrument_type, kind, option_type, price_index, base_currency, quote_currency, counter_currency, settlement_currency, settlement_period, tick_size_steps, strike, contract_size, tick_size, min_trade_amount, maker_commission, taker_commission, block_trade_commission, block_trade_tick_size, block_trade_min_trade_amount, creation_timestamp, expiration_timestamp, not_found, is_active, is_complete, rfq FROM best
  WHERE instrument_id NOT IN (SELECT instrument_id FROM option_catalog WHERE instrument_id IS NOT NULL)
), stored_last AS (SELECT instrument_id, max(timestamp) AS last_bar FROM option_candles GROUP BY 1),
done AS (
  SELECT DISTINCT instrument_name FROM synced c JOIN stored_last l USING (instrument_id)
  WHERE l.last_bar >= c.expiration_timestamp
), refreshed AS (
  SELECT * REPLACE (
    CASE WHEN expiration_timestamp < TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN false ELSE is_active END AS is_active,
    CASE WHEN instrument_name IN (SELECT instrument_name FROM done) THEN true ELSE is_complete END AS is_complete)
  FROM synced
), p AS (
  SELECT payload_id, fetched_at, request['instrument_id'] AS instrument_id,
         request['instrument_name'] AS instrument_name, body::JSON -> 'result' AS r
  FROM payloads
  WHERE endpoint = 'option_candles' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
), ok AS (
  SELECT *, json_array_length(r -> 'ticks') AS n FROM p
  WHERE r ->> 'status' = 'ok' AND n > 0
    AND json_array_length(r -> 'open') = n AND json_array_length(r -> 'high') = n
    AND json_array_length(r -> 'low') = n AND json_array_length(r -> 'close') = n
    AND json_array_length(r -> 'volume') = n
), bars AS (
  SELECT payload_id, fetched_at, instrument_id, instrument_name, i,
         make_timestamptz(CAST(CAST(r -> 'ticks' ->> CAST(i AS INTEGER) AS DOUBLE) AS BIGINT) * 1000) AS timestamp,
         CAST(r -> 'open' ->> CAST(i AS INTEGER) AS DOUBLE) AS open,
         CAST(r -> 'high' ->> CAST(i AS INTEGER) AS DOUBLE) AS high,
         CAST(r -> 'low' ->> CAST(i AS INTEGER) AS DOUBLE) AS low,
         CAST(r -> 'close' ->> CAST(i AS INTEGER) AS DOUBLE) AS close,
         CAST(r -> 'volume' ->> CAST(i AS INTEGER) AS DOUBLE) AS volume
  FROM ok, range(CAST(n AS BIGINT)) t(i)
), closed AS (SELECT * FROM bars WHERE timestamp + INTERVAL 1 MINUTE <= fetched_at),
sel AS (
  SELECT is_active AS a, instrument_id,
         arg_min(struct_pack(instrument_name, creation_timestamp, expiration_timestamp),
                 (instrument_name, creation_timestamp, expiration_timestamp)) AS c
  FROM refreshed WHERE is_active IS NOT NULL GROUP BY 1, 2
), plan1 AS (
  SELECT s.instrument_id, coalesce(s.c.creation_timestamp, TIMESTAMP '1970-01-01') AS s, s.c.expiration_timestamp AS e
  FROM sel s WHERE s.a = false
), win1 AS (
  SELECT * FROM (
    SELECT b.*, row_number() OVER (PARTITION BY b.instrument_id, b.timestamp ORDER BY b.fetched_at, b.payload_id, b.i) AS rn
    FROM closed b JOIN plan1 USING (instrument_id) WHERE b.timestamp BETWEEN plan1.s AND plan1.e) w
  WHERE rn = 1 AND NOT EXISTS (
    SELECT 1 FROM option_candles o WHERE o.instrument_id = w.instrument_id AND o.timestamp = w.timestamp)
), stored1 AS (
  SELECT instrument_id, timestamp FROM option_candles UNION ALL SELECT instrument_id, timestamp FROM win1
), plan2 AS (
  SELECT s.instrument_id, coalesce(s.c.creation_timestamp, TIMESTAMP '1970-01-01') AS s, s.c.expiration_timestamp AS e
  FROM sel s WHERE s.a = true
), win2 AS (
  SELECT * FROM (
    SELECT b.*, row_number() OVER (PARTITION BY b.instrument_id, b.timestamp ORDER BY b.fetched_at, b.payload_id, b.i) AS rn
    FROM closed b JOIN plan2 USING (instrument_id) WHERE b.timestamp BETWEEN plan2.s AND plan2.e) w
  WHERE rn = 1 AND NOT EXISTS (
    SELECT 1 FROM stored1 o WHERE o.instrument_id = w.instrument_id AND o.timestamp = w.timestamp)
), won AS (SELECT * FROM win1 UNION ALL SELECT * FROM win2), ix_p AS (
  SELECT payload_id, fetched_at, request['symbol'] AS index_name, body::JSON AS j
  FROM payloads
  WHERE endpoint = 'index_candles' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body::JSON) = 'ARRAY'
), ix_e AS (
  SELECT payload_id, fetched_at, index_name, i, j -> CAST(i AS INTEGER) AS v
  FROM ix_p, range(CAST(json_array_length(j) AS BIGINT)) t(i)
), ix_bad AS (
  SELECT DISTINCT payload_id FROM ix_e
  WHERE json_type(v) <> 'ARRAY' OR json_array_length(v) < 5 OR try_cast(v ->> 0 AS DOUBLE) IS NULL
     OR try_cast(v ->> 1 AS DOUBLE) IS NULL OR try_cast(v ->> 2 AS DOUBLE) IS NULL
     OR try_cast(v ->> 3 AS DOUBLE) IS NULL OR try_cast(v ->> 4 AS DOUBLE) IS NULL
), ix_bars AS (
  SELECT payload_id, fetched_at, i, index_name, 'binance' AS exchange,
         make_timestamptz(CAST(CAST(v ->> 0 AS DOUBLE) AS BIGINT) * 1000) AS timestamp,
         CAST(v ->> 1 AS DOUBLE) AS open, CAST(v ->> 2 AS DOUBLE) AS high,
         CAST(v ->> 3 AS DOUBLE) AS low, CAST(v ->> 4 AS DOUBLE) AS close
  FROM ix_e WHERE payload_id NOT IN (SELECT payload_id FROM ix_bad)
), ix_win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exchange, index_name, timestamp
                                              ORDER BY fetched_at, payload_id, i) AS rn
                 FROM ix_bars WHERE timestamp + INTERVAL 1 MINUTE <= fetched_at) WHERE rn = 1
),
ix_new AS (
  SELECT * FROM ix_win w WHERE NOT EXISTS (
    SELECT 1 FROM index_candles s WHERE s.exchange = w.exchange AND s.index_name = w.index_name AND s.timestamp = w.timestamp)
)
SELECT CAST(0 AS BIGINT) AS batch_id, 1 AS step_no, 'catalog' AS step, count(*) AS rows FROM synced
UNION ALL SELECT 0, 2, 'status_complete', count(*) FROM refreshed WHERE is_complete
UNION ALL SELECT 0, 3, 'expired_options', count(*) FROM win1
UNION ALL SELECT 0, 4, 'active_options', count(*) FROM win2
UNION ALL SELECT 0, 5, 'indexes', count(*) FROM ix_new
