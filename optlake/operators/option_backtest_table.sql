-- Each option at each whole hour: its and its underlying's latest bar known by then, and the final payoff.
WITH options AS (
  SELECT *, lower(regexp_extract(instrument_name, '^([^-_]*)', 1)) || '_usd' AS underlying
  FROM (SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY expiration_timestamp DESC, instrument_name DESC,
                                     strike DESC, option_type DESC, instrument_type DESC) AS copy FROM option_catalog)
  WHERE copy = 1
), bars AS (
  SELECT instrument_id, timestamp, close
  FROM (SELECT *, row_number() OVER (PARTITION BY instrument_id, timestamp
                                     ORDER BY volume DESC, close DESC, high DESC, open DESC, low) AS copy FROM option_candles)
  WHERE copy = 1
), index_bars AS (
  SELECT replace(lower(index_name), 'usdt', '_usd') AS underlying, exchange, index_name, timestamp, close
  FROM (SELECT *, row_number() OVER (PARTITION BY exchange, index_name, timestamp
                                     ORDER BY high DESC, low, close DESC, open DESC) AS copy FROM index_candles)
  WHERE copy = 1 AND close > 0 AND isfinite(close)
), single_bars AS (
  SELECT underlying, timestamp, arg_min(close, struct_pack(e := exchange, n := index_name)) AS close FROM index_bars GROUP BY 1, 2
), deliveries AS (
  SELECT o.instrument_id, avg(b.close) AS price
  FROM options o JOIN index_bars b ON b.underlying = o.underlying AND b.timestamp < o.expiration_timestamp
                                   AND b.timestamp >= o.expiration_timestamp - INTERVAL 30 MINUTE
  WHERE o.expiration_timestamp <= TIMESTAMP '2024-04-01' GROUP BY 1
), hours AS (
  SELECT o.*, make_timestamp(unnest(generate_series(
           CAST(ceil((epoch_us(f.first) + 60000000) / 3600000000) AS BIGINT),
           epoch_us(least(o.expiration_timestamp, TIMESTAMP '2024-04-01')) // 3600000000)) * 3600000000) AS hour
  FROM options o JOIN (SELECT instrument_id, min(timestamp) AS first FROM bars GROUP BY 1) f USING (instrument_id)
), with_bar AS (
  SELECT h.*, b.timestamp AS bar_timestamp, b.close
  FROM hours h ASOF LEFT JOIN bars b ON h.instrument_id = b.instrument_id AND h.hour >= b.timestamp + INTERVAL 1 MINUTE
)
SELECT w.instrument_id, w.hour, w.option_type, w.strike, w.bar_timestamp, w.close,
       u.timestamp AS underlying_timestamp, u.close AS underlying_close,
       (epoch_us(w.expiration_timestamp) - epoch_us(w.hour)) / 3600000000.0 AS maturity,
       CASE WHEN d.price IS NOT NULL THEN
         greatest(CASE w.option_type WHEN 'call' THEN d.price - w.strike ELSE w.strike - d.price END, 0)
         / CASE w.instrument_type WHEN 'reversed' THEN d.price ELSE 1 END END AS payoff
FROM with_bar w ASOF LEFT JOIN single_bars u ON w.underlying = u.underlying AND w.hour >= u.timestamp + INTERVAL 1 MINUTE
LEFT JOIN deliveries d ON d.instrument_id = w.instrument_id
