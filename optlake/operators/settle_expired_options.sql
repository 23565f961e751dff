-- Mean index close of the half hour before expiry, and what the option paid at it.
WITH options AS (
  SELECT *, lower(regexp_extract(instrument_name, '^([^-_]*)', 1)) || '_usd' AS underlying
  FROM (SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY expiration_timestamp DESC, instrument_name DESC,
                                     strike DESC, option_type DESC, instrument_type DESC) AS copy FROM option_catalog)
  WHERE copy = 1 AND expiration_timestamp <= TIMESTAMP '2024-04-01'
), bars AS (
  SELECT replace(lower(index_name), 'usdt', '_usd') AS underlying, timestamp, close
  FROM (SELECT *, row_number() OVER (PARTITION BY exchange, index_name, timestamp
                                     ORDER BY high DESC, low, close DESC, open DESC) AS copy FROM index_candles)
  WHERE copy = 1 AND close > 0 AND isfinite(close)
), settled AS (
  SELECT o.instrument_id, o.instrument_name, o.option_type, o.strike, o.expiration_timestamp, o.instrument_type,
         count(b.close) AS delivery_bars, avg(b.close) AS delivery_price
  FROM options o LEFT JOIN bars b ON b.underlying = o.underlying AND b.timestamp < o.expiration_timestamp
                                  AND b.timestamp >= o.expiration_timestamp - INTERVAL 30 MINUTE
  GROUP BY ALL
)
SELECT instrument_id, instrument_name, option_type, strike, expiration_timestamp, delivery_bars, delivery_price,
       CASE WHEN delivery_price IS NOT NULL THEN
         greatest(CASE option_type WHEN 'call' THEN delivery_price - strike ELSE strike - delivery_price END, 0)
         / CASE instrument_type WHEN 'reversed' THEN delivery_price ELSE 1 END END AS payoff
FROM settled
