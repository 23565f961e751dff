-- Instruments, rows and distinct bars per underlying, with its share of rows.
WITH t AS (
  SELECT lower(regexp_extract(instrument_name, '^([^-_]*)', 1)) || '_usd' AS price_index, instrument_id, timestamp
  FROM option_candles
)
SELECT price_index, count(DISTINCT instrument_id) AS instruments, count(*) AS rows,
       count(DISTINCT (instrument_id, timestamp)) AS bars, count(*) / (SELECT count(*) FROM option_candles) AS share
FROM t GROUP BY 1
