-- The default lake question: rows, series, catalogued series and bar span per underlying and feed.
WITH u AS (
  SELECT lower(regexp_extract(instrument_name, '^([^-_]*)', 1)) || '_usd' AS price_index, 'option' AS instrument_type,
         instrument_id AS series, timestamp, instrument_id IN (SELECT instrument_id FROM option_catalog) AS listed
  FROM option_candles
  UNION ALL
  SELECT replace(lower(index_name), 'usdt', '_usd') AS price_index, 'index' AS instrument_type,
         index_name AS series, timestamp, false AS listed
  FROM index_candles
)
SELECT price_index, instrument_type, count(*) AS rows, count(DISTINCT series) AS series,
       count(DISTINCT series) FILTER (WHERE listed) AS listed_series,
       min(timestamp) AS first_bar, max(timestamp) AS last_bar
FROM u GROUP BY 1, 2
