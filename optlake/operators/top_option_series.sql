-- The 20 instruments with the most distinct bars and their share of all bars.
WITH b AS (SELECT instrument_id, count(DISTINCT timestamp) AS bars FROM option_candles GROUP BY 1)
SELECT CAST(rank AS INTEGER) AS rank, instrument_id, bars, share FROM (
  SELECT row_number() OVER (ORDER BY bars DESC, instrument_id) AS rank, instrument_id, bars,
         bars / (SELECT sum(bars) FROM b) AS share FROM b)
WHERE rank <= 20
