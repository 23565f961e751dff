-- Catalog instruments rejected as unknown: first rejection day, deactivated.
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
SELECT * FROM upd
