-- Expired, then active listing requests for every reported currency, numbered after the landed responses.
WITH c AS (
  SELECT DISTINCT e ->> 'currency' AS currency
  FROM payloads, unnest(CAST(body::JSON -> 'result' AS JSON[])) t(e)
  WHERE endpoint = 'currencies' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
    AND json_type(body::JSON -> 'result') = 'ARRAY' AND e ->> 'currency' IS NOT NULL
)
SELECT (SELECT max(payload_id) FROM payloads) + row_number() OVER (ORDER BY x DESC, currency) AS payload_id, 'instruments' AS endpoint, MAP {'currency': currency, 'kind': 'option', 'expired': x} AS request
FROM c, (VALUES ('true'), ('false')) v(x)
