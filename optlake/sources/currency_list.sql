-- Distinct currencies reported by currency-list responses.
SELECT DISTINCT e ->> 'currency' AS currency
FROM payloads, unnest(CAST(body::JSON -> 'result' AS JSON[])) t(e)
WHERE endpoint = 'currencies' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
  AND json_type(body::JSON -> 'result') = 'ARRAY' AND e ->> 'currency' IS NOT NULL
