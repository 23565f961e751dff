-- Index prices from quote responses, stamped with fetch time.
SELECT payload_id, request['index_name'] AS price_index, fetched_at,
       CAST(body::JSON -> 'result' ->> 'index_price' AS DOUBLE) AS index_price
FROM payloads
WHERE endpoint = 'index_quote' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
  AND json_type(body::JSON -> 'result' -> 'index_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
