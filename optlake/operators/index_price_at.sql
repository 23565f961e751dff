-- Index price per lookup at as-of 2024-04-01: latest quote for the last hour or later, else the first bar from one minute before.
WITH bars AS (
  SELECT replace(lower(index_name), 'usdt', '_usd') AS price_index, timestamp, exchange, index_name,
         (open + high + low + close) / 4 AS price
  FROM (SELECT *, row_number() OVER (PARTITION BY exchange, index_name, timestamp
                                     ORDER BY high DESC, low ASC, close DESC, open DESC) AS rn FROM index_candles)
  WHERE rn = 1 AND timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
), quotes AS (
  SELECT price_index, index_price FROM (
    SELECT request['index_name'] AS price_index, CAST(body::JSON -> 'result' ->> 'index_price' AS DOUBLE) AS index_price,
           row_number() OVER (PARTITION BY request['index_name'] ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM payloads
    WHERE endpoint = 'index_quote' AND error IS NULL AND body IS NOT NULL AND json_valid(body)
      AND json_type(body::JSON -> 'result' -> 'index_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
      AND fetched_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00') WHERE rn = 1
), lk AS (
  SELECT *, CASE WHEN lookup_time IS NULL THEN NULL
                 WHEN lookup_time > TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 1 HOUR THEN 'quote'
                 ELSE 'bar' END AS source
  FROM price_lookups
), hist AS (
  SELECT l.lookup_id, arg_min(b.price, (b.timestamp, b.exchange, b.index_name)) AS bar_price
  FROM lk l JOIN bars b ON b.price_index = l.price_index AND b.timestamp >= l.lookup_time - INTERVAL 60 SECOND
  WHERE l.source = 'bar' GROUP BY 1
)
SELECT l.lookup_id, l.price_index, l.lookup_time,
       CASE WHEN l.source = 'quote' THEN q.index_price WHEN l.source = 'bar' THEN h.bar_price END AS price, l.source
FROM lk l LEFT JOIN hist h USING (lookup_id) LEFT JOIN quotes q ON q.price_index = l.price_index
