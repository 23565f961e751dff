-- Minute by minute: how many series of each exchange lack a bar, joined into runs of two and more.
WITH covered AS (
  SELECT DISTINCT exchange, index_name, epoch_us(timestamp) // 60000000 AS minute FROM index_candles
), spans AS (
  SELECT exchange, index_name, min(minute) AS first, max(minute) AS last FROM covered GROUP BY 1, 2
), every AS (
  SELECT exchange, index_name, unnest(generate_series(first, last)) AS minute FROM spans
), lacking AS (
  SELECT exchange, minute, count(*) AS n, list(index_name) AS names
  FROM (SELECT * FROM every EXCEPT SELECT * FROM covered) GROUP BY 1, 2 HAVING count(*) >= 2
), runs AS (
  SELECT *, minute - row_number() OVER (PARTITION BY exchange ORDER BY minute) AS run FROM lacking
)
SELECT exchange, make_timestamp(min(minute) * 60000000) AS outage_start, make_timestamp(max(minute) * 60000000) AS outage_end,
       count(*) AS minutes, CAST(max(n) AS INTEGER) AS most_series, list_sort(list_distinct(flatten(list(names)))) AS index_names
FROM runs GROUP BY exchange, run
