-- Request pages of at most 500 closed one-minute bars from each watermark to 2024-04-01.
WITH wm AS (
  SELECT exchange, index_name, epoch_us(max(timestamp)) AS last_us FROM index_candles GROUP BY 1, 2
), span AS (
  SELECT exchange, index_name, last_us,
         (epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - last_us) // 60000000 - 1 AS n
  FROM wm
), pg AS (
  SELECT exchange, index_name, last_us, n, p AS page_no
  FROM span, range(1, CAST((n + 499) // 500 + 1 AS BIGINT)) t(p) WHERE n > 0
)
SELECT exchange, index_name, CAST(page_no AS INTEGER) AS page_no,
       make_timestamp(last_us + ((page_no - 1) * 500 + 1) * 60000000) AS page_start,
       make_timestamp(last_us + (least(page_no * 500, n)) * 60000000) AS page_end,
       CAST(least(500, n - (page_no - 1) * 500) AS INTEGER) AS bars
FROM pg
