-- De-duplicated index bars with the calendar year they are written under.
SELECT data_id, index_name, exchange, timestamp, open, high, low, close, CAST(year(timestamp) AS INTEGER) AS year
FROM (SELECT *, row_number() OVER (PARTITION BY exchange, index_name, timestamp
                                   ORDER BY high DESC, low ASC, close DESC, open DESC, data_id) AS rn FROM index_candles)
WHERE rn = 1
