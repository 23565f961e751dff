-- Cycle number and cumulative running time within each session.
WITH parts AS (
  SELECT file_name, line_no, string_split(line, '|') AS p FROM run_log
  WHERE line IS NOT NULL AND trim(line) <> '' AND NOT starts_with(ltrim(line), 'log_timestamp')
), typed AS (
  SELECT file_name, line_no, len(p) AS n,
         CASE WHEN regexp_full_match(trim(p[1]), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_strptime(trim(p[1]), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS log_timestamp,
         CASE WHEN regexp_full_match(trim(p[2]), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_strptime(trim(p[2]), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS session_start,
         CASE WHEN regexp_full_match(trim(p[3]), '(?:(\d+) days?, )?(\d+):(\d{2}):(\d{2}(?:\.\d{1,6})?)') THEN coalesce(try_cast(nullif(regexp_extract(trim(p[3]), '^(?:(\d+) days?, )?(\d+):(\d{2}):(\d{2}(?:\.\d{1,6})?)$', 1), '') AS DOUBLE), 0) * 86400 + CAST(regexp_extract(trim(p[3]), '^(?:(\d+) days?, )?(\d+):(\d{2}):(\d{2}(?:\.\d{1,6})?)$', 2) AS DOUBLE) * 3600 + CAST(regexp_extract(trim(p[3]), '^(?:(\d+) days?, )?(\d+):(\d{2}):(\d{2}(?:\.\d{1,6})?)$', 3) AS DOUBLE) * 60 + CAST(regexp_extract(trim(p[3]), '^(?:(\d+) days?, )?(\d+):(\d{2}):(\d{2}(?:\.\d{1,6})?)$', 4) AS DOUBLE) END AS running_time,
         CASE WHEN regexp_full_match(trim(p[4]), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_strptime(trim(p[4]), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS iteration_start,
         CASE WHEN regexp_full_match(trim(p[5]), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_strptime(trim(p[5]), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS iteration_end,
         CASE WHEN regexp_full_match(trim(p[6]), '(?:(\d+) days?, )?(\d+):(\d{2}):(\d{2}(?:\.\d{1,6})?)') THEN coalesce(try_cast(nullif(regexp_extract(trim(p[6]), '^(?:(\d+) days?, )?(\d+):(\d{2}):(\d{2}(?:\.\d{1,6})?)$', 1), '') AS DOUBLE), 0) * 86400 + CAST(regexp_extract(trim(p[6]), '^(?:(\d+) days?, )?(\d+):(\d{2}):(\d{2}(?:\.\d{1,6})?)$', 2) AS DOUBLE) * 3600 + CAST(regexp_extract(trim(p[6]), '^(?:(\d+) days?, )?(\d+):(\d{2}):(\d{2}(?:\.\d{1,6})?)$', 3) AS DOUBLE) * 60 + CAST(regexp_extract(trim(p[6]), '^(?:(\d+) days?, )?(\d+):(\d{2}):(\d{2}(?:\.\d{1,6})?)$', 4) AS DOUBLE) END AS iteration_duration,
         CASE WHEN regexp_full_match(trim(p[7]), '-?\d+') THEN try_cast(trim(p[7]) AS BIGINT) END AS data_written,
         CASE WHEN regexp_full_match(trim(p[8]), '-?\d+') THEN try_cast(trim(p[8]) AS BIGINT) END AS data_failed,
         CASE WHEN json_valid(trim(p[9])) AND json_type(trim(p[9])::JSON) = 'OBJECT' THEN try_cast(trim(p[9])::JSON AS MAP(VARCHAR, DOUBLE[])) END AS memory_usage
  FROM parts
), records AS (
  SELECT file_name, line_no, log_timestamp, session_start, running_time, iteration_start, iteration_end, iteration_duration, data_written, data_failed, memory_usage FROM typed
  WHERE n = 9 AND log_timestamp IS NOT NULL AND session_start IS NOT NULL AND running_time IS NOT NULL AND iteration_start IS NOT NULL AND iteration_end IS NOT NULL AND iteration_duration IS NOT NULL AND data_written IS NOT NULL AND data_failed IS NOT NULL AND memory_usage IS NOT NULL
    AND list_bool_and(list_transform(map_values(memory_usage), lambda v: len(v) = 2 AND v[1] IS NOT NULL AND v[2] IS NOT NULL))
)
SELECT file_name, line_no, session_start, iteration_start,
       CAST(row_number() OVER w AS INTEGER) AS cycle_no,
       sum(iteration_duration) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_seconds
FROM records WINDOW w AS (PARTITION BY session_start ORDER BY iteration_start, file_name, line_no)
