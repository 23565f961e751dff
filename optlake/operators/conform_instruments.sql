-- Catalog with quoted Python-style tick-size steps turned into JSON.
SELECT * REPLACE (
  CASE WHEN trim(tick_size_steps) LIKE '"%' AND json_valid(tick_size_steps)
            AND json_valid(replace(tick_size_steps::JSON->>'$', '''', '"'))
       THEN replace(tick_size_steps::JSON->>'$', '''', '"')
       ELSE tick_size_steps END AS tick_size_steps)
FROM option_catalog
