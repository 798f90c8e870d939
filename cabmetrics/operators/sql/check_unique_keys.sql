-- Non-NULL keys that occur more than once, per table.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
SELECT 'taxi_trips' AS table_name, unique_key, CAST(count(*) AS BIGINT) AS occurrences FROM taxi_trips WHERE unique_key IS NOT NULL GROUP BY unique_key HAVING count(*) > 1
UNION ALL
SELECT 'loaded_trips', unique_key, CAST(count(*) AS BIGINT) FROM loaded_trips WHERE unique_key IS NOT NULL GROUP BY unique_key HAVING count(*) > 1
