-- Age of the newest trip start at 2023-07-10 00:00 UTC against 24 h and 72 h limits.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
WITH m AS (SELECT max(trip_start_timestamp) AS newest_start FROM taxi_trips),
a AS (SELECT newest_start, TIMESTAMPTZ '2023-07-10 00:00:00+00' AS as_of,
             CAST(epoch_us(TIMESTAMPTZ '2023-07-10 00:00:00+00') - epoch_us(newest_start) AS DOUBLE) / 3.6e9 AS age_hours FROM m)
SELECT newest_start, as_of, age_hours,
       CASE WHEN age_hours IS NULL THEN 'error' WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 72 THEN 'warn' ELSE 'error' END AS status
FROM a
