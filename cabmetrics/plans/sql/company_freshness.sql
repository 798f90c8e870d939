-- Age of each company's newest trip start at 2023-07-10 00:00 UTC.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
WITH n AS (SELECT company, max(trip_start_timestamp) AS newest_start, CAST(count(*) AS BIGINT) AS trips
           FROM taxi_trips WHERE trip_start_timestamp IS NOT NULL GROUP BY company),
a AS (SELECT company, trips, newest_start,
             CAST(epoch_us(TIMESTAMPTZ '2023-07-10 00:00:00+00') - epoch_us(newest_start) AS DOUBLE) / 3.6e9 AS age_hours FROM n)
SELECT company, trips, newest_start, age_hours,
       CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 72 THEN 'warn' ELSE 'error' END AS status
FROM a
