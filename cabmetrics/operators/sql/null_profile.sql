-- NULL (or NaN) count per column of each window batch after one-row-per-key deduplication.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
WITH t AS (SELECT s.unique_key, s.taxi_id, s.trip_start_timestamp, s.trip_end_timestamp, s.trip_seconds, s.trip_miles, s.pickup_community_area, s.dropoff_community_area, s.fare, s.tips, s.tolls, s.extras, s.trip_total, s.payment_type, s.company, w.window_start FROM taxi_trips s JOIN (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w ON CAST(timezone('UTC', s.trip_start_timestamp) AS DATE) >= w.window_start AND CAST(timezone('UTC', s.trip_start_timestamp) AS DATE) < w.window_start + 31 WHERE s.fare > 0 AND NOT isnan(s.fare) AND s.trip_miles > 0 AND NOT isnan(s.trip_miles) AND s.trip_seconds > 0),
d AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_key, window_start ORDER BY trip_start_timestamp ASC NULLS LAST, unique_key ASC NULLS LAST, taxi_id ASC NULLS LAST, trip_end_timestamp ASC NULLS LAST, trip_seconds ASC NULLS LAST, trip_miles ASC NULLS LAST, pickup_community_area ASC NULLS LAST, dropoff_community_area ASC NULLS LAST, fare ASC NULLS LAST, tips ASC NULLS LAST, tolls ASC NULLS LAST, extras ASC NULLS LAST, trip_total ASC NULLS LAST, payment_type ASC NULLS LAST, company ASC NULLS LAST) AS _rn FROM t) WHERE _rn = 1)
SELECT w.window_start, 'unique_key' AS column_name, CAST(count(d.window_start) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE d.window_start IS NOT NULL AND (d.unique_key IS NULL)) AS BIGINT) AS nulls FROM (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w LEFT JOIN d ON d.window_start = w.window_start GROUP BY w.window_start
UNION ALL SELECT w.window_start, 'taxi_id' AS column_name, CAST(count(d.window_start) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE d.window_start IS NOT NULL AND (d.taxi_id IS NULL)) AS BIGINT) AS nulls FROM (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w LEFT JOIN d ON d.window_start = w.window_start GROUP BY w.window_start
UNION ALL SELECT w.window_start, 'trip_start_timestamp' AS column_name, CAST(count(d.window_start) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE d.window_start IS NOT NULL AND (d.trip_start_timestamp IS NULL)) AS BIGINT) AS nulls FROM (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w LEFT JOIN d ON d.window_start = w.window_start GROUP BY w.window_start
UNION ALL SELECT w.window_start, 'trip_end_timestamp' AS column_name, CAST(count(d.window_start) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE d.window_start IS NOT NULL AND (d.trip_end_timestamp IS NULL)) AS BIGINT) AS nulls FROM (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w LEFT JOIN d ON d.window_start = w.window_start GROUP BY w.window_start
UNION ALL SELECT w.window_start, 'trip_seconds' AS column_name, CAST(count(d.window_start) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE d.window_start IS NOT NULL AND (d.trip_seconds IS NULL)) AS BIGINT) AS nulls FROM (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w LEFT JOIN d ON d.window_start = w.window_start GROUP BY w.window_start
UNION ALL SELECT w.window_start, 'trip_miles' AS column_name, CAST(count(d.window_start) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE d.window_start IS NOT NULL AND (d.trip_miles IS NULL)) AS BIGINT) AS nulls FROM (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w LEFT JOIN d ON d.window_start = w.window_start GROUP BY w.window_start
UNION ALL SELECT w.window_start, 'pickup_community_area' AS column_name, CAST(count(d.window_start) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE d.window_start IS NOT NULL AND (d.pickup_community_area IS NULL)) AS BIGINT) AS nulls FROM (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w LEFT JOIN d ON d.window_start = w.window_start GROUP BY w.window_start
UNION ALL SELECT w.window_start, 'dropoff_community_area' AS column_name, CAST(count(d.window_start) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE d.window_start IS NOT NULL AND (d.dropoff_community_area IS NULL)) AS BIGINT) AS nulls FROM (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w LEFT JOIN d ON d.window_start = w.window_start GROUP BY w.window_start
UNION ALL SELECT w.window_start, 'fare' AS column_name, CAST(count(d.window_start) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE d.window_start IS NOT NULL AND (d.fare IS NULL)) AS BIGINT) AS nulls FROM (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w LEFT JOIN d ON d.window_start = w.window_start GROUP BY w.window_start
UNION ALL SELECT w.window_start, 'tips' AS column_name, CAST(count(d.window_start) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE d.window_start IS NOT NULL AND (d.tips IS NULL)) AS BIGINT) AS nulls FROM (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w LEFT JOIN d ON d.window_start = w.window_start GROUP BY w.window_start
UNION ALL SELECT w.window_start, 'tolls' AS column_name, CAST(count(d.window_start) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE d.window_start IS NOT NULL AND (d.tolls IS NULL)) AS BIGINT) AS nulls FROM (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w LEFT JOIN d ON d.window_start = w.window_start GROUP BY w.window_start
UNION ALL SELECT w.window_start, 'extras' AS column_name, CAST(count(d.window_start) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE d.window_start IS NOT NULL AND (d.extras IS NULL)) AS BIGINT) AS nulls FROM (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w LEFT JOIN d ON d.window_start = w.window_start GROUP BY w.window_start
UNION ALL SELECT w.window_start, 'trip_total' AS column_name, CAST(count(d.window_start) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE d.window_start IS NOT NULL AND (d.trip_total IS NULL)) AS BIGINT) AS nulls FROM (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w LEFT JOIN d ON d.window_start = w.window_start GROUP BY w.window_start
UNION ALL SELECT w.window_start, 'payment_type' AS column_name, CAST(count(d.window_start) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE d.window_start IS NOT NULL AND (d.payment_type IS NULL)) AS BIGINT) AS nulls FROM (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w LEFT JOIN d ON d.window_start = w.window_start GROUP BY w.window_start
UNION ALL SELECT w.window_start, 'company' AS column_name, CAST(count(d.window_start) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE d.window_start IS NOT NULL AND (d.company IS NULL)) AS BIGINT) AS nulls FROM (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w LEFT JOIN d ON d.window_start = w.window_start GROUP BY w.window_start
