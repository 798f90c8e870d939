-- The raw table after the backfill ran twice: the second run adds one NULL-key row per window.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
WITH t AS (SELECT s.unique_key, s.taxi_id, s.trip_start_timestamp, s.trip_end_timestamp, s.trip_seconds, s.trip_miles, s.pickup_community_area, s.dropoff_community_area, s.fare, s.tips, s.tolls, s.extras, s.trip_total, s.payment_type, s.company, w.window_start FROM taxi_trips s JOIN (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w ON CAST(timezone('UTC', s.trip_start_timestamp) AS DATE) >= w.window_start AND CAST(timezone('UTC', s.trip_start_timestamp) AS DATE) < w.window_start + 31 WHERE s.fare > 0 AND NOT isnan(s.fare) AND s.trip_miles > 0 AND NOT isnan(s.trip_miles) AND s.trip_seconds > 0),
pw AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_key, window_start ORDER BY trip_start_timestamp ASC NULLS LAST, unique_key ASC NULLS LAST, taxi_id ASC NULLS LAST, trip_end_timestamp ASC NULLS LAST, trip_seconds ASC NULLS LAST, trip_miles ASC NULLS LAST, pickup_community_area ASC NULLS LAST, dropoff_community_area ASC NULLS LAST, fare ASC NULLS LAST, tips ASC NULLS LAST, tolls ASC NULLS LAST, extras ASC NULLS LAST, trip_total ASC NULLS LAST, payment_type ASC NULLS LAST, company ASC NULLS LAST) AS _rn FROM t) WHERE _rn = 1),
e AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_key, CASE WHEN unique_key IS NULL THEN window_start END ORDER BY window_start ASC, trip_start_timestamp ASC NULLS LAST, unique_key ASC NULLS LAST, taxi_id ASC NULLS LAST, trip_end_timestamp ASC NULLS LAST, trip_seconds ASC NULLS LAST, trip_miles ASC NULLS LAST, pickup_community_area ASC NULLS LAST, dropoff_community_area ASC NULLS LAST, fare ASC NULLS LAST, tips ASC NULLS LAST, tolls ASC NULLS LAST, extras ASC NULLS LAST, trip_total ASC NULLS LAST, payment_type ASC NULLS LAST, company ASC NULLS LAST) AS _rn FROM pw) WHERE _rn = 1),
i AS (SELECT * FROM e k WHERE k.unique_key IS NULL OR NOT EXISTS (SELECT 1 FROM loaded_trips t WHERE t.unique_key = k.unique_key))
SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company FROM loaded_trips UNION ALL SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company FROM i UNION ALL SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company FROM e WHERE unique_key IS NULL
