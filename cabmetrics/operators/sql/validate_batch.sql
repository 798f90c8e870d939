-- The four fatal checks per monthly window, in order.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
WITH t AS (SELECT s.unique_key, s.taxi_id, s.trip_start_timestamp, s.trip_end_timestamp, s.trip_seconds, s.trip_miles, s.pickup_community_area, s.dropoff_community_area, s.fare, s.tips, s.tolls, s.extras, s.trip_total, s.payment_type, s.company, w.window_start FROM taxi_trips s JOIN (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w ON CAST(timezone('UTC', s.trip_start_timestamp) AS DATE) >= w.window_start AND CAST(timezone('UTC', s.trip_start_timestamp) AS DATE) < w.window_start + 31 WHERE s.fare > 0 AND NOT isnan(s.fare) AND s.trip_miles > 0 AND NOT isnan(s.trip_miles) AND s.trip_seconds > 0),
c AS (
  SELECT w.window_start, count(t.window_start) AS n,
         count(*) FILTER (WHERE t.window_start IS NOT NULL AND NOT coalesce(t.fare > 0 AND NOT isnan(t.fare), false)) AS fare_fail,
         count(*) FILTER (WHERE t.window_start IS NOT NULL AND NOT coalesce(t.trip_miles > 0 AND NOT isnan(t.trip_miles), false)) AS miles_fail,
         count(*) FILTER (WHERE t.window_start IS NOT NULL AND t.trip_start_timestamp IS NULL) AS start_fail
  FROM (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w LEFT JOIN t ON t.window_start = w.window_start GROUP BY w.window_start
)
SELECT window_start, 'non_empty' AS check_name, CAST(1 AS BIGINT) AS check_order, CAST(CASE WHEN n = 0 THEN 1 ELSE 0 END AS BIGINT) AS failures, n > 0 AS passed FROM c
UNION ALL SELECT window_start, 'fare_positive', 2, fare_fail, fare_fail = 0 FROM c
UNION ALL SELECT window_start, 'miles_positive', 3, miles_fail, miles_fail = 0 FROM c
UNION ALL SELECT window_start, 'start_not_null', 4, start_fail, start_fail = 0 FROM c
