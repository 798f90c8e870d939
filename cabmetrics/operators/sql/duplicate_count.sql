-- Rows, distinct keys (NULL as one) and surplus rows per monthly window.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
WITH t AS (SELECT s.unique_key, s.taxi_id, s.trip_start_timestamp, s.trip_end_timestamp, s.trip_seconds, s.trip_miles, s.pickup_community_area, s.dropoff_community_area, s.fare, s.tips, s.tolls, s.extras, s.trip_total, s.payment_type, s.company, w.window_start FROM taxi_trips s JOIN (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w ON CAST(timezone('UTC', s.trip_start_timestamp) AS DATE) >= w.window_start AND CAST(timezone('UTC', s.trip_start_timestamp) AS DATE) < w.window_start + 31 WHERE s.fare > 0 AND NOT isnan(s.fare) AND s.trip_miles > 0 AND NOT isnan(s.trip_miles) AND s.trip_seconds > 0),
c AS (
  SELECT w.window_start, count(t.window_start) AS batch_rows,
         count(DISTINCT t.unique_key) + max(CASE WHEN t.window_start IS NOT NULL AND t.unique_key IS NULL THEN 1 ELSE 0 END) AS distinct_keys
  FROM (SELECT * FROM (VALUES (DATE '2023-01-01'), (DATE '2023-02-01'), (DATE '2023-03-01'), (DATE '2023-04-01'), (DATE '2023-05-01'), (DATE '2023-06-01')) AS v(window_start)) w LEFT JOIN t ON t.window_start = w.window_start GROUP BY w.window_start
)
SELECT window_start, CAST(batch_rows AS BIGINT) AS batch_rows, CAST(distinct_keys AS BIGINT) AS distinct_keys,
       CAST(batch_rows - distinct_keys AS BIGINT) AS duplicates FROM c
