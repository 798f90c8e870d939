-- Trips per day between areas in May 2023 against April, in standard errors.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
WITH t AS (
  SELECT pickup_community_area AS a, dropoff_community_area AS b, CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS d, unique_key AS k
  FROM taxi_trips
  WHERE trip_end_timestamp IS NOT NULL AND trip_seconds > 0 AND unique_key IS NOT NULL
    AND trip_miles > 0 AND NOT isnan(trip_miles) AND fare > 0 AND NOT isnan(fare)
    AND NOT isnan(pickup_community_area) AND NOT isnan(dropoff_community_area)),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-04-01', DATE '2023-05-31', INTERVAL 1 DAY)) AS DATE) AS d),
flows AS (SELECT DISTINCT a, b FROM t WHERE d BETWEEN DATE '2023-04-01' AND DATE '2023-05-31'),
daily AS (
  SELECT f.a, f.b, month(days.d) AS m, days.d, count(DISTINCT t.k) AS n
  FROM flows f CROSS JOIN days LEFT JOIN t ON t.a = f.a AND t.b = f.b AND t.d = days.d GROUP BY ALL),
months AS (
  SELECT a, b, m, CAST(sum(n) AS BIGINT) AS trips, sum(n) / count(*) AS rate,
         greatest((count(*) * sum(n * n) - sum(n) * sum(n)) / (count(*) * (count(*) - 1)), sum(n) / count(*)) / count(*) AS error
  FROM daily GROUP BY a, b, m)
SELECT x.a AS pickup_community_area, x.b AS dropoff_community_area, x.trips AS earlier_trips, y.trips AS later_trips,
       y.rate - x.rate AS change_per_day, (y.rate - x.rate) / sqrt(x.error + y.error) AS standard_errors,
       abs((y.rate - x.rate) / sqrt(x.error + y.error)) > 4 AS changed
FROM months x JOIN months y ON x.a = y.a AND x.b = y.b AND x.m = 4 AND y.m = 5
