-- Kolmogorov-Smirnov distance between stored and source trips for each feature.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
WITH v AS (
  SELECT 1 AS stored, unnest([
    {'feature': 'fare', 'value': fare}, {'feature': 'trip_miles', 'value': trip_miles}, {'feature': 'trip_seconds', 'value': trip_seconds},
    {'feature': 'avg_speed_mph', 'value': round(trip_miles / (trip_seconds / 3600) * 100) / 100},
    {'feature': 'fare_per_mile', 'value': round(fare / trip_miles * 100) / 100},
    {'feature': 'trip_hour', 'value': hour(timezone('UTC', trip_start_timestamp))},
    {'feature': 'day_of_week', 'value': dayofweek(timezone('UTC', trip_start_timestamp)) + 1}], recursive := true)
  FROM loaded_trips
  WHERE trip_start_timestamp IS NOT NULL AND trip_end_timestamp IS NOT NULL AND trip_seconds > 0
    AND trip_miles > 0 AND NOT isnan(trip_miles) AND fare > 0 AND NOT isnan(fare)
  UNION ALL
  SELECT 0 AS stored, unnest([
    {'feature': 'fare', 'value': fare}, {'feature': 'trip_miles', 'value': trip_miles}, {'feature': 'trip_seconds', 'value': trip_seconds},
    {'feature': 'avg_speed_mph', 'value': round(trip_miles / (trip_seconds / 3600) * 100) / 100},
    {'feature': 'fare_per_mile', 'value': round(fare / trip_miles * 100) / 100},
    {'feature': 'trip_hour', 'value': hour(timezone('UTC', trip_start_timestamp))},
    {'feature': 'day_of_week', 'value': dayofweek(timezone('UTC', trip_start_timestamp)) + 1}], recursive := true)
  FROM taxi_trips
  WHERE trip_start_timestamp IS NOT NULL AND trip_end_timestamp IS NOT NULL AND trip_seconds > 0
    AND trip_miles > 0 AND NOT isnan(trip_miles) AND fare > 0 AND NOT isnan(fare)),
n AS (SELECT feature, sum(stored) AS a, sum(1 - stored) AS b FROM v GROUP BY feature),
c AS (SELECT feature, value, sum(stored) AS a, sum(1 - stored) AS b FROM v GROUP BY feature, value),
apart AS (
  SELECT c.feature, value, n.a AS stored_trips, n.b AS source_trips,
         abs(sum(c.a) OVER w * n.b - sum(c.b) OVER w * n.a) AS d
  FROM c JOIN n ON n.feature = c.feature WINDOW w AS (PARTITION BY c.feature ORDER BY value))
SELECT feature, CAST(any_value(stored_trips) AS BIGINT) AS stored_trips, CAST(any_value(source_trips) AS BIGINT) AS source_trips,
       max(d) / (CAST(any_value(stored_trips) AS DOUBLE) * any_value(source_trips)) AS ks_distance,
       min(value) FILTER (WHERE d = m) AS at_value
FROM (SELECT *, max(d) OVER (PARTITION BY feature) AS m FROM apart) GROUP BY feature
