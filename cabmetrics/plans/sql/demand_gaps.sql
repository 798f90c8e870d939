-- Pickups per area and hour against the usual number for that hour of the week.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
WITH t AS (
  SELECT pickup_community_area AS a, date_trunc('hour', timezone('UTC', trip_start_timestamp)) AS h
  FROM loaded_trips
  WHERE trip_start_timestamp IS NOT NULL AND trip_end_timestamp IS NOT NULL AND trip_seconds > 0
    AND trip_miles > 0 AND NOT isnan(trip_miles) AND fare > 0 AND NOT isnan(fare)
    AND pickup_community_area IS NOT NULL AND NOT isnan(pickup_community_area)),
hours AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM t),
filled AS (
  SELECT x.a, hours.h, count(t.a) AS trips
  FROM (SELECT DISTINCT a FROM t) x CROSS JOIN hours LEFT JOIN t ON t.a = x.a AND t.h = hours.h GROUP BY x.a, hours.h),
usual AS (SELECT a, dayofweek(h) AS d, hour(h) AS o, median(trips) AS m FROM filled GROUP BY ALL),
spread AS (
  SELECT u.a, u.d, u.o, any_value(u.m) AS m, median(abs(f.trips - u.m)) AS mad
  FROM filled f JOIN usual u ON u.a = f.a AND u.d = dayofweek(f.h) AND u.o = hour(f.h) GROUP BY u.a, u.d, u.o)
SELECT f.a AS pickup_community_area, timezone('UTC', f.h) AS hour_start, f.trips, s.m AS usual_trips, s.mad,
       f.trips < s.m - 3 * 1.4826 * s.mad AS is_gap
FROM filled f JOIN spread s ON s.a = f.a AND s.d = dayofweek(f.h) AND s.o = hour(f.h)
