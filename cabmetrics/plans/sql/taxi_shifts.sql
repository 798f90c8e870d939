-- Trips of each taxi split into shifts at pauses of 8 hours.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
WITH t AS (
  SELECT taxi_id, trip_start_timestamp AS s, greatest(trip_start_timestamp, trip_end_timestamp) AS e, trip_total
  FROM loaded_trips
  WHERE trip_start_timestamp IS NOT NULL AND trip_end_timestamp IS NOT NULL AND trip_seconds > 0
    AND trip_miles > 0 AND NOT isnan(trip_miles) AND fare > 0 AND NOT isnan(fare)
    AND taxi_id IS NOT NULL),
starts AS (
  SELECT taxi_id, s, max(e) AS e, count(*) AS trips, sum(CAST(round(trip_total * 100) AS BIGINT)) AS cents
  FROM t GROUP BY taxi_id, s),
known AS (
  SELECT *, max(e) OVER (PARTITION BY taxi_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy FROM starts),
numbered AS (
  SELECT *, sum(CASE WHEN busy IS NULL OR s >= busy + INTERVAL 8 HOUR THEN 1 ELSE 0 END) OVER (PARTITION BY taxi_id ORDER BY s) AS shift
  FROM known)
SELECT taxi_id, min(s) AS shift_start, max(e) AS shift_end, CAST(sum(trips) AS BIGINT) AS trips,
       sum(greatest(0, epoch_us(e) - epoch_us(greatest(s, coalesce(busy, s))))) / 1e6 AS occupied_seconds,
       sum(cents) / 100.0 AS revenue
FROM numbered GROUP BY taxi_id, shift
