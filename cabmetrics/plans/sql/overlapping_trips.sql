-- Pairs of trips that one taxi cannot both have driven.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
WITH t AS (
  SELECT taxi_id, unique_key, trip_start_timestamp AS s, trip_end_timestamp AS e
  FROM loaded_trips
  WHERE trip_start_timestamp IS NOT NULL AND trip_end_timestamp IS NOT NULL AND trip_seconds > 0
    AND trip_miles > 0 AND NOT isnan(trip_miles) AND fare > 0 AND NOT isnan(fare)
    AND taxi_id IS NOT NULL AND unique_key IS NOT NULL)
SELECT a.taxi_id, a.unique_key AS first_key, a.s AS first_start, b.unique_key AS second_key, b.s AS second_start,
       (epoch_us(least(a.e, b.e)) - epoch_us(b.s)) / 1e6 AS overlap_seconds
FROM t a JOIN t b ON a.taxi_id = b.taxi_id AND a.unique_key <> b.unique_key
  AND (a.s < b.s OR (a.s = b.s AND a.unique_key < b.unique_key))
WHERE least(a.e, b.e) > b.s
