-- Each trip with the drop-off of its taxi's trip before.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
WITH t AS (
  SELECT unique_key, taxi_id, trip_start_timestamp AS s, trip_end_timestamp AS e, pickup_community_area,
         CASE WHEN NOT isnan(dropoff_community_area) THEN dropoff_community_area END AS d
  FROM loaded_trips
  WHERE trip_start_timestamp IS NOT NULL AND trip_end_timestamp IS NOT NULL AND trip_seconds > 0
    AND trip_miles > 0 AND NOT isnan(trip_miles) AND fare > 0 AND NOT isnan(fare)
    AND taxi_id IS NOT NULL)
SELECT t.unique_key, t.taxi_id, t.s AS trip_start_timestamp, t.pickup_community_area, p.e AS previous_end, p.d AS previous_dropoff_area,
       (epoch_us(t.s) - epoch_us(p.e)) / 1e6 AS waiting_seconds,
       CASE WHEN NOT isnan(t.pickup_community_area) THEN t.pickup_community_area <> p.d END AS moved_empty
FROM t LEFT JOIN LATERAL (
  SELECT b.e, b.d FROM t b WHERE b.taxi_id = t.taxi_id AND b.s < t.s AND b.e <= t.s
  ORDER BY b.e DESC, b.s DESC, b.d ASC NULLS LAST LIMIT 1) p ON true
