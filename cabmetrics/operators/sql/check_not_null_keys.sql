-- Rows with a NULL key, per table.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
SELECT 'taxi_trips' AS table_name, unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company FROM taxi_trips WHERE unique_key IS NULL
UNION ALL
SELECT 'loaded_trips', unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company FROM loaded_trips WHERE unique_key IS NULL
