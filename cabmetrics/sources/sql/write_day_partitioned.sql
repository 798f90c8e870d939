-- The raw table with its UTC start day.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company, CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS trip_date FROM loaded_trips
