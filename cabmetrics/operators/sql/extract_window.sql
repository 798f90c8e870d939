-- February 2023 window batch: qualifying rows, all 15 columns.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company FROM taxi_trips WHERE CAST(timezone('UTC', trip_start_timestamp) AS DATE) >= DATE '2023-02-01' AND CAST(timezone('UTC', trip_start_timestamp) AS DATE) < DATE '2023-03-04' AND fare > 0 AND NOT isnan(fare) AND trip_miles > 0 AND NOT isnan(trip_miles) AND trip_seconds > 0
