-- Whole-table means and sample deviations over the feature rows.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
SELECT avg(CAST(fare AS DOUBLE)) AS avg_fare, stddev_samp(CAST(fare AS DOUBLE)) AS std_fare, avg(CAST(trip_miles AS DOUBLE)) AS avg_miles, stddev_samp(CAST(trip_miles AS DOUBLE)) AS std_miles, avg(CAST(trip_seconds AS DOUBLE)) AS avg_seconds, stddev_samp(CAST(trip_seconds AS DOUBLE)) AS std_seconds, avg(CAST(avg_speed_mph AS DOUBLE)) AS avg_speed, stddev_samp(CAST(avg_speed_mph AS DOUBLE)) AS std_speed, avg(CAST(fare_per_mile AS DOUBLE)) AS avg_fare_per_mile, stddev_samp(CAST(fare_per_mile AS DOUBLE)) AS std_fare_per_mile FROM (SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company,
       CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS trip_date,
       CAST(hour(timezone('UTC', trip_start_timestamp)) AS BIGINT) AS trip_hour,
       CAST(dayofweek(timezone('UTC', trip_start_timestamp)) + 1 AS BIGINT) AS day_of_week,
       CAST(month(timezone('UTC', trip_start_timestamp)) AS BIGINT) AS trip_month,
       CASE WHEN trip_seconds > 0 AND trip_miles > 0 AND NOT isnan(trip_miles)
            THEN (round((trip_miles / (CAST(trip_seconds AS DOUBLE) / CAST(3600 AS DOUBLE))) * 100.0) / 100.0 + 0.0) END AS avg_speed_mph,
       CASE WHEN fare > 0 AND NOT isnan(fare) THEN (round((tips / fare * CAST(100 AS DOUBLE)) * 100.0) / 100.0 + 0.0) ELSE 0.0 END AS tip_percentage,
       CASE WHEN trip_miles > 0 AND NOT isnan(trip_miles) THEN (round((fare / trip_miles) * 100.0) / 100.0 + 0.0) END AS fare_per_mile
FROM loaded_trips
WHERE trip_start_timestamp IS NOT NULL AND trip_end_timestamp IS NOT NULL AND trip_seconds > 0 AND trip_miles > 0 AND NOT isnan(trip_miles) AND fare > 0 AND NOT isnan(fare)) WHERE avg_speed_mph IS NOT NULL AND fare_per_mile IS NOT NULL
