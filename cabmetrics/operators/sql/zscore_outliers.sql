-- Feature-mart rows with a z-score beyond 3 in absolute value.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
WITH f AS (WITH b AS (SELECT * FROM (SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company,
       CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS trip_date,
       CAST(hour(timezone('UTC', trip_start_timestamp)) AS BIGINT) AS trip_hour,
       CAST(dayofweek(timezone('UTC', trip_start_timestamp)) + 1 AS BIGINT) AS day_of_week,
       CAST(month(timezone('UTC', trip_start_timestamp)) AS BIGINT) AS trip_month,
       CASE WHEN trip_seconds > 0 AND trip_miles > 0 AND NOT isnan(trip_miles)
            THEN (round((trip_miles / (CAST(trip_seconds AS DOUBLE) / CAST(3600 AS DOUBLE))) * 100.0) / 100.0 + 0.0) END AS avg_speed_mph,
       CASE WHEN fare > 0 AND NOT isnan(fare) THEN (round((tips / fare * CAST(100 AS DOUBLE)) * 100.0) / 100.0 + 0.0) ELSE 0.0 END AS tip_percentage,
       CASE WHEN trip_miles > 0 AND NOT isnan(trip_miles) THEN (round((fare / trip_miles) * 100.0) / 100.0 + 0.0) END AS fare_per_mile
FROM loaded_trips
WHERE trip_start_timestamp IS NOT NULL AND trip_end_timestamp IS NOT NULL AND trip_seconds > 0 AND trip_miles > 0 AND NOT isnan(trip_miles) AND fare > 0 AND NOT isnan(fare)) WHERE avg_speed_mph IS NOT NULL AND fare_per_mile IS NOT NULL),
st AS (SELECT avg(CAST(fare AS DOUBLE)) AS avg_fare, stddev_samp(CAST(fare AS DOUBLE)) AS std_fare, avg(CAST(trip_miles AS DOUBLE)) AS avg_miles, stddev_samp(CAST(trip_miles AS DOUBLE)) AS std_miles, avg(CAST(trip_seconds AS DOUBLE)) AS avg_seconds, stddev_samp(CAST(trip_seconds AS DOUBLE)) AS std_seconds, avg(CAST(avg_speed_mph AS DOUBLE)) AS avg_speed, stddev_samp(CAST(avg_speed_mph AS DOUBLE)) AS std_speed, avg(CAST(fare_per_mile AS DOUBLE)) AS avg_fare_per_mile, stddev_samp(CAST(fare_per_mile AS DOUBLE)) AS std_fare_per_mile FROM (SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company,
       CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS trip_date,
       CAST(hour(timezone('UTC', trip_start_timestamp)) AS BIGINT) AS trip_hour,
       CAST(dayofweek(timezone('UTC', trip_start_timestamp)) + 1 AS BIGINT) AS day_of_week,
       CAST(month(timezone('UTC', trip_start_timestamp)) AS BIGINT) AS trip_month,
       CASE WHEN trip_seconds > 0 AND trip_miles > 0 AND NOT isnan(trip_miles)
            THEN (round((trip_miles / (CAST(trip_seconds AS DOUBLE) / CAST(3600 AS DOUBLE))) * 100.0) / 100.0 + 0.0) END AS avg_speed_mph,
       CASE WHEN fare > 0 AND NOT isnan(fare) THEN (round((tips / fare * CAST(100 AS DOUBLE)) * 100.0) / 100.0 + 0.0) ELSE 0.0 END AS tip_percentage,
       CASE WHEN trip_miles > 0 AND NOT isnan(trip_miles) THEN (round((fare / trip_miles) * 100.0) / 100.0 + 0.0) END AS fare_per_mile
FROM loaded_trips
WHERE trip_start_timestamp IS NOT NULL AND trip_end_timestamp IS NOT NULL AND trip_seconds > 0 AND trip_miles > 0 AND NOT isnan(trip_miles) AND fare > 0 AND NOT isnan(fare)) WHERE avg_speed_mph IS NOT NULL AND fare_per_mile IS NOT NULL)
SELECT b.unique_key, b.taxi_id, b.trip_date, b.trip_hour, b.day_of_week, b.trip_month, b.fare, b.trip_miles, b.trip_seconds, b.tips, b.tip_percentage, b.avg_speed_mph, b.fare_per_mile, b.payment_type, b.company, b.pickup_community_area, b.dropoff_community_area,
       CASE WHEN st.std_fare <> 0 THEN (round(((CAST(b.fare AS DOUBLE) - st.avg_fare) / st.std_fare) * 10000.0) / 10000.0 + 0.0) END AS fare_zscore,
       CASE WHEN st.std_miles <> 0 THEN (round(((CAST(b.trip_miles AS DOUBLE) - st.avg_miles) / st.std_miles) * 10000.0) / 10000.0 + 0.0) END AS miles_zscore,
       CASE WHEN st.std_seconds <> 0 THEN (round(((CAST(b.trip_seconds AS DOUBLE) - st.avg_seconds) / st.std_seconds) * 10000.0) / 10000.0 + 0.0) END AS seconds_zscore,
       CASE WHEN st.std_speed <> 0 THEN (round(((CAST(b.avg_speed_mph AS DOUBLE) - st.avg_speed) / st.std_speed) * 10000.0) / 10000.0 + 0.0) END AS speed_zscore,
       CASE WHEN st.std_fare_per_mile <> 0 THEN (round(((CAST(b.fare_per_mile AS DOUBLE) - st.avg_fare_per_mile) / st.std_fare_per_mile) * 10000.0) / 10000.0 + 0.0) END AS fare_per_mile_zscore
FROM b CROSS JOIN st)
SELECT unique_key, fare_zscore, miles_zscore, seconds_zscore, speed_zscore, fare_per_mile_zscore,
       greatest(abs(fare_zscore), abs(miles_zscore), abs(seconds_zscore), abs(speed_zscore), abs(fare_per_mile_zscore)) AS max_abs_zscore,
       list_filter([CASE WHEN abs(fare_zscore) > 3.0 THEN 'fare_zscore' END, CASE WHEN abs(miles_zscore) > 3.0 THEN 'miles_zscore' END,
                    CASE WHEN abs(seconds_zscore) > 3.0 THEN 'seconds_zscore' END, CASE WHEN abs(speed_zscore) > 3.0 THEN 'speed_zscore' END,
                    CASE WHEN abs(fare_per_mile_zscore) > 3.0 THEN 'fare_per_mile_zscore' END], lambda x: x IS NOT NULL) AS outlier_features
FROM f
WHERE greatest(abs(fare_zscore), abs(miles_zscore), abs(seconds_zscore), abs(speed_zscore), abs(fare_per_mile_zscore)) > 3.0
