-- Row counts of the two rebuilt marts.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
SELECT 'mart_trips_summary' AS mart, CAST(count(*) AS BIGINT) AS row_count FROM (WITH s AS (SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company,
       CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS trip_date,
       CAST(hour(timezone('UTC', trip_start_timestamp)) AS BIGINT) AS trip_hour,
       CAST(dayofweek(timezone('UTC', trip_start_timestamp)) + 1 AS BIGINT) AS day_of_week,
       CAST(month(timezone('UTC', trip_start_timestamp)) AS BIGINT) AS trip_month,
       CASE WHEN trip_seconds > 0 AND trip_miles > 0 AND NOT isnan(trip_miles)
            THEN (round((trip_miles / (CAST(trip_seconds AS DOUBLE) / CAST(3600 AS DOUBLE))) * 100.0) / 100.0 + 0.0) END AS avg_speed_mph,
       CASE WHEN fare > 0 AND NOT isnan(fare) THEN (round((tips / fare * CAST(100 AS DOUBLE)) * 100.0) / 100.0 + 0.0) ELSE 0.0 END AS tip_percentage,
       CASE WHEN trip_miles > 0 AND NOT isnan(trip_miles) THEN (round((fare / trip_miles) * 100.0) / 100.0 + 0.0) END AS fare_per_mile
FROM loaded_trips
WHERE trip_start_timestamp IS NOT NULL AND trip_end_timestamp IS NOT NULL AND trip_seconds > 0 AND trip_miles > 0 AND NOT isnan(trip_miles) AND fare > 0 AND NOT isnan(fare)),
g AS (
  SELECT trip_date, trip_hour, day_of_week, trip_month, payment_type, company,
         count(*) AS total_trips, count(DISTINCT taxi_id) AS unique_taxis,
         sum(CASE WHEN (isfinite(fare) AND abs(fare) < 1e13 AND abs(fare * 100.0 - round(fare * 100.0)) < 1e-6) THEN CAST(round(fare * 100.0) AS BIGINT) END) AS fare_units, count(fare) AS fare_n, max(CASE WHEN fare IS NOT NULL AND NOT (isfinite(fare) AND abs(fare) < 1e13 AND abs(fare * 100.0 - round(fare * 100.0)) < 1e-6) THEN 1 ELSE 0 END) AS fare_off, sum(fare) AS fare_sum,
         sum(CASE WHEN (isfinite(tips) AND abs(tips) < 1e13 AND abs(tips * 100.0 - round(tips * 100.0)) < 1e-6) THEN CAST(round(tips * 100.0) AS BIGINT) END) AS tips_units, count(tips) AS tips_n, max(CASE WHEN tips IS NOT NULL AND NOT (isfinite(tips) AND abs(tips) < 1e13 AND abs(tips * 100.0 - round(tips * 100.0)) < 1e-6) THEN 1 ELSE 0 END) AS tips_off, sum(tips) AS tips_sum,
         sum(CASE WHEN (isfinite(tip_percentage) AND abs(tip_percentage) < 1e13 AND abs(tip_percentage * 100.0 - round(tip_percentage * 100.0)) < 1e-6) THEN CAST(round(tip_percentage * 100.0) AS BIGINT) END) AS tip_pct_units, count(tip_percentage) AS tip_pct_n, max(CASE WHEN tip_percentage IS NOT NULL AND NOT (isfinite(tip_percentage) AND abs(tip_percentage) < 1e13 AND abs(tip_percentage * 100.0 - round(tip_percentage * 100.0)) < 1e-6) THEN 1 ELSE 0 END) AS tip_pct_off, sum(tip_percentage) AS tip_pct_sum,
         sum(CASE WHEN (isfinite(trip_total) AND abs(trip_total) < 1e13 AND abs(trip_total * 100.0 - round(trip_total * 100.0)) < 1e-6) THEN CAST(round(trip_total * 100.0) AS BIGINT) END) AS total_units, count(trip_total) AS total_n, max(CASE WHEN trip_total IS NOT NULL AND NOT (isfinite(trip_total) AND abs(trip_total) < 1e13 AND abs(trip_total * 100.0 - round(trip_total * 100.0)) < 1e-6) THEN 1 ELSE 0 END) AS total_off, sum(trip_total) AS total_sum,
         sum(CASE WHEN (isfinite(trip_miles) AND abs(trip_miles) < 1e13 AND abs(trip_miles * 100.0 - round(trip_miles * 100.0)) < 1e-6) THEN CAST(round(trip_miles * 100.0) AS BIGINT) END) AS miles_units, count(trip_miles) AS miles_n, max(CASE WHEN trip_miles IS NOT NULL AND NOT (isfinite(trip_miles) AND abs(trip_miles) < 1e13 AND abs(trip_miles * 100.0 - round(trip_miles * 100.0)) < 1e-6) THEN 1 ELSE 0 END) AS miles_off, sum(trip_miles) AS miles_sum,
         sum(CASE WHEN (isfinite(avg_speed_mph) AND abs(avg_speed_mph) < 1e13 AND abs(avg_speed_mph * 100.0 - round(avg_speed_mph * 100.0)) < 1e-6) THEN CAST(round(avg_speed_mph * 100.0) AS BIGINT) END) AS speed_units, count(avg_speed_mph) AS speed_n, max(CASE WHEN avg_speed_mph IS NOT NULL AND NOT (isfinite(avg_speed_mph) AND abs(avg_speed_mph) < 1e13 AND abs(avg_speed_mph * 100.0 - round(avg_speed_mph * 100.0)) < 1e-6) THEN 1 ELSE 0 END) AS speed_off, sum(avg_speed_mph) AS speed_sum,
         sum(CASE WHEN (isfinite(fare_per_mile) AND abs(fare_per_mile) < 1e13 AND abs(fare_per_mile * 100.0 - round(fare_per_mile * 100.0)) < 1e-6) THEN CAST(round(fare_per_mile * 100.0) AS BIGINT) END) AS fpm_units, count(fare_per_mile) AS fpm_n, max(CASE WHEN fare_per_mile IS NOT NULL AND NOT (isfinite(fare_per_mile) AND abs(fare_per_mile) < 1e13 AND abs(fare_per_mile * 100.0 - round(fare_per_mile * 100.0)) < 1e-6) THEN 1 ELSE 0 END) AS fpm_off, sum(fare_per_mile) AS fpm_sum,
         sum(trip_seconds) AS secs, count(trip_seconds) AS secs_n,
         min(fare) AS min_fare, max(fare) AS max_fare, min(trip_miles) AS min_miles, max(trip_miles) AS max_miles
  FROM s GROUP BY trip_date, trip_hour, day_of_week, trip_month, payment_type, company
)
SELECT trip_date, trip_hour, day_of_week, trip_month, payment_type, company,
       CAST(total_trips AS BIGINT) AS total_trips, CAST(unique_taxis AS BIGINT) AS unique_taxis,
       CASE WHEN fare_off = 1 THEN (round((fare_sum) * 100.0) / 100.0 + 0.0) ELSE CAST(fare_units AS DOUBLE) / 100.0 END AS total_fare, CASE WHEN fare_n = 0 THEN NULL WHEN fare_off = 1 THEN (round((fare_sum / fare_n) * 100.0) / 100.0 + 0.0) ELSE CAST((sign(fare_units) * ((2 * abs(fare_units) + fare_n) // (2 * fare_n))) AS DOUBLE) / 100.0 END AS avg_fare,
       CASE WHEN tips_off = 1 THEN (round((tips_sum) * 100.0) / 100.0 + 0.0) ELSE CAST(tips_units AS DOUBLE) / 100.0 END AS total_tips, CASE WHEN tip_pct_n = 0 THEN NULL WHEN tip_pct_off = 1 THEN (round((tip_pct_sum / tip_pct_n) * 100.0) / 100.0 + 0.0) ELSE CAST((sign(tip_pct_units) * ((2 * abs(tip_pct_units) + tip_pct_n) // (2 * tip_pct_n))) AS DOUBLE) / 100.0 END AS avg_tip_pct,
       CASE WHEN total_off = 1 THEN (round((total_sum) * 100.0) / 100.0 + 0.0) ELSE CAST(total_units AS DOUBLE) / 100.0 END AS total_revenue, CASE WHEN miles_n = 0 THEN NULL WHEN miles_off = 1 THEN (round((miles_sum / miles_n) * 100.0) / 100.0 + 0.0) ELSE CAST((sign(miles_units) * ((2 * abs(miles_units) + miles_n) // (2 * miles_n))) AS DOUBLE) / 100.0 END AS avg_miles,
       CASE WHEN secs_n > 0 THEN CAST((sign(5 * secs) * ((2 * abs(5 * secs) + 3 * secs_n) // (2 * 3 * secs_n))) AS DOUBLE) / 100.0 END AS avg_duration_min,
       CASE WHEN speed_n = 0 THEN NULL WHEN speed_off = 1 THEN (round((speed_sum / speed_n) * 100.0) / 100.0 + 0.0) ELSE CAST((sign(speed_units) * ((2 * abs(speed_units) + speed_n) // (2 * speed_n))) AS DOUBLE) / 100.0 END AS avg_speed_mph, CASE WHEN fpm_n = 0 THEN NULL WHEN fpm_off = 1 THEN (round((fpm_sum / fpm_n) * 100.0) / 100.0 + 0.0) ELSE CAST((sign(fpm_units) * ((2 * abs(fpm_units) + fpm_n) // (2 * fpm_n))) AS DOUBLE) / 100.0 END AS avg_fare_per_mile,
       (round((min_fare) * 100.0) / 100.0 + 0.0) AS min_fare, (round((max_fare) * 100.0) / 100.0 + 0.0) AS max_fare, (round((min_miles) * 100.0) / 100.0 + 0.0) AS min_miles, (round((max_miles) * 100.0) / 100.0 + 0.0) AS max_miles
FROM g)
UNION ALL
SELECT 'mart_anomaly_features', CAST(count(*) AS BIGINT) FROM (SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company,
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
