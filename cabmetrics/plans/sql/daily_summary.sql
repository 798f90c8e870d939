-- Trips, exact distinct taxis, revenue and mean fare per UTC day.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
WITH s AS (SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company,
       CAST(timezone('UTC', trip_start_timestamp) AS DATE) AS trip_date,
       CAST(hour(timezone('UTC', trip_start_timestamp)) AS BIGINT) AS trip_hour,
       CAST(dayofweek(timezone('UTC', trip_start_timestamp)) + 1 AS BIGINT) AS day_of_week,
       CAST(month(timezone('UTC', trip_start_timestamp)) AS BIGINT) AS trip_month,
       CASE WHEN trip_seconds > 0 AND trip_miles > 0 AND NOT isnan(trip_miles)
            THEN (round((trip_miles / (CAST(trip_seconds AS DOUBLE) / CAST(3600 AS DOUBLE))) * 100.0) / 100.0 + 0.0) END AS avg_speed_mph,
       CASE WHEN fare > 0 AND NOT isnan(fare) THEN (round((tips / fare * CAST(100 AS DOUBLE)) * 100.0) / 100.0 + 0.0) ELSE 0.0 END AS tip_percentage,
       CASE WHEN trip_miles > 0 AND NOT isnan(trip_miles) THEN (round((fare / trip_miles) * 100.0) / 100.0 + 0.0) END AS fare_per_mile
FROM loaded_trips
WHERE trip_start_timestamp IS NOT NULL AND trip_end_timestamp IS NOT NULL AND trip_seconds > 0 AND trip_miles > 0 AND NOT isnan(trip_miles) AND fare > 0 AND NOT isnan(fare))
SELECT trip_date, trips, unique_taxis, CASE WHEN rev_off = 1 THEN (round((rev_sum) * 100.0) / 100.0 + 0.0) ELSE CAST(rev_units AS DOUBLE) / 100.0 END AS revenue, CASE WHEN fare_n = 0 THEN NULL WHEN fare_off = 1 THEN (round((fare_sum / fare_n) * 100.0) / 100.0 + 0.0) ELSE CAST((sign(fare_units) * ((2 * abs(fare_units) + fare_n) // (2 * fare_n))) AS DOUBLE) / 100.0 END AS avg_fare
FROM (SELECT trip_date, CAST(count(*) AS BIGINT) AS trips, CAST(count(DISTINCT taxi_id) AS BIGINT) AS unique_taxis,
             sum(CASE WHEN (isfinite(trip_total) AND abs(trip_total) < 1e13 AND abs(trip_total * 100.0 - round(trip_total * 100.0)) < 1e-6) THEN CAST(round(trip_total * 100.0) AS BIGINT) END) AS rev_units, count(trip_total) AS rev_n, max(CASE WHEN trip_total IS NOT NULL AND NOT (isfinite(trip_total) AND abs(trip_total) < 1e13 AND abs(trip_total * 100.0 - round(trip_total * 100.0)) < 1e-6) THEN 1 ELSE 0 END) AS rev_off, sum(trip_total) AS rev_sum, sum(CASE WHEN (isfinite(fare) AND abs(fare) < 1e13 AND abs(fare * 100.0 - round(fare * 100.0)) < 1e-6) THEN CAST(round(fare * 100.0) AS BIGINT) END) AS fare_units, count(fare) AS fare_n, max(CASE WHEN fare IS NOT NULL AND NOT (isfinite(fare) AND abs(fare) < 1e13 AND abs(fare * 100.0 - round(fare * 100.0)) < 1e-6) THEN 1 ELSE 0 END) AS fare_off, sum(fare) AS fare_sum
      FROM s GROUP BY trip_date)
