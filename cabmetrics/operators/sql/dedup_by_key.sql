-- One row per key of the February batch; the survivor is the first row in start-then-column order, NULL last.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
WITH b AS (SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company FROM taxi_trips WHERE CAST(timezone('UTC', trip_start_timestamp) AS DATE) >= DATE '2023-02-01' AND CAST(timezone('UTC', trip_start_timestamp) AS DATE) < DATE '2023-03-04' AND fare > 0 AND NOT isnan(fare) AND trip_miles > 0 AND NOT isnan(trip_miles) AND trip_seconds > 0)
SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY trip_start_timestamp ASC NULLS LAST, unique_key ASC NULLS LAST, taxi_id ASC NULLS LAST, trip_end_timestamp ASC NULLS LAST, trip_seconds ASC NULLS LAST, trip_miles ASC NULLS LAST, pickup_community_area ASC NULLS LAST, dropoff_community_area ASC NULLS LAST, fare ASC NULLS LAST, tips ASC NULLS LAST, tolls ASC NULLS LAST, extras ASC NULLS LAST, trip_total ASC NULLS LAST, payment_type ASC NULLS LAST, company ASC NULLS LAST) AS _rn FROM b) WHERE _rn = 1
