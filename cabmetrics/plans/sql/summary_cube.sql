-- Trips, distinct taxis and revenue with all subtotals.
-- DuckDB SQL over the views taxi_trips, loaded_trips and window_extracts.
WITH t AS (
  SELECT company, payment_type, CAST(date_trunc('month', timezone('UTC', trip_start_timestamp)) AS DATE) AS month_start, taxi_id,
         CAST(round(trip_total * 100) AS BIGINT) AS cents
  FROM loaded_trips
  WHERE trip_start_timestamp IS NOT NULL AND trip_end_timestamp IS NOT NULL AND trip_seconds > 0
    AND trip_miles > 0 AND NOT isnan(trip_miles) AND fare > 0 AND NOT isnan(fare))
SELECT company, payment_type, month_start, grouping(company) = 1 AS all_companies, grouping(payment_type) = 1 AS all_payment_types,
       grouping(month_start) = 1 AS all_months, count(*) AS total_trips, count(DISTINCT taxi_id) AS unique_taxis, sum(cents) / 100.0 AS total_revenue
FROM t GROUP BY CUBE (company, payment_type, month_start)
