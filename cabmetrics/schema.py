"""Declared schemas and column lists of the trip relations."""

from pyspark.sql import types as T

# The 15 source columns, in the order the extract declares them.
TRIP_COLUMNS = [
    "unique_key", "taxi_id", "trip_start_timestamp", "trip_end_timestamp",
    "trip_seconds", "trip_miles", "pickup_community_area",
    "dropoff_community_area", "fare", "tips", "tolls", "extras", "trip_total",
    "payment_type", "company",
]

_TYPES = {
    "unique_key": T.StringType(), "taxi_id": T.StringType(),
    "trip_start_timestamp": T.TimestampType(),
    "trip_end_timestamp": T.TimestampType(),
    "trip_seconds": T.LongType(), "payment_type": T.StringType(),
    "company": T.StringType(),
}

TRIP_SCHEMA = T.StructType([
    T.StructField(c, _TYPES.get(c, T.DoubleType()), True) for c in TRIP_COLUMNS
])

DOUBLE_COLUMNS = [f.name for f in TRIP_SCHEMA.fields
                  if isinstance(f.dataType, T.DoubleType)]

KEY = "unique_key"
ID_COLUMNS = [KEY, "taxi_id"]
START = "trip_start_timestamp"
END = "trip_end_timestamp"
PARTITION_COLUMN = "trip_date"

# Staging adds calendar parts and three per-trip ratios to the 15 columns.
CALENDAR_COLUMNS = ["trip_date", "trip_hour", "day_of_week", "trip_month"]
DERIVED_COLUMNS = ["avg_speed_mph", "tip_percentage", "fare_per_mile"]
STAGED_COLUMNS = TRIP_COLUMNS + CALENDAR_COLUMNS + DERIVED_COLUMNS

SUMMARY_KEYS = ["trip_date", "trip_hour", "day_of_week", "trip_month",
                "payment_type", "company"]

# Columns of the anomaly feature mart, before its five z-scores.
FEATURE_MART_CARRIED = [
    "unique_key", "taxi_id", "trip_date", "trip_hour", "day_of_week",
    "trip_month", "fare", "trip_miles", "trip_seconds", "tips",
    "tip_percentage", "avg_speed_mph", "fare_per_mile", "payment_type",
    "company", "pickup_community_area", "dropoff_community_area",
]
ZSCORE_COLUMNS = ["fare_zscore", "miles_zscore", "seconds_zscore",
                  "speed_zscore", "fare_per_mile_zscore"]

# The model's seven inputs, in the order every model step uses them.
MODEL_FEATURES = ZSCORE_COLUMNS + ["trip_hour", "day_of_week"]

RESULT_COLUMNS = [
    "unique_key", "trip_date", "fare", "trip_miles", "avg_speed_mph",
    "fare_per_mile", "anomaly_score", "is_anomaly", "payment_type", "company",
    "pickup_community_area", "dropoff_community_area",
]
