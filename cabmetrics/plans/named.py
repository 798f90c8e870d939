"""Publish the models under lasting names in the session's catalog.

The temporary views of ``plans.build`` end with their session.  These names belong
to the catalog, so dashboards and other sessions can query them.  Each run
writes new files and then points the names at them; earlier files stay where
they are, and a reader never finds a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabmetrics.plans import detect, marts
from cabmetrics.plans.build import FEATURE_MART, STAGING_VIEW, SUMMARY_MART
from cabmetrics.schema import TRIP_SCHEMA

STAGING, MARTS, RESULTS = "staging", "marts", "anomaly_results"

#: The rows of ``marts.stage_trips`` as text, since a lasting view cannot hold a DataFrame.
STAGING_SQL = """
SELECT *, to_date(trip_start_timestamp) AS trip_date,
       CAST(hour(trip_start_timestamp) AS BIGINT) AS trip_hour,
       CAST(dayofweek(trip_start_timestamp) AS BIGINT) AS day_of_week,
       CAST(month(trip_start_timestamp) AS BIGINT) AS trip_month,
       round(trip_miles / (CAST(trip_seconds AS DOUBLE) / 3600D) * 100D) / 100D AS avg_speed_mph,
       round(tips / fare * 100D * 100D) / 100D AS tip_percentage,
       round(fare / trip_miles * 100D) / 100D AS fare_per_mile
FROM (SELECT {columns} FROM parquet.`{path}`)
WHERE trip_start_timestamp IS NOT NULL AND trip_end_timestamp IS NOT NULL AND trip_seconds > 0
  AND trip_miles > 0 AND NOT isnan(trip_miles) AND fare > 0 AND NOT isnan(fare)
"""


def publish_staging(spark: SparkSession, raw_path: str) -> DataFrame:
    """Create or replace the staging view over the raw trips stored at ``raw_path``."""
    columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in TRIP_SCHEMA.fields)
    name = f"{STAGING}.{STAGING_VIEW}"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {STAGING_SQL.format(columns=columns, path=raw_path)}")
    return spark.table(name)


def publish_files(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Let the table ``name`` of the marts stand for the Parquet files at ``path``."""
    full = f"{MARTS}.{name}"
    if spark.catalog.tableExists(full):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        spark.catalog.refreshTable(full)
    else:
        spark.catalog.createTable(full, path=path, source="parquet", schema=spark.read.parquet(path).schema)
    return spark.table(full)


def publish(spark: SparkSession, raw_path: str, work_dir: str) -> DataFrame:
    """Publish all four relations; one row for each, as another session finds it.

    Files are written below ``work_dir``, which must outlive the session.
    Returns ``schema_name, relation, kind, column_count, row_count``.
    """
    for schema in (STAGING, MARTS):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{work_dir}/{schema}'")
    staged = publish_staging(spark, raw_path)
    for name, mart in ((SUMMARY_MART, marts.trips_summary(staged)), (FEATURE_MART, marts.anomaly_features(staged))):
        mart.write.parquet(f"{work_dir}/{name}")
        publish_files(spark, name, f"{work_dir}/{name}")
    detect.detect_anomalies(spark, spark.table(f"{MARTS}.{FEATURE_MART}"), work_dir, mart_is_stored=True)
    publish_files(spark, RESULTS, f"{work_dir}/{RESULTS}")

    other = spark.newSession()
    found = []
    for schema, name in ((STAGING, STAGING_VIEW), (MARTS, SUMMARY_MART), (MARTS, FEATURE_MART), (MARTS, RESULTS)):
        kind = "view" if other.catalog.getTable(f"{schema}.{name}").tableType == "VIEW" else "table"
        table = other.table(f"{schema}.{name}")
        found.append((schema, name, kind, len(table.columns), table.count()))
    return spark.createDataFrame(found, "schema_name string, relation string, kind string, column_count long, row_count long")
