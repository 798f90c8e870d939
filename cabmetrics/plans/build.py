"""Model build: publish staging as a view and rebuild both marts."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cabmetrics.plans import ingest, marts
from cabmetrics.sources.tables import overwrite_table, publish_view, read_day_partitioned, with_stored

SUMMARY_MART = "mart_trips_summary"
FEATURE_MART = "mart_anomaly_features"
STAGING_VIEW = "stg_taxi_trips"


@dataclass
class Marts:
    summary: DataFrame
    features: DataFrame
    sizes: DataFrame   # mart, row_count


def build_marts(spark: SparkSession, raw: DataFrame, mart_dir: str) -> Marts:
    """Staging as a view; the summary and feature marts replaced as tables.

    The two marts are independent: each reads the lazy staging view, so
    Catalyst inlines it into both plans.
    """
    staging = publish_view(marts.stage_trips(raw), STAGING_VIEW)
    summary = overwrite_table(marts.trips_summary(staging), f"{mart_dir}/{SUMMARY_MART}")
    features = overwrite_table(marts.anomaly_features(staging), f"{mart_dir}/{FEATURE_MART}")
    summary.createOrReplaceTempView(SUMMARY_MART)
    features.createOrReplaceTempView(FEATURE_MART)
    sizes = spark.createDataFrame(
        [(SUMMARY_MART, summary.count()), (FEATURE_MART, features.count())],
        "mart string, row_count bigint")
    return Marts(summary, features, sizes)


def refresh_after_ingest(spark: SparkSession, source: DataFrame, target_path: str,
                         start: dt.date, work_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """Load one window, then replace the summary mart over the updated raw
    table; returns the new summary.  ``stored`` holds rows of earlier loads that
    lie elsewhere."""
    ingest.ingest_window(spark, source, target_path, start, f"{work_dir}/load", stored=stored)
    raw = with_stored(read_day_partitioned(spark, target_path), stored)
    return overwrite_table(marts.trips_summary(marts.stage_trips(raw)),
                           f"{work_dir}/{SUMMARY_MART}")


__all__ = ["Marts", "build_marts", "refresh_after_ingest"]
