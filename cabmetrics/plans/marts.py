"""The staging model, the hourly summary mart and the anomaly feature mart.

Staging is lazy (a view); the marts are rebuilt tables.  The summary rounds
each measure from its exact value: sums and means of values on a 1/100 grid
(cents, hundredths of a mile, the two-place staged ratios) are computed on
64-bit integers and rounded half away from zero with integer arithmetic, so
the result does not depend on summation order or partitioning.  A group that
holds a value off that grid, or a NaN or infinite one, falls back to double
arithmetic for that measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions import (avg_speed_mph, fare_per_mile, is_finite, round_ratio,
                                  round_to, time_parts, tip_percentage, zscore)
from cabmetrics.operators.filters import clean_trips, require_not_null
from cabmetrics.operators.stats import STAT_SPECS, global_stats, scalar_columns
from cabmetrics.schema import (FEATURE_MART_CARRIED, START, SUMMARY_KEYS, TRIP_COLUMNS,
                               ZSCORE_COLUMNS)
from cabmetrics.sources.tables import pack_ids

GRID = 100  # values are summed as whole hundredths


def derive_trip_metrics(df: DataFrame) -> DataFrame:
    """Add calendar parts and the three per-trip ratios to the given rows."""
    parts = time_parts(START)
    return df.select(
        *df.columns, *[v.alias(k) for k, v in parts.items()],
        avg_speed_mph().alias("avg_speed_mph"),
        tip_percentage().alias("tip_percentage"),
        fare_per_mile().alias("fare_per_mile"))


def stage_trips(raw: DataFrame) -> DataFrame:
    """Cleaned raw trips: the 15 columns, calendar parts and ratios."""
    return derive_trip_metrics(clean_trips(raw.select(*TRIP_COLUMNS)))


def trip_metrics(source: DataFrame) -> DataFrame:
    """Calendar parts and ratios for every source row, unfiltered."""
    return derive_trip_metrics(source.select(*TRIP_COLUMNS)).select(
        "unique_key", "trip_date", "trip_hour", "day_of_week", "trip_month",
        "avg_speed_mph", "tip_percentage", "fare_per_mile")


# --- exact grid aggregates -------------------------------------------------

def _on_grid(x: Column) -> Column:
    scaled = x * F.lit(float(GRID))
    return is_finite(x) & (F.abs(x) < F.lit(1e13)) & \
        (F.abs(scaled - F.round(scaled)) < F.lit(1e-6))


def grid_parts(name: str, x: Column) -> list[Column]:
    """Partial aggregates from which ``grid_sum``/``grid_mean`` finish."""
    units = F.when(_on_grid(x), F.round(x * F.lit(float(GRID))).cast("long"))
    return [
        F.sum(units).alias(f"_{name}_units"),
        F.count(x).alias(f"_{name}_n"),
        F.max((x.isNotNull() & ~_on_grid(x)).cast("int")).alias(f"_{name}_off"),
        F.sum(x).alias(f"_{name}_sum"),
    ]


def merged_parts(name: str) -> list[Column]:
    """The partial aggregates of ``grid_parts``, merged into those of a larger group."""
    return [F.sum(f"_{name}_units").alias(f"_{name}_units"), F.sum(f"_{name}_n").alias(f"_{name}_n"),
            F.max(f"_{name}_off").alias(f"_{name}_off"), F.sum(f"_{name}_sum").alias(f"_{name}_sum")]


def grid_sum(name: str) -> Column:
    """Sum rounded to two places."""
    off = F.col(f"_{name}_off") == 1
    return F.when(off, round_to(F.col(f"_{name}_sum"), 2)) \
        .otherwise(F.col(f"_{name}_units") / F.lit(float(GRID)))


def grid_mean(name: str) -> Column:
    """Mean rounded to two places, from the exact rational value."""
    off = F.col(f"_{name}_off") == 1
    n = F.col(f"_{name}_n")
    exact = round_ratio(F.col(f"_{name}_units"), n) / F.lit(float(GRID))
    return F.when(n == 0, F.lit(None).cast("double")) \
        .when(off, round_to(F.col(f"_{name}_sum") / n, 2)).otherwise(exact)


SUMMARY_MEASURES = ["total_trips", "unique_taxis", "total_fare", "avg_fare", "total_tips",
                    "avg_tip_pct", "total_revenue", "avg_miles", "avg_duration_min",
                    "avg_speed_mph", "avg_fare_per_mile", "min_fare", "max_fare",
                    "min_miles", "max_miles"]


GRADED = {"fare": "fare", "tips": "tips", "tip_pct": "tip_percentage", "total": "trip_total",
          "miles": "trip_miles", "speed": "avg_speed_mph", "fpm": "fare_per_mile"}


def summary_partials(staged: DataFrame, keys=SUMMARY_KEYS, taxi_set: bool = False) -> DataFrame:
    """The summary's mergeable aggregates per group.

    ``taxi_set`` keeps the set of taxis instead of their distinct count, for
    the streaming summary, whose state must be merged batch by batch.
    """
    trips = staged.withColumn("_trip", F.lit(1))
    if taxi_set:
        taxis = F.collect_set("taxi_id").alias("_taxi_set")
    else:
        # Each taxi of a group joins the trips as a row of its own. A distinct count
        # would shuffle all the sums for each taxi instead of each group.
        seen = pack_ids(staged.where("taxi_id IS NOT NULL").select(*keys, "taxi_id")).distinct()
        trips = trips.select("_trip", *dict.fromkeys([*keys, *GRADED.values(), "trip_seconds"])).unionByName(
            seen.select(*keys, F.lit(1).alias("_taxi")), allowMissingColumns=True)
        taxis = F.count("_taxi").alias("unique_taxis")
    parts = [p for name, c in GRADED.items() for p in grid_parts(name, F.col(c))]
    return trips.groupBy(*keys).agg(
        F.count("_trip").alias("total_trips"), taxis, *parts,
        F.sum("trip_seconds").alias("_secs"), F.count("trip_seconds").alias("_secs_n"),
        F.min("fare").alias("_min_fare"), F.max("fare").alias("_max_fare"),
        F.min("trip_miles").alias("_min_miles"), F.max("trip_miles").alias("_max_miles"))


def finish_summary(partials: DataFrame, keys=SUMMARY_KEYS) -> DataFrame:
    """Round the partial aggregates into the 15 summary measures."""
    taxis = F.col("unique_taxis") if "unique_taxis" in partials.columns else F.size("_taxi_set")
    # Mean minutes in hundredths: 100 * secs / (60 * n) = 5 * secs / (3 * n).
    duration = F.when(F.col("_secs_n") > 0,
                      round_ratio(F.col("_secs") * 5, F.col("_secs_n") * 3) / F.lit(100.0))
    return partials.select(
        *keys,
        F.col("total_trips").cast("long").alias("total_trips"),
        taxis.cast("long").alias("unique_taxis"),
        grid_sum("fare").alias("total_fare"), grid_mean("fare").alias("avg_fare"),
        grid_sum("tips").alias("total_tips"), grid_mean("tip_pct").alias("avg_tip_pct"),
        grid_sum("total").alias("total_revenue"), grid_mean("miles").alias("avg_miles"),
        duration.alias("avg_duration_min"), grid_mean("speed").alias("avg_speed_mph"),
        grid_mean("fpm").alias("avg_fare_per_mile"),
        round_to(F.col("_min_fare"), 2).alias("min_fare"),
        round_to(F.col("_max_fare"), 2).alias("max_fare"),
        round_to(F.col("_min_miles"), 2).alias("min_miles"),
        round_to(F.col("_max_miles"), 2).alias("max_miles"))


def trips_summary(staged: DataFrame, keys=SUMMARY_KEYS) -> DataFrame:
    """The hourly summary: one row per date, hour, weekday, month, payment
    type and company.  NULL payment type or company is its own group."""
    return finish_summary(summary_partials(staged, keys), keys)


# --- anomaly features ------------------------------------------------------

def feature_base(staged: DataFrame) -> DataFrame:
    """Staged rows with a speed and a fare per mile."""
    return require_not_null(staged, ["avg_speed_mph", "fare_per_mile"])


def feature_stats(staged: DataFrame) -> DataFrame:
    """Whole-table means and sample deviations over the feature rows."""
    return global_stats(feature_base(staged))


def anomaly_features(staged: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Feature rows with z-scores of fare, miles, seconds, speed and fare per
    mile, each to four places.

    ``stats`` is a row of ``feature_stats`` saved from other trips; without it,
    the statistics are those of the given rows."""
    base = feature_base(staged)
    s = scalar_columns(global_stats(base) if stats is None else stats)
    z = [zscore(F.col(measure).cast("double"), s[mean], s[std]).alias(name)
         for name, (mean, std, measure) in zip(ZSCORE_COLUMNS, STAT_SPECS)]
    return base.select(*FEATURE_MART_CARRIED, *z)
