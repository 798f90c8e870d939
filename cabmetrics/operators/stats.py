"""Whole-table statistics and their attachment to every row.

The statistics are one global aggregate (partial per task, one tiny final
merge).  They reach the rows as scalar subqueries, which Spark evaluates
once and inlines as literals: no join, no unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (mean column, deviation column, measured column) of the feature statistics.
STAT_SPECS = [
    ("avg_fare", "std_fare", "fare"),
    ("avg_miles", "std_miles", "trip_miles"),
    ("avg_seconds", "std_seconds", "trip_seconds"),
    ("avg_speed", "std_speed", "avg_speed_mph"),
    ("avg_fare_per_mile", "std_fare_per_mile", "fare_per_mile"),
]


def global_stats(df: DataFrame, specs=STAT_SPECS) -> DataFrame:
    """One row: mean and sample standard deviation (divisor n - 1) of each
    measured column.  One row gives NULL deviations; no row gives NULLs."""
    aggs = []
    for mean_name, std_name, source in specs:
        x = F.col(source).cast("double")
        aggs += [F.avg(x).alias(mean_name), F.stddev_samp(x).alias(std_name)]
    return df.agg(*aggs)


def scalar_columns(stats: DataFrame) -> dict[str, Column]:
    """Each column of a one-row DataFrame as a scalar-subquery Column."""
    return {c: stats.select(c).scalar() for c in stats.columns}
