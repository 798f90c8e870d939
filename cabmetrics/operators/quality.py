"""Data-quality checks: fatal batch checks, NULL profile, key tests,
source freshness and z-score outliers."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions import not_above_zero
from cabmetrics.schema import KEY, START, TRIP_COLUMNS, ZSCORE_COLUMNS

log = logging.getLogger("cabmetrics.quality")

# The load's fatal checks, in the order they run.
CHECKS = ["non_empty", "fare_positive", "miles_positive", "start_not_null"]


class ValidationError(RuntimeError):
    """A batch failed a fatal check; nothing may be written for it."""


def check_rows(counts: dict, by_value=None, by_name: str = "window_start") -> list[dict]:
    """The four check rows of one batch from its ``check_aggregates`` row
    (``None`` for an empty batch)."""
    counts = counts or {}
    rows = counts.get("_rows", 0) or 0
    failures = [1 if rows == 0 else 0] + [int(counts.get(c, 0) or 0) for c in CHECKS[1:]]
    return [{by_name: by_value, "check_name": name, "check_order": i + 1, "failures": f,
             "passed": f == 0} for i, (name, f) in enumerate(zip(CHECKS, failures))]


def check_aggregates(batch: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows and the three failure counts per group, in one aggregate."""
    by = list(by)
    return batch.groupBy(*by).agg(*_check_counts(by)) if by else batch.agg(*_check_counts(by))


def _check_counts(by: Sequence[str]) -> list:
    return [
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(not_above_zero("fare")).alias("fare_positive"),
        F.count_if(not_above_zero("trip_miles")).alias("miles_positive"),
        F.count_if(F.col(START).isNull()).alias("start_not_null"),
    ]


def validate_batch(batch: DataFrame, by: Sequence[str] = (),
                   groups: DataFrame | None = None) -> DataFrame:
    """The four fatal checks as rows ``(*by, check_name, check_order,
    failures, passed)``.

    ``groups`` lists every group to report (for example all window starts),
    so an empty group still yields its failed ``non_empty`` check.
    """
    by = list(by)
    counts = batch.groupBy(*by).agg(*_check_counts(by)) if by else batch.agg(*_check_counts(by))
    if groups is not None:
        counts = F.broadcast(groups.select(*by)).join(counts, by, "left")
    counts = counts.select(
        *by, F.when(F.coalesce("_rows", F.lit(0)) == 0, 1).otherwise(0).cast("long").alias("non_empty"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in CHECKS[1:]])
    stacked = ", ".join(f"'{c}', {i + 1}L, `{c}`" for i, c in enumerate(CHECKS))
    return counts.select(*by, F.expr(f"stack({len(CHECKS)}, {stacked}) as (check_name, check_order, failures)")) \
        .withColumn("passed", F.col("failures") == 0)


def raise_on_failure(report_rows, label: str = "batch") -> None:
    failed = [r for r in report_rows if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['check_name']}={r['failures']}" for r in failed)
        raise ValidationError(f"{label} failed validation: {detail}")


def warn_duplicates(rows, label: str = "batch") -> None:
    for r in rows:
        if r["duplicates"] > 0:
            log.warning("%s %s: %d duplicate unique_key rows, deduplicating",
                        label, r.get("window_start", ""), r["duplicates"])


def null_profile(df: DataFrame, by: Sequence[str] = (),
                 columns: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Rows and NULL counts per column (NaN counts as missing for doubles),
    one output row per group and column."""
    types = dict(df.dtypes)

    def missing(c):
        cond = F.col(c).isNull()
        if types[c] in ("double", "float"):
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond).alias(c)

    aggs = [F.count(F.lit(1)).alias("_rows")] + [missing(c) for c in columns]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.select(*by, F.col("_rows").alias("rows"),
                       F.expr(f"stack({len(columns)}, {stacked}) as (column_name, nulls)")) \
        .select(*by, "column_name", "rows", F.col("nulls").cast("long").alias("nulls"))


def check_unique(df: DataFrame, column: str = KEY) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return df.where(F.col(column).isNotNull()).groupBy(column) \
        .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def check_not_null(df: DataFrame, column: str = KEY) -> DataFrame:
    """Rows whose value is NULL; an empty string is not NULL."""
    return df.where(F.col(column).isNull())


def source_freshness(df: DataFrame, as_of: dt.datetime | str, warn_after_hours: float = 24.0,
                     error_after_hours: float = 72.0, ts_col: str = START) -> DataFrame:
    """Age of the newest row at ``as_of`` against two limits.

    The result depends only on the data and ``as_of``, never on the clock.
    """
    as_of_txt = as_of.strftime("%Y-%m-%d %H:%M:%S") if isinstance(as_of, dt.datetime) else as_of
    as_of_col = F.to_timestamp(F.lit(as_of_txt))
    newest = df.agg(F.max(ts_col).alias("newest_start"))
    age = (F.unix_micros(as_of_col) - F.unix_micros(F.col("newest_start"))).cast("double") / F.lit(3.6e9)
    return newest.select(
        "newest_start", as_of_col.alias("as_of"), age.alias("age_hours")) \
        .withColumn("status", F.when(F.col("age_hours").isNull(), "error")
                    .when(F.col("age_hours") <= warn_after_hours, "pass")
                    .when(F.col("age_hours") <= error_after_hours, "warn")
                    .otherwise("error"))


def zscore_outliers(features: DataFrame, cols: Sequence[str] = ZSCORE_COLUMNS,
                    limit: float = 3.0, key: str = KEY) -> DataFrame:
    """Rows with any |z| above ``limit``; NULL never flags, exactly the
    limit does not flag."""
    abs_cols = [F.abs(F.col(c)) for c in cols]
    names = F.array(*[F.when(F.abs(F.col(c)) > limit, F.lit(c)) for c in cols])
    return features.where(F.greatest(*abs_cols) > limit).select(
        key, *cols, F.greatest(*abs_cols).alias("max_abs_zscore"),
        F.filter(names, lambda n: n.isNotNull()).alias("outlier_features"))

