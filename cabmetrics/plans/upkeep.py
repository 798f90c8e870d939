"""Keep stored tables right after later loads, touching only the days concerned.

Both tables are partitioned by day.  Days are few, so lists of them pass through
the driver; rows do not.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.operators.dedup import dedup_by_key
from cabmetrics.operators.filters import positive_filter
from cabmetrics.plans.marts import stage_trips, trips_summary
from cabmetrics.schema import KEY, PARTITION_COLUMN, TRIP_COLUMNS
from cabmetrics.session import exclusive, path_exists
from cabmetrics.sources.tables import (RAW_SCHEMA, pack_ids, read_day_partitioned, unpack_ids, with_trip_date,
                                       write_day_partitioned)


def _on(days: Iterable[dt.date | None]) -> Column:
    """Rows of the given days; written as a list, so that only their folders are read."""
    known = [d for d in days if d is not None]
    day = F.col(PARTITION_COLUMN)
    return day.isin(known) | day.isNull() if len(known) < len(list(days)) else day.isin(known)


def refresh_summary(spark: SparkSession, raw_path: str, summary_path: str) -> list[dt.date]:
    """Bring the hourly summary stored at ``summary_path`` up to date with the raw table.

    Loads only ever add rows, so a day changed exactly when its number of raw rows
    did.  That number is stored with the summary (``raw_rows``).  Changed days are
    computed anew from all their rows and replaced; the files of other days are
    not touched.  A run that stopped half-way leaves its days to the next one.
    Returns the days it computed; a first run computes all.
    """
    raw = read_day_partitioned(spark, raw_path, with_date=True)
    now = raw.where(F.col(PARTITION_COLUMN).isNotNull()).groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("now"))
    if path_exists(spark, summary_path):
        known = spark.read.parquet(summary_path).groupBy(PARTITION_COLUMN).agg(F.max("raw_rows").alias("known"))
        now = now.join(known, PARTITION_COLUMN, "left").where("known IS NULL OR now != known")
    changed = {r[PARTITION_COLUMN]: r["now"] for r in now.collect()}
    if changed:
        counts = F.create_map(*[F.lit(x) for pair in changed.items() for x in pair])
        summary = trips_summary(stage_trips(raw.where(_on(list(changed)))))
        (summary.withColumn("raw_rows", counts[F.col(PARTITION_COLUMN)]).repartition(PARTITION_COLUMN)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION_COLUMN).parquet(summary_path))
    return sorted(changed)


def stored_summary(spark: SparkSession, summary_path: str, recomputed: list[dt.date]) -> DataFrame:
    """The stored summary, with the groups of ``recomputed`` days marked."""
    table = spark.read.parquet(summary_path)
    columns = [PARTITION_COLUMN, *[c for c in table.columns if c not in (PARTITION_COLUMN, "raw_rows")]]
    return table.select(*columns, F.col(PARTITION_COLUMN).isin(recomputed).alias("recomputed"))


def correct_stored_trips(spark: SparkSession, source: DataFrame, target_path: str, work_dir: str) -> list[dt.date]:
    """Replace stored trips that the source has changed, and remove those it withdrew.

    A stored row stays if one of its key's source rows equals it, or if it has no
    key.  Any other is replaced by the key's first source row with a positive
    fare, distance and duration, and removed if there is none.  Rows are judged one by
    one, and no key is added.  Only days that lose or gain rows are written; the
    new rows are stored in ``work_dir`` first.  Returns those days.
    """
    with exclusive(spark, target_path):
        table = read_day_partitioned(spark, target_path, with_date=True)
        keyed, current = pack_ids(table.where(F.col(KEY).isNotNull())), pack_ids(source.select(*TRIP_COLUMNS))
        stale = unpack_ids(keyed.join(current, [keyed[c].eqNullSafe(current[c]) for c in TRIP_COLUMNS], "left_anti"))
        stale.write.mode("overwrite").parquet(f"{work_dir}/stale")
        stale = spark.read.schema(RAW_SCHEMA).parquet(f"{work_dir}/stale")

        fit = dedup_by_key(positive_filter(source.select(*TRIP_COLUMNS)).join(stale.select(KEY).distinct(), KEY, "left_semi"))
        with_trip_date(stale.select(KEY).join(fit, KEY).select(*TRIP_COLUMNS)).write.mode("overwrite").parquet(f"{work_dir}/replacements")
        replacements = spark.read.schema(RAW_SCHEMA).parquet(f"{work_dir}/replacements")

        days = [r[0] for r in stale.select(PARTITION_COLUMN).union(replacements.select(PARTITION_COLUMN)).distinct().collect()]
        if not days:
            return []
        gone = stale.select(*TRIP_COLUMNS).distinct()
        touched = table.where(_on(days))
        kept = touched.join(gone, [touched[c].eqNullSafe(gone[c]) for c in TRIP_COLUMNS], "left_anti")
        kept.unionByName(replacements).write.mode("overwrite").parquet(f"{work_dir}/corrected")
        corrected = spark.read.schema(RAW_SCHEMA).parquet(f"{work_dir}/corrected")
        write_day_partitioned(corrected, target_path, mode="overwrite")
        # a day without rows is not part of that write, so its folder gets an empty file
        for day in set(days) - {r[0] for r in corrected.select(PARTITION_COLUMN).distinct().collect()}:
            folder = f"{PARTITION_COLUMN}={day or '__HIVE_DEFAULT_PARTITION__'}"
            corrected.limit(0).select(*TRIP_COLUMNS).write.mode("overwrite").parquet(f"{target_path}/{folder}")
        return sorted(days, key=str)
