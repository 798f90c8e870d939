"""Keep the raw table loaded from the trip source read as a stream.

Each micro-batch is filtered to the load windows, deduplicated by key and
merged insert-only into the day-partitioned table, the same steps as a
batch load.  Progress is checkpointed by Structured Streaming.  A micro-batch may be
replayed after a failure, even one that struck when only part of its rows were
stored.  Its rows to insert are therefore staged first; a replay merges the
staged rows again, which adds exactly those that are missing.  A batch
holds at most one row without a key; how many equal rows the table held before
tells whether it was stored.  Late rows are merged like any other: the
job has no watermark, because lateness never drops a trip.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from cabmetrics.operators.filters import as_date, positive_filter, start_range
from cabmetrics.operators.merge import append_rows, new_rows, stage_batches, staged_rows
from cabmetrics.schema import KEY, TRIP_COLUMNS, TRIP_SCHEMA
from cabmetrics.session import exclusive, path_exists
from cabmetrics.sources.tables import ensure_day_partitioned, read_day_partitioned, with_stored


def read_stream(spark: SparkSession, path: str, schema: T.StructType = TRIP_SCHEMA,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet folder, or a single parquet file, as a streaming source."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.rstrip("/").endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _equal_unkeyed(target: DataFrame, staged: DataFrame) -> int:
    """Stored rows without a key that equal a staged row."""
    left, right = (df.select(*TRIP_COLUMNS).where(F.col(KEY).isNull()) for df in (target, staged))
    same = [left[c].eqNullSafe(right[c]) for c in TRIP_COLUMNS]
    return left.join(right, same, "left_semi").count()


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target_path: str,
                state_dir: str, lo: dt.date, hi: dt.date, stored: DataFrame | None = None) -> None:
    """Merge one micro-batch into the target exactly once (see the module
    notes)."""
    done = f"{state_dir}/committed/batch={batch_id}"
    record = f"{state_dir}/before_append/batch={batch_id}"
    staged_path = f"{state_dir}/inserted/batch={batch_id}"
    if path_exists(spark, done):
        return
    with exclusive(spark, target_path):
        target = read_day_partitioned(spark, target_path)
        if path_exists(spark, f"{record}/_SUCCESS"):
            staged = staged_rows(spark, staged_path)
            missing = new_rows(staged, target)
            if _equal_unkeyed(target, staged) > spark.read.parquet(record).first()["unkeyed"]:
                missing = missing.where(F.col(KEY).isNotNull())
            missing.write.mode("overwrite").parquet(f"{staged_path}-missing")  # the append changes what the join reads
            staged = spark.read.parquet(f"{staged_path}-missing")
            n = staged.count()
        else:
            fit = positive_filter(start_range(batch.select(*TRIP_COLUMNS), lo, hi))
            staged = stage_batches(spark, fit, staged_path, with_stored(target, stored))
            n = staged.count()
            spark.createDataFrame([(_equal_unkeyed(target, staged),)], "unkeyed bigint") \
                .write.mode("overwrite").parquet(record)
        append_rows(staged, target_path, n)
    spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("overwrite").parquet(done)


def start_stream_ingest(spark: SparkSession, source: DataFrame, target_path: str,
                        checkpoint_dir: str, first: str | dt.date = "2023-01-01",
                        last_day: str | dt.date = "2023-07-01",
                        available_now: bool = True, stored: DataFrame | None = None) -> StreamingQuery:
    """Start the load; rows qualify when their UTC start date lies in
    ``[first, last_day]`` and fare, miles and seconds are above 0.

    ``stored`` holds rows of earlier loads that lie elsewhere; their keys are not inserted again."""
    lo, hi = as_date(first), as_date(last_day) + dt.timedelta(days=1)
    ensure_day_partitioned(spark, target_path)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, target_path, f"{checkpoint_dir}/batches", lo, hi, stored)

    writer = source.writeStream.foreachBatch(load_batch) \
        .option("checkpointLocation", f"{checkpoint_dir}/stream")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
