"""Maintain the hourly summary from the raw table read as a stream.

The stream keeps the summary's mergeable aggregates per group in the state
store (counts, integer sums, minima and maxima, and the set of taxis, whose
size is the exact distinct count).  Each micro-batch emits the groups it
changed, and ``foreachBatch`` writes them, with the size of the taxi set only, to
a changelog partitioned by batch id; replaying a batch overwrites its own
partition, so the log is idempotent.  The current summary is the newest
changelog row per group, rounded exactly as the batch summary is.  Every
``SNAPSHOT_EVERY`` batches, a batch writes all groups instead of the changed ones,
and readers start from there, however long the stream has run.  There is no
watermark: a late row updates its group whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabmetrics.plans.marts import finish_summary, stage_trips, summary_partials
from cabmetrics.schema import SUMMARY_KEYS
from cabmetrics.session import path_exists

#: Batches from one full copy of the summary in the changelog to the next; readers of a log must use its writer's value.
SNAPSHOT_EVERY = 50


def _newest(log: DataFrame) -> DataFrame:
    """The newest changelog row of each group, without its batch id."""
    values = [c for c in log.columns if c not in SUMMARY_KEYS and c != "batch_id"]
    latest = log.groupBy(*SUMMARY_KEYS).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*SUMMARY_KEYS, "_v.*")


def _since_snapshot(log: DataFrame, batch_id: int) -> DataFrame:
    """The changelog up to ``batch_id``, from the last full copy on."""
    first = (batch_id + 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY - 1
    return log.where(F.col("batch_id").between(first, batch_id))


def start_stream_summary(spark: SparkSession, raw_stream: DataFrame, changelog_path: str,
                         checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    partials = summary_partials(stage_trips(raw_stream), SUMMARY_KEYS, taxi_set=True)

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        rows = changed.withColumn("unique_taxis", F.size("_taxi_set")).drop("_taxi_set") \
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        if (batch_id + 1) % SNAPSHOT_EVERY == 0 and path_exists(spark, changelog_path):
            earlier = _since_snapshot(spark.read.schema(rows.schema).parquet(changelog_path), batch_id - 1)
            rows = _newest(earlier.unionByName(rows)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch_id").parquet(changelog_path)

    writer = partials.writeStream.outputMode("update").foreachBatch(write_changes) \
        .option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_summary(spark: SparkSession, changelog_path: str) -> DataFrame:
    """The summary as of the newest committed micro-batch."""
    log = spark.read.parquet(changelog_path)
    newest = log.agg(F.max("batch_id")).first()[0]
    return finish_summary(_newest(log if newest is None else _since_snapshot(log, newest)), SUMMARY_KEYS)
