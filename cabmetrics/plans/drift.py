"""How far one table's trips have moved from another's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FEATURES = ["fare", "trip_miles", "trip_seconds", "avg_speed_mph", "fare_per_mile", "trip_hour", "day_of_week"]


def feature_drift(spark: SparkSession, stored: DataFrame, source: DataFrame, work_dir: str,
                  features: list[str] = FEATURES) -> DataFrame:
    """The exact Kolmogorov-Smirnov distance between two staged tables for each feature.

    Trips are counted per value first.  The values are then dealt to tasks in their
    order, so running totals need only the sums of the tasks before.  Shares are
    compared as whole numbers, so equal differences are equal.
    """
    number = lambda df, name: df.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("x"),
        *[F.lit(int(n == name)).alias(n) for n in ("stored", "source")]).select("x.*", "stored", "source")
    sums = [F.sum(c).alias(c) for c in ("stored", "source")]
    counts = number(stored, "stored").unionByName(number(source, "source")).groupBy("feature", "value").agg(*sums)
    path = f"{work_dir}/value-counts"
    counts.repartitionByRange("feature", "value").withColumn("task", F.spark_partition_id()).write.mode("overwrite").parquet(path)
    counts = spark.read.parquet(path)

    tasks = Window.partitionBy("feature").orderBy("task")
    earlier = tasks.rowsBetween(Window.unboundedPreceding, -1)
    per_task = counts.groupBy("feature", "task").agg(*sums).select(
        "feature", "task", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("stored", "source")],
        *[F.sum(c).over(Window.partitionBy("feature")).alias(f"{c}_trips") for c in ("stored", "source")])
    upto = Window.partitionBy("feature", "task").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    whole = lambda c: c.cast("decimal(19,0)")
    below = lambda c: whole(F.sum(c).over(upto) + F.col(f"{c}_before"))
    apart = counts.join(per_task, ["feature", "task"]).select(
        "feature", "value", "stored_trips", "source_trips",
        F.abs(below("stored") * whole(F.col("source_trips")) - below("source") * whole(F.col("stored_trips"))).alias("apart"))
    keys = ["feature", "stored_trips", "source_trips"]
    # the smallest value of each difference, then the largest difference
    first = apart.groupBy(*keys, "apart").agg(F.min("value").alias("value"))
    most = first.groupBy(*keys).agg(F.max(F.struct("apart", "value")).alias("most"))
    both = F.col("stored_trips").cast("double") * F.col("source_trips")
    return most.select(*keys, (F.col("most.apart").cast("double") / F.nullif(both, F.lit(0.0))).alias("ks_distance"),
                       F.col("most.value").alias("at_value"))
