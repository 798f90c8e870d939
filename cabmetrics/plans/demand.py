"""Demand by area: hours with too few pickups, flows that changed, and where taxis end up."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmetrics.schema import KEY, START

PICKUP, DROPOFF = "pickup_community_area", "dropoff_community_area"
#: Makes the median absolute deviation of normal values equal their standard deviation.
NORMAL = 1.4826


def _known(column: str) -> str:
    return f"{column} IS NOT NULL AND NOT isnan({column})"


def demand_gaps(staged: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Every area and UTC hour with its pickups, against the area's usual number for that hour of the week.

    Usual is the median over all weeks, hours without trips included.  An hour is
    a gap when it lies more than ``deviations`` scaled median absolute deviations
    below.  The series runs from the first hour with a trip to the last.
    """
    hour = F.date_trunc("hour", START)
    counts = staged.where(_known(PICKUP)).groupBy(PICKUP, hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("trips"))
    ends = counts.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last"))
    series = F.sequence(ends.select("first").scalar(), ends.select("last").scalar(), F.expr("INTERVAL 1 HOUR"))
    every = counts.select(PICKUP).distinct().select(PICKUP, F.explode(series).alias("hour_start"))
    # one group per area and hour of the week holds as many rows as there are weeks
    week = Window.partitionBy(PICKUP, F.dayofweek("hour_start"), F.hour("hour_start"))
    filled = every.join(counts, [PICKUP, "hour_start"], "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    usual = filled.withColumn("usual_trips", F.median("trips").over(week))
    spread = usual.withColumn("mad", F.median(F.abs(F.col("trips") - F.col("usual_trips"))).over(week))
    return spread.select(PICKUP, "hour_start", "trips", "usual_trips", "mad",
                         (F.col("trips") < F.col("usual_trips") - deviations * NORMAL * F.col("mad")).alias("is_gap"))


def flow_changes(staged: DataFrame, earlier: dt.date, later: dt.date, deviations: float = 4.0) -> DataFrame:
    """Flows between areas in two months, and whether they changed by more than they usually vary.

    ``earlier`` and ``later`` are the first days of the months.  Trips per day are compared, so
    the months' lengths do not matter; a trip delivered repeatedly counts once a
    day.  ``deviations`` is the difference in standard errors beyond which a flow counts
    as changed.  These come from the flow's variation from day to day, days without
    trips included, but never from less than chance arrivals would show.  Rare flows
    thus need a large change.  Every flow with a trip in either month has a row.
    """
    day = F.to_date(START)
    lengths = {month: calendar.monthrange(month.year, month.month)[1] for month in (earlier, later)}
    inside = [(F.col(START) >= F.lit(month).cast("timestamp")) & (F.col(START) < F.lit(month + dt.timedelta(days=n)).cast("timestamp"))
              for month, n in lengths.items()]
    daily = staged.where(f"{_known(PICKUP)} AND {_known(DROPOFF)} AND {KEY} IS NOT NULL").where(inside[0] | inside[1]) \
        .groupBy(PICKUP, DROPOFF, day.alias("day")).agg(F.count_distinct(KEY).alias("n"))
    sums, rate, error = [], {}, {}
    for name, (month, days) in zip(("earlier", "later"), lengths.items()):
        n = F.when(F.trunc("day", "month") == F.lit(month), F.col("n")).otherwise(0)
        sums += [F.sum(n).alias(f"{name}_trips"), F.sum(n * n).alias(f"{name}_squares")]
        total = F.col(f"{name}_trips")
        rate[name] = total / days
        variance = (days * F.col(f"{name}_squares") - total * total) / (days * (days - 1))
        error[name] = F.greatest(variance, rate[name]) / days
    change = (rate["later"] - rate["earlier"]) / F.sqrt(error["earlier"] + error["later"])
    return daily.groupBy(PICKUP, DROPOFF).agg(*sums).select(
        PICKUP, DROPOFF, "earlier_trips", "later_trips", (rate["later"] - rate["earlier"]).alias("change_per_day"),
        change.alias("standard_errors"), (F.abs(change) > deviations).alias("changed"))


def area_ranking(spark: SparkSession, staged: DataFrame, work_dir: str, damping: float = 0.85,
                 tolerance: float = 1e-8, steps: int = 5) -> DataFrame:
    """PageRank of the areas over the trips between them, with each area's arrivals.

    Scores solve ``x = 1 + damping * (x spread along the shares of trips)`` and are
    divided by their sum.  That also spreads the score of areas where no trip
    starts evenly, as PageRank does, without a sum in every step.  ``steps``
    steps run in one job; then the scores are stored, and the change tells whether
    all lie within ``tolerance``.
    """
    flows = staged.where(f"{_known(PICKUP)} AND {_known(DROPOFF)}").groupBy(
        F.col(PICKUP).alias("area"), F.col(DROPOFF).alias("to")).agg(F.count(F.lit(1)).alias("trips"))
    flows.write.mode("overwrite").parquet(f"{work_dir}/flows")
    flows = spark.read.parquet(f"{work_dir}/flows")
    shares = flows.join(flows.groupBy("area").agg(F.sum("trips").alias("all")), "area").select(
        "area", "to", (damping * F.col("trips") / F.col("all")).alias("share"))
    # what reaches an area from itself keeps areas without arrivals in the sum
    arrivals = flows.select(F.col("to").alias("area"), "trips").unionByName(
        flows.select("area", F.lit(0).alias("trips"))).groupBy("area").agg(F.sum("trips").cast("long").alias("arrivals"))
    moves = shares.unionByName(arrivals.select("area", F.col("area").alias("to"), F.lit(0.0).alias("share")))

    scores, done, number = arrivals.select("area", F.lit(1 / (1 - damping)).alias("x")), False, 0
    while not done:
        for _ in range(steps):
            last = scores
            scores = moves.join(scores, "area").groupBy(F.col("to").alias("area")).agg((1 + F.sum(F.col("share") * F.col("x"))).alias("x"))
        number += 1
        scores.join(last.withColumnRenamed("x", "last"), "area").write.mode("overwrite").parquet(f"{work_dir}/scores-{number}")
        scores = spark.read.parquet(f"{work_dir}/scores-{number}")
        change = scores.agg(F.sum(F.abs(F.col("x") - F.col("last"))).alias("moved"), F.sum("x").alias("all")).first()
        scores = scores.select("area", "x")
        # later steps move the scores by at most this much more in all
        done = (change["moved"] or 0.0) * damping / (1 - damping) <= tolerance * (change["all"] or 1.0)
    total = scores.agg(F.sum("x")).scalar()
    return arrivals.join(scores, "area").select(F.col("area").alias("community_area"), "arrivals", (F.col("x") / total).alias("score"))
