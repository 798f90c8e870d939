"""What single taxis did: shifts, empty runs, impossible overlaps, and signs of fraud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.operators.timeline import HOUR, overlapping_pairs, overlapping_rows, running_max
from cabmetrics.plans.audits import fare_versus_route
from cabmetrics.plans.marts import grid_parts, grid_sum, merged_parts
from cabmetrics.schema import END, KEY, START

PAUSE_HOURS = 8
SECOND = 1_000_000


def _area(column: str | Column) -> Column:
    """An area, with NaN counting as NULL."""
    return F.nanvl(column, F.lit(None).cast("double"))


def taxi_shifts(staged: DataFrame, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """Each taxi's trips split into shifts at pauses of ``pause_hours`` or more.

    The pause before a trip runs from the latest end of all trips that started
    earlier.  ``occupied_seconds`` counts overlapping trips once.  A trip whose end
    lies before its start lasts no time.
    """
    start = F.unix_micros(START)
    # Trips with the same start always share a shift, so they are summed up first.
    starts = staged.where("taxi_id IS NOT NULL").select(
        "taxi_id", start.alias("start"), F.greatest(start, F.unix_micros(END)).alias("end"), "trip_total").groupBy("taxi_id", "start").agg(
        F.max("end").alias("end"), F.count(F.lit(1)).alias("trips"), *grid_parts("revenue", F.col("trip_total")))
    known = running_max(starts, "taxi_id", "start", "end", "busy_until", inclusive=False)
    begins = F.col("busy_until").isNull() | (F.col("start") - F.col("busy_until") >= pause_hours * HOUR)
    shifts = running_max(known.withColumn("begin", F.when(begins, F.col("start"))), "taxi_id", "start", "begin", "shift")
    added = F.greatest(F.lit(0), F.col("end") - F.greatest("start", "busy_until"))
    return shifts.groupBy("taxi_id", "shift").agg(
        F.max("end").alias("end"), F.sum("trips").cast("long").alias("trips"), F.sum(added).alias("occupied"),
        *merged_parts("revenue")).select(
        "taxi_id", F.timestamp_micros("shift").alias("shift_start"), F.timestamp_micros("end").alias("shift_end"), "trips",
        (F.col("occupied") / SECOND).alias("occupied_seconds"), grid_sum("revenue").alias("revenue"))


def _spans(staged: DataFrame) -> DataFrame:
    return staged.where("taxi_id IS NOT NULL AND unique_key IS NOT NULL").select(
        "taxi_id", F.col(KEY).alias("key"), F.unix_micros(START).alias("start"), F.unix_micros(END).alias("end"))


def overlapping_trips(staged: DataFrame) -> DataFrame:
    """Pairs of trips with different keys that one taxi cannot both have driven."""
    shared = F.least("first_end", "second_end") - F.col("second_start")
    return overlapping_pairs(_spans(staged), "taxi_id", "key").select(
        "taxi_id", "first_key", F.timestamp_micros("first_start").alias("first_start"),
        "second_key", F.timestamp_micros("second_start").alias("second_start"), (shared / SECOND).alias("overlap_seconds"))


def empty_runs(staged: DataFrame) -> DataFrame:
    """For each trip, where and when its taxi dropped the last passenger before.

    That is the trip with the latest end, among those that started earlier and had
    ended by then; ties go to the latest start, then to the lowest area.
    """
    trips = staged.where("taxi_id IS NOT NULL")
    start, end = F.unix_micros(START), F.unix_micros(END)
    last = F.struct(end.alias("end"), start.alias("start"), (-_area("dropoff_community_area")).alias("area"))
    # A trip counts from its end on, but only for trips that start after it did.
    ended = trips.groupBy("taxi_id", F.greatest(end, start + 1).alias("time")).agg(F.max(last).alias("last"))
    asked = trips.select("taxi_id", start.alias("time"), F.struct(KEY, START, "pickup_community_area").alias("trip"))
    seen = running_max(asked.unionByName(ended, allowMissingColumns=True), "taxi_id", "time", "last", "previous")
    area = F.abs(F.col("previous.area"))
    return seen.where("trip IS NOT NULL").select(
        f"trip.{KEY}", "taxi_id", f"trip.{START}", "trip.pickup_community_area",
        F.timestamp_micros("previous.end").alias("previous_end"), area.alias("previous_dropoff_area"),
        ((F.col("time") - F.col("previous.end")) / SECOND).alias("waiting_seconds"),
        (_area("trip.pickup_community_area") != area).alias("moved_empty"))


def suspect_taxis(staged: DataFrame, flagged: DataFrame, inflated: float = 2.0) -> DataFrame:
    """Signs of fraud or a faulty meter per taxi: counts of its trips that are
    anomalous, overlap another one, or cost more than ``inflated`` times their
    route's median fare.

    ``flagged`` has ``taxi_id`` and ``is_anomaly`` of each scored trip.
    """
    spans = _spans(staged).groupBy("taxi_id", "key", "start", "end").agg(F.count(F.lit(1)).alias("copies"))
    involved = overlapping_rows(spans, "taxi_id", "key")
    count = lambda name, x: {"trips": F.lit(0), "flagged_trips": F.lit(0), "overlapping_trips": F.lit(0), "inflated_trips": F.lit(0)} | {name: x}
    part = lambda df, name, x: df.select("taxi_id", *[c.cast("long").alias(n) for n, c in count(name, x).items()])
    signs = (part(staged, "trips", F.lit(1))
             .unionByName(part(flagged, "flagged_trips", F.col("is_anomaly")))
             .unionByName(part(involved, "overlapping_trips", F.col("copies")))
             .unionByName(part(fare_versus_route(staged, ("taxi_id",)), "inflated_trips", F.col("fare_ratio") > inflated)))
    return signs.where("taxi_id IS NOT NULL").groupBy("taxi_id").agg(
        *[F.sum(c).alias(c) for c in signs.columns if c != "taxi_id"])
