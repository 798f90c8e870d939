"""Dashboard queries over the summary mart and the anomaly results.

Each report is a small aggregate of an already aggregated table.  Top-k
reports sort with a limit (one bounded merge), then number the k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.functions import round_ratio
from cabmetrics.plans.marts import grid_mean, grid_parts, grid_sum, merged_parts


def trips_by_weekday(summary: DataFrame) -> DataFrame:
    return summary.groupBy("day_of_week").agg(F.sum("total_trips").cast("long").alias("trips"))


def revenue_by_hour(summary: DataFrame) -> DataFrame:
    """Sum of the groups' rounded revenue per hour, to two places."""
    return summary.groupBy("trip_hour").agg(*grid_parts("rev", F.col("total_revenue"))) \
        .select("trip_hour", grid_sum("rev").alias("revenue"))


def _top(df: DataFrame, label: str, measure: str, k: int) -> DataFrame:
    order = [F.col(measure).desc(), F.col(label).asc_nulls_last()]
    top = df.orderBy(*order).limit(k)
    # k rows at most: numbering them in one task is bounded work.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                      label, measure)


def top_companies(summary: DataFrame, k: int = 10) -> DataFrame:
    per = summary.groupBy("company").agg(F.sum("total_trips").cast("long").alias("trips"))
    return _top(per, "company", "trips", k)


def payment_distribution(summary: DataFrame) -> DataFrame:
    """Trips and percent of all trips per payment type, to two places."""
    per = summary.groupBy("payment_type").agg(F.sum("total_trips").cast("long").alias("trips"))
    total = summary.agg(F.sum("total_trips").cast("long")).scalar()
    share = round_ratio(F.col("trips") * 10000, total) / F.lit(100.0)
    return per.select("payment_type", "trips", share.alias("share_pct"))


def approx_unique_taxis_daily(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and an HyperLogLog++ estimate of distinct taxis per day."""
    return staged.groupBy("trip_date").agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.approx_count_distinct("taxi_id", rsd).cast("long").alias("approx_unique_taxis"))


def anomalies_per_day(results: DataFrame) -> DataFrame:
    return results.groupBy("trip_date").agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.sum("is_anomaly").cast("long").alias("anomalies"))


def top_anomaly_companies(results: DataFrame, k: int = 10) -> DataFrame:
    per = results.where(F.col("is_anomaly") == 1).groupBy("company") \
        .agg(F.count(F.lit(1)).cast("long").alias("anomalies"))
    return _top(per, "company", "anomalies", k)


def company_anomaly_rate(results: DataFrame, least_trips: int = 100) -> DataFrame:
    """Flagged percent, to two places, of each company with enough scored trips."""
    per = results.groupBy("company").agg(F.count(F.lit(1)).cast("long").alias("trips"),
                                         F.sum("is_anomaly").cast("long").alias("anomalies"))
    pct = round_ratio(F.col("anomalies") * 10000, F.col("trips")) / F.lit(100.0)
    return per.where(F.col("trips") >= least_trips).withColumn("anomaly_pct", pct)


def score_distribution(results: DataFrame, bins_per_unit: int = 100) -> DataFrame:
    """Histogram of anomaly scores: bin k holds the scores from
    ``k / bins_per_unit`` up to, not including, the next bin's start.

    Multiplying a score can round it across a bin's start, so the bin found
    that way is compared with its bounds."""
    score, unit = F.col("anomaly_score"), F.lit(float(bins_per_unit))
    near = F.floor(score * unit)
    k = near + F.when(score < near / unit, -1).when(score >= (near + 1) / unit, 1).otherwise(0)
    return results.groupBy(k.alias("_bin")).agg(F.count(F.lit(1)).cast("long").alias("trips")) \
        .select((F.col("_bin") / unit).alias("bin_start"), "trips")


def daily_summary(staged: DataFrame) -> DataFrame:
    """Per UTC day: trips, exact distinct taxis, revenue and mean fare (two
    places, from the exact values).  Distinct taxis cannot be summed from
    the hourly mart, so this reads the staged trips."""
    return staged.groupBy("trip_date").agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.count_distinct("taxi_id").cast("long").alias("unique_taxis"),
        *grid_parts("rev", F.col("trip_total")), *grid_parts("fare", F.col("fare"))) \
        .select("trip_date", "trips", "unique_taxis", grid_sum("rev").alias("revenue"),
                grid_mean("fare").alias("avg_fare"))


def company_freshness(source: DataFrame, as_of: str, warn_after_hours: float = 24.0,
                      error_after_hours: float = 72.0) -> DataFrame:
    """Age of each company's newest trip start at ``as_of``: a company whose
    feed stalls shows up before the whole source does.  NULL company is one
    company; names compare exactly."""
    as_of_col = F.to_timestamp(F.lit(as_of))
    newest = source.where(F.col("trip_start_timestamp").isNotNull()).groupBy("company") \
        .agg(F.max("trip_start_timestamp").alias("newest_start"),
             F.count(F.lit(1)).cast("long").alias("trips"))
    age = (F.unix_micros(as_of_col) - F.unix_micros(F.col("newest_start"))).cast("double") / F.lit(3.6e9)
    return newest.select("company", "trips", "newest_start", age.alias("age_hours")) \
        .withColumn("status", F.when(F.col("age_hours") <= warn_after_hours, "pass")
                    .when(F.col("age_hours") <= error_after_hours, "warn").otherwise("error"))


def summary_cube(staged: DataFrame) -> DataFrame:
    """Trips, distinct taxis and revenue per company, payment type and month, with all subtotals.

    The flags tell a subtotal from a group whose company or payment type is missing.
    Each taxi's trips are summed up first, so the eight groupings copy those sums
    and not the trips.
    """
    dims = ["company", "payment_type", "month_start"]
    taxis = staged.withColumn("month_start", F.trunc("trip_date", "month")).groupBy(*dims, "taxi_id").agg(
        F.count(F.lit(1)).alias("trips"), *grid_parts("revenue", F.col("trip_total")))
    flags = {"company": "all_companies", "payment_type": "all_payment_types", "month_start": "all_months"}
    groups = taxis.cube(*dims).agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in flags.items()], F.sum("trips").cast("long").alias("total_trips"),
        F.count_distinct("taxi_id").cast("long").alias("unique_taxis"), *merged_parts("revenue"))
    return groups.select(*dims, *flags.values(), "total_trips", "unique_taxis", grid_sum("revenue").alias("total_revenue"))


def daily_taxi_records(staged: DataFrame, precision: int = 14) -> DataFrame:
    """A mergeable record of each day's taxis (a HyperLogLog sketch) of at most ``2 ** precision`` bytes or so."""
    return staged.groupBy("trip_date").agg(F.hll_sketch_agg("taxi_id", F.lit(precision)).alias("taxis"))


def active_taxis(records: DataFrame, periods: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Distinct taxis in the last days up to each calendar date, estimated from ``daily_taxi_records``.

    Each record is handed to the dates whose periods it belongs to, and merged there.
    The standard error is 0.8% at the default precision.
    """
    ends = records.agg(F.min("trip_date").alias("first"), F.max("trip_date").alias("last"))
    later = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("age")
    merged = records.select("trip_date", "taxis", later).withColumn("trip_date", F.date_add("trip_date", F.col("age"))) \
        .where(F.col("trip_date") <= ends.select("last").scalar())
    estimates = merged.groupBy("trip_date").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("taxis")))).alias(f"taxis_{days}_days")
        for days in periods])
    dates = ends.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("trip_date"))
    return dates.join(estimates, "trip_date", "left").fillna(0)
