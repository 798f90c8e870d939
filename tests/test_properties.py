"""Properties of jobs whose exact output is open: skew, estimates, flag
counts and end-to-end sizes."""

import math

from pyspark.sql import functions as F

from cabmetrics import jobs
from cabmetrics.operators.dedup import dedup_by_key, duplicate_count
from cabmetrics.plans import detect
from cabmetrics.plans.marts import anomaly_features, stage_trips
from helpers import trip, trips_df


def test_a_key_holding_a_third_of_the_rows(spark):
    rows = [trip("hot", f"2023-02-{1 + i % 28:02d} 10:00", fare=5.0 + i % 50) for i in range(1500)]
    rows += [trip(f"k{i}", f"2023-02-{1 + i % 28:02d} 11:00") for i in range(3000)]
    df = trips_df(spark, rows).repartition(16)
    kept = dedup_by_key(df)
    assert kept.count() == 3001
    hot = kept.where("unique_key = 'hot'").first()
    assert hot["fare"] == 5.0 and hot["trip_start_timestamp"].day == 1
    r = duplicate_count(df).first()
    assert (r["batch_rows"], r["distinct_keys"], r["duplicates"]) == (4500, 3001, 1499)


def test_approximate_distinct_taxis_within_bounds(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    approx = {r["trip_date"]: (r["trips"], r["approx_unique_taxis"])
              for r in jobs.approx_unique_taxis_daily(spark, tables).collect()}
    exact = {r["trip_date"]: (r["t"], r["u"]) for r in jobs.stage_trips(spark, tables).groupBy("trip_date")
             .agg(F.count(F.lit(1)).alias("t"), F.count_distinct("taxi_id").alias("u")).collect()}
    assert approx.keys() == exact.keys()
    for day, (trips, est) in approx.items():
        t, u = exact[day]
        assert trips == t
        assert abs(est - u) <= (1 if u < 20 else 0.05 * u)


def test_five_percent_are_flagged(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    flags = jobs.flag_anomalies(spark, tables)
    rate = detect.anomaly_rate(flags).first()
    offset = jobs.contamination_offset(spark, tables).first()
    assert rate["total"] == offset["n_rows"] and rate["flagged"] == offset["n_below"]
    assert rate["flagged"] <= math.ceil(0.05 * (rate["total"] - 1))
    assert abs(rate["pct"] - 5.0) < 0.5


def test_end_to_end_scores_every_model_row_of_the_backfilled_table(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    results = jobs.end_to_end_refresh(spark, tables)
    backfilled = jobs.backfill_windows(spark, tables)
    want = detect.model_rows(anomaly_features(stage_trips(backfilled))).count()
    assert results.count() == want
    assert results.where("is_anomaly NOT IN (0, 1)").count() == 0
    s = jobs.score_distribution(spark, tables)
    assert s.agg(F.sum("trips")).first()[0] == jobs.detect_anomalies(spark, tables).count()


def test_flagged_trips_are_explained_additively(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = jobs.anomaly_explanations(spark, tables)
    per_trip = got.groupBy("unique_key", "anomaly_score", "base_value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("shap_value").alias("total")).collect()
    flagged = jobs.anomaly_rate(spark, tables).first()["flagged"]
    assert len(per_trip) == flagged and all(r["n"] == 7 and r["anomaly_score"] < 0 for r in per_trip)
    # Base plus attributions is the mean path length, which orders like the score.
    lengths = sorted((r["total"] + r["base_value"], r["anomaly_score"]) for r in per_trip)
    assert [s for _, s in lengths] == sorted(s for _, s in lengths)


def test_hourly_profile_adds_up_to_the_flag_count(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    rows = jobs.hourly_anomaly_profile(spark, tables).collect()
    rate = jobs.anomaly_rate(spark, tables).first()
    assert sum(r["trips"] for r in rows) == rate["total"]
    assert sum(r["anomalies"] for r in rows) == rate["flagged"]
    assert all(0 <= r["trip_hour"] <= 23 and 1 <= r["day_of_week"] <= 7 for r in rows)


def test_extreme_fares_score_lower(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    scores = jobs.iforest_score(spark, tables)
    fares = jobs.feature_matrix(spark, tables).select("unique_key").join(
        jobs.anomaly_features(spark, tables).select("unique_key", "fare"), "unique_key").distinct()
    joined = scores.join(fares, "unique_key")
    means = {r["extreme"]: r["m"] for r in joined.groupBy((F.col("fare") >= 900).alias("extreme"))
             .agg(F.avg("raw_score").alias("m")).collect()}
    assert True in means and means[True] < means[False]
    assert joined.where("raw_score >= 0 OR raw_score < -1").count() == 0
