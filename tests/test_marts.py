from pyspark.sql import functions as F

from cabmetrics.plans.detect import feature_matrix
from cabmetrics.plans.marts import anomaly_features, stage_trips, trips_summary
from cabmetrics.plans.reports import payment_distribution, revenue_by_hour, top_companies
from helpers import trip, trips_df


def test_null_groups_and_all_null_tips(spark):
    df = trips_df(spark, [trip("a", "2023-01-02 10:00", tips=None, company=None, payment="Cash"),
                          trip("b", "2023-01-02 10:30", tips=None, company=None, payment="Cash")])
    rows = trips_summary(stage_trips(df)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["company"] is None and r["total_trips"] == 2 and r["unique_taxis"] == 1
    assert r["total_tips"] is None and r["avg_tip_pct"] is None


def test_means_round_from_the_exact_value(spark):
    # (1.00 + 1.01) / 2 is exactly 1.005; a double mean lands just below it.
    df = trips_df(spark, [trip("a", "2023-01-02 10:00", fare=1.00, miles=1.0, seconds=100),
                          trip("b", "2023-01-02 10:10", fare=1.01, miles=1.01, seconds=101)])
    r = trips_summary(stage_trips(df)).first()
    assert r["avg_fare"] == 1.01 and r["total_fare"] == 2.01 and r["avg_miles"] == 1.01
    # 201 seconds over 2 trips is 1.675 minutes.
    assert r["avg_duration_min"] == 1.68


def test_summary_counts_add_up_and_reports(spark):
    rows = [trip(f"k{i}", f"2023-01-0{1 + i % 5} {i % 24:02d}:00", fare=5.0 + i,
                 company=["A", "B", None][i % 3], payment=["Cash", "Mobile"][i % 2]) for i in range(30)]
    staged = stage_trips(trips_df(spark, rows))
    summary = trips_summary(staged)
    assert summary.agg(F.sum("total_trips")).first()[0] == 30
    top = top_companies(summary).collect()
    assert [r["rank"] for r in top] == [1, 2, 3] and top[-1]["company"] is None
    shares = payment_distribution(summary).collect()
    assert sorted((r["payment_type"], r["trips"], r["share_pct"]) for r in shares) == [
        ("Cash", 15, 50.0), ("Mobile", 15, 50.0)]
    assert revenue_by_hour(summary).count() == 24


def test_feature_mart_edge_cases(spark):
    one = trips_df(spark, [trip("a", "2023-01-02 10:00")])
    f = anomaly_features(stage_trips(one)).first()
    assert f["fare_zscore"] is None and f["speed_zscore"] is None
    assert feature_matrix(anomaly_features(stage_trips(one))).count() == 0
    const_miles = trips_df(spark, [trip("a", "2023-01-02 10:00", fare=10.0, seconds=600),
                                   trip("b", "2023-01-02 11:00", fare=20.0, seconds=900),
                                   trip("c", "2023-01-02 12:00", fare=40.0, seconds=1200)])
    fm = feature_matrix(anomaly_features(stage_trips(const_miles))).collect()
    assert len(fm) == 3 and all(r["miles_zscore"] == 0.0 for r in fm)
    assert {r["trip_hour"] for r in fm} == {10.0, 11.0, 12.0}


def test_summary_shuffles_sums_per_group_not_per_taxi(spark):
    plan = trips_summary(stage_trips(trips_df(spark, [trip("a", "2023-01-01 00:00")])))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2 and sum("taxi_id" in line for line in exchanges) == 1
    assert "partial_count(distinct" not in plan and "_fare_units" not in plan[plan.rindex("Exchange hashpartitioning"):]
