"""The plans Spark runs: pushdown, pruning, group limits, no joins or Python
where none are needed."""

from cabmetrics import jobs
from cabmetrics.operators.dedup import dedup_by_key
from cabmetrics.sources.tables import copy_to_day_partitioned, read_day_partitioned


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_scan(spark, data_dir):
    p = plan(jobs.extract_window(spark, f"{data_dir}/sf0.001"))
    pushed = p[p.index("PushedFilters: ["):].split("]")[0]
    for pred in ("GreaterThanOrEqual(trip_start_timestamp,2023-02-01", "LessThan(trip_start_timestamp,2023-03-04",
                 "GreaterThan(fare,0.0)", "GreaterThan(trip_miles,0.0)", "GreaterThan(trip_seconds,0)"):
        assert pred in pushed


def test_projection_prunes_columns(spark, data_dir):
    p = plan(jobs.source_table(spark, f"{data_dir}/sf0.001").select("unique_key", "fare"))
    assert "ReadSchema: struct<unique_key:string,fare:double>" in p


def test_dedup_limits_groups_before_the_shuffle(spark, data_dir):
    p = plan(dedup_by_key(jobs.extract_window(spark, f"{data_dir}/sf0.001")))
    assert p.count("WindowGroupLimit") >= 1


def test_feature_mart_uses_scalar_subqueries_not_joins(spark, data_dir):
    p = plan(jobs.anomaly_features(spark, f"{data_dir}/sf0.001"))
    assert "Subquery" in p
    for join in ("CartesianProduct", "NestedLoopJoin", "SortMergeJoin", "BroadcastHashJoin"):
        assert join not in p


def test_relational_jobs_stay_in_the_jvm(spark, data_dir):
    for job in (jobs.trips_summary, jobs.stage_trips, jobs.anomaly_features, jobs.validate_windows):
        p = plan(job(spark, f"{data_dir}/sf0.001"))
        assert "Python" not in p and "Arrow" not in p


def test_day_partitions_prune(spark, data_dir, work):
    path = f"{work}/raw"
    copy_to_day_partitioned(jobs.loaded_table(spark, f"{data_dir}/sf0.001"), path)
    df = read_day_partitioned(spark, path, with_date=True).where("trip_date = DATE'2023-01-15'")
    p = plan(df)
    assert "PartitionFilters: [isnotnull(trip_date" in p
    assert df.count() == df.where("to_date(trip_start_timestamp) = DATE'2023-01-15'").count()
