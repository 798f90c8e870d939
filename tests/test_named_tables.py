"""Lasting names, and trips judged by a saved model."""

from cabmetrics import jobs
from cabmetrics.plans import detect, marts, named, reports
from helpers import trip, trips_df


def test_other_sessions_find_the_published_tables(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    jobs.publish_named_tables(spark, tables)
    got = {r["relation"]: tuple(r)[2:] for r in jobs.publish_named_tables(spark, tables).collect()}
    staged, features = jobs.staged(spark, tables), jobs.anomaly_features(spark, tables)
    assert got == {"stg_taxi_trips": ("view", 22, staged.count()),
                   "mart_trips_summary": ("table", 21, jobs.trips_summary(spark, tables).count()),
                   "mart_anomaly_features": ("table", 22, features.count()),
                   "anomaly_results": ("table", 12, detect.model_rows(features).count())}
    view = spark.newSession().table(f"{named.STAGING}.stg_taxi_trips")
    assert view.columns == staged.columns
    assert sorted(map(repr, view.collect())) == sorted(map(repr, staged.collect()))


def test_a_saved_model_judges_each_trip_alone(spark, work):
    stored = trips_df(spark, [trip(f"k{i}", f"2023-01-{i % 28 + 1:02d} 10:00", miles=2.0 + i % 7, fare=8.0 + i % 11)
                              for i in range(400)])
    detect.save_model(spark, marts.stage_trips(stored), work)
    new = marts.stage_trips(trips_df(spark, [trip("usual", "2023-02-03 10:00", miles=4.0, fare=12.0),
                                             trip("usual", "2023-02-03 10:00", miles=4.0, fare=12.0),
                                             trip("dear", "2023-02-03 10:00", miles=4.0, fare=2000.0)]))
    found = detect.judge_trips(spark, new, work).orderBy("unique_key").collect()
    dear, *usual = found
    assert len(usual) == 2 and usual[0] == usual[1]
    assert dear["is_anomaly"] == 1 and dear["anomaly_score"] < usual[0]["anomaly_score"]
    assert detect.judge_trips(spark, new.where("unique_key = 'dear'"), work).collect() == [dear]


def test_scores_on_a_bound_belong_to_the_bin_that_starts_there(spark):
    scores = [k / 100 for k in range(-99, 100)]
    bins = reports.score_distribution(spark.createDataFrame([(s,) for s in scores], "anomaly_score double"))
    assert sorted(map(tuple, bins.collect())) == [(s, 1) for s in scores]
