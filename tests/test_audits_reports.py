"""Reports and audits against values worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from cabmetrics.plans import audits, reports
from cabmetrics.plans.marts import stage_trips, trips_summary
from helpers import trip, trips_df


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def results(spark, found):
    return spark.createDataFrame([(dt.date(2023, 1, d), c, a) for d, c, a in found],
                                 "trip_date date, company string, is_anomaly bigint")


def test_anomaly_reports(spark):
    df = results(spark, [(1, "B", 1), (1, "A", 1), (1, "A", 0), (2, None, 1), (2, "C", 0)])
    assert rows(reports.anomalies_per_day(df), "trip_date") == [(dt.date(2023, 1, 1), 3, 2), (dt.date(2023, 1, 2), 2, 1)]
    assert rows(reports.top_anomaly_companies(df), "rank") == [(1, "A", 1), (2, "B", 1), (3, None, 1)]
    assert rows(reports.company_anomaly_rate(df, 2), "company") == [("A", 2, 1, 50.0)]


def test_weekday_hour_and_daily_summaries(spark):
    # 2 January 2023 was a Monday, the second day of the week.
    staged = stage_trips(trips_df(spark, [
        trip("a", "2023-01-02 10:00", fare=10.0, total=12.5), trip("b", "2023-01-02 12:00", fare=20.01, total=21.0, taxi="t2"),
        trip("c", "2023-01-03 10:00", fare=5.0, total=5.25), trip("d", "2023-01-08 10:45", fare=5.0, total=None), trip("e", "2023-01-09 12:59", total=1.0)]))
    summary = trips_summary(staged)
    assert rows(reports.trips_by_weekday(summary), "day_of_week") == [(1, 1), (2, 3), (3, 1)]
    assert rows(reports.revenue_by_hour(summary), "trip_hour") == [(10, 17.75), (12, 22.0)]
    day = lambda d: dt.date(2023, 1, d)
    assert rows(reports.daily_summary(staged), "trip_date") == [
        (day(2), 2, 2, 33.5, 15.01), (day(3), 1, 1, 5.25, 5.0), (day(8), 1, 1, None, 5.0), (day(9), 1, 1, 1.0, 10.0)]


def test_companies_whose_feed_stalls(spark):
    source = trips_df(spark, [trip("a", "2023-01-01 00:00", company="A"), trip("b", "2023-01-04 00:00", company="A"),
                              trip("c", "2023-01-02 12:00", company="B"), trip("d", "2023-01-01 23:00", company=None)])
    got = reports.company_freshness(source, "2023-01-05 00:00:00").select("company", "trips", "age_hours", "status")
    assert rows(got, "age_hours") == [("A", 2, 24.0, "pass"), ("B", 1, 60.0, "warn"), (None, 1, 73.0, "error")]


def test_stale_trips_are_withdrawn_or_changed(spark):
    stored = trips_df(spark, [trip("same", "2023-01-02 10:00"), trip("gone", "2023-01-02 10:00"),
                              trip("fare", "2023-01-02 10:00", fare=9.0), trip("fare", "2023-01-02 10:00", fare=9.0),
                              trip(None, "2023-01-02 10:00")])
    source = trips_df(spark, [trip("same", "2023-01-02 10:00"), trip("same", "2023-01-05 10:00"),
                              trip("fare", "2023-01-02 10:00", fare=8.0)])
    got = audits.stale_stored_trips(stored, source).select("unique_key", "status", F.array_contains("changed_columns", "fare"))
    assert rows(got, "unique_key") == [("fare", "changed", True), ("fare", "changed", True), ("gone", "withdrawn", None)]


def test_fares_are_compared_with_their_route(spark):
    staged = spark.createDataFrame([("a", 1.0, 2.0, 10.0), ("b", 1.0, 2.0, 20.0), ("c", 2.0, 1.0, 7.0), ("d", None, 1.0, 7.0)],
                                   "unique_key string, pickup_community_area double, dropoff_community_area double, fare double")
    got = audits.fare_versus_route(staged).select("unique_key", "route_trips", "route_median_fare", "fare_ratio")
    assert rows(got, "unique_key") == [("a", 2, 15.0, 10 / 15), ("b", 2, 15.0, 20 / 15), ("c", 1, 7.0, 1.0)]


def test_company_spellings_share_a_name(spark):
    names = ["Caf\u00e9 Cab", "Caf\u00e9 Cab", "cafe\u0301  cab ", "Other", None]
    got = audits.company_names(spark.createDataFrame([(n,) for n in names], "company string"))
    assert rows(got, "company") == [("Caf\u00e9 Cab", "Caf\u00e9 Cab", 2), ("Other", "Other", 1), ("cafe\u0301  cab ", "Caf\u00e9 Cab", 1)]
