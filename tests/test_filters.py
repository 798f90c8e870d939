import datetime as dt

from cabmetrics.operators.filters import (clean_trips, extract_window, monthly_starts,
                                          positive_filter, tag_windows)
from helpers import trip, trips_df


def test_window_is_31_days_half_open(spark):
    df = trips_df(spark, [
        trip("in", "2023-03-03 23:59:59"), trip("out", "2023-03-04 00:00:00"),
        trip("first", "2023-02-01 00:00:00"), trip("before", "2023-01-31 23:59:59"),
    ])
    keys = sorted(r[0] for r in extract_window(df, "2023-02-01").select("unique_key").collect())
    assert keys == ["first", "in"]


def test_positive_filter_drops_zero_negative_null_and_nan(spark):
    df = trips_df(spark, [trip("ok", "2023-02-02 10:00"), trip("zero", "2023-02-02 10:00", fare=0.0),
                          trip("neg", "2023-02-02 10:00", fare=-1.0),
                          trip("null", "2023-02-02 10:00", fare=None),
                          trip("nan", "2023-02-02 10:00", fare=float("nan")),
                          trip("secs", "2023-02-02 10:00", seconds=0),
                          trip("miles", "2023-02-02 10:00", miles=float("nan"))])
    assert [r[0] for r in positive_filter(df).select("unique_key").collect()] == ["ok"]


def test_clean_trips_needs_both_timestamps_but_not_order(spark):
    start = dt.datetime(2023, 2, 2, 10)
    nostart = tuple(None if i == 2 else v
                                  for i, v in enumerate(trip("nostart", "2023-02-02 09:00")))
    df = trips_df(spark, [trip("noend", "2023-02-02 10:00", end=None),
                          trip("backwards", "2023-02-02 10:00", end=start - dt.timedelta(hours=1)),
                          nostart, trip("ok", "2023-02-02 11:00")])
    assert sorted(r[0] for r in clean_trips(df).select("unique_key").collect()) == ["backwards", "ok"]


def test_overlapping_windows_tag_a_row_twice(spark):
    df = trips_df(spark, [trip("c", "2023-03-02 12:00"), trip("j", "2023-07-01 08:00"),
                          trip("late", "2023-07-02 00:00")])
    got = sorted((r[0], str(r[1])) for r in tag_windows(df, monthly_starts("2023-01-01", "2023-06-01"))
                 .select("unique_key", "window_start").collect())
    assert got == [("c", "2023-02-01"), ("c", "2023-03-01"), ("j", "2023-06-01")]


def test_monthly_starts():
    assert monthly_starts("2022-11-01", "2023-02-01") == [
        dt.date(2022, 11, 1), dt.date(2022, 12, 1), dt.date(2023, 1, 1), dt.date(2023, 2, 1)]
