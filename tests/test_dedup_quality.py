import datetime as dt

from pyspark.sql import functions as F

from cabmetrics.operators.dedup import dedup_by_key, duplicate_count
from cabmetrics.operators.quality import (check_not_null, check_unique, null_profile,
                                          source_freshness, validate_batch, zscore_outliers)
from helpers import trip, trips_df


def keyed(spark, keys):
    return trips_df(spark, [trip(k, f"2023-02-0{i % 9 + 1} 10:00", fare=10.0 + i) for i, k in enumerate(keys)])


def test_duplicates_and_dedup_count_null_as_one_key(spark):
    df = keyed(spark, ["a", "a", "a", "b", None, None])
    r = duplicate_count(df).first()
    assert (r["batch_rows"], r["distinct_keys"], r["duplicates"]) == (6, 3, 3)
    kept = dedup_by_key(df)
    assert kept.count() == 3
    assert sorted(str(r[0]) for r in kept.select("unique_key").collect()) == ["None", "a", "b"]


def test_dedup_keeps_a_whole_input_row_deterministically(spark):
    df = keyed(spark, ["k"] * 5)
    first = dedup_by_key(df).collect()
    again = dedup_by_key(df.repartition(3)).collect()
    assert first == again and first[0] in df.collect()
    # The earliest start wins.
    assert first[0]["trip_start_timestamp"] == min(r["trip_start_timestamp"] for r in df.collect())


def test_keys_compare_exactly(spark):
    df = keyed(spark, ["Key", "key", "key ", "café", "café"])
    assert dedup_by_key(df).count() == 5


def checks(df):
    return {r["check_name"]: r["failures"] for r in validate_batch(df).collect()}


def test_validate_batch_reports_every_check(spark):
    ok = trips_df(spark, [trip("a", "2023-02-02 10:00")])
    assert checks(ok) == {"non_empty": 0, "fare_positive": 0, "miles_positive": 0, "start_not_null": 0}
    empty = ok.where(F.lit(False))
    assert checks(empty)["non_empty"] == 1
    bad = trips_df(spark, [trip("z", "2023-02-02 10:00", fare=0.0), trip("n", "2023-02-02 10:00", fare=-1.0),
                           trip("u", "2023-02-02 10:00", fare=None),
                           trip("x", "2023-02-02 10:00", fare=float("nan"), miles=float("nan"))])
    got = checks(bad)
    assert got["fare_positive"] == 4 and got["miles_positive"] == 1 and got["non_empty"] == 0
    order = [r["check_name"] for r in validate_batch(ok).orderBy("check_order").collect()]
    assert order == ["non_empty", "fare_positive", "miles_positive", "start_not_null"]


def test_null_profile_counts_nan_as_missing(spark):
    df = trips_df(spark, [trip("a", "2023-02-02 10:00", tips=None), trip("b", "2023-02-02 10:00", tips=float("nan")),
                          trip(None, "2023-02-02 10:00")])
    got = {r["column_name"]: (r["rows"], r["nulls"]) for r in null_profile(df).collect()}
    assert len(got) == 15 and got["tips"] == (3, 2) and got["unique_key"] == (3, 1) and got["fare"] == (3, 0)


def test_key_tests(spark):
    df = keyed(spark, ["a", "a", "b", None, None, ""])
    assert [(r[0], r[1]) for r in check_unique(df).collect()] == [("a", 2)]
    assert check_not_null(df).count() == 2


def test_freshness_states(spark):
    df = trips_df(spark, [trip("a", "2023-07-07 23:45")])
    def status(as_of):
        return source_freshness(df, as_of).first()
    r = status("2023-07-10 00:00:00")
    assert r["age_hours"] == 48.25 and r["status"] == "warn"
    assert status("2023-07-08 23:45:00")["status"] == "pass"
    assert status("2023-07-11 00:00:00")["status"] == "error"
    none = source_freshness(df.where(F.lit(False)), "2023-07-10 00:00:00").first()
    assert none["newest_start"] is None and none["status"] == "error"
    assert r["as_of"] == dt.datetime(2023, 7, 10)


def test_zscore_outliers_limit_is_strict(spark):
    df = spark.createDataFrame([("edge", 3.0, -3.0, None, 0.0, 0.0), ("out", 3.0001, None, -4.0, 0.0, 0.0)],
                               "unique_key string, fare_zscore double, miles_zscore double, seconds_zscore double,"
                               " speed_zscore double, fare_per_mile_zscore double")
    rows = zscore_outliers(df).collect()
    assert len(rows) == 1 and rows[0]["unique_key"] == "out"
    assert rows[0]["outlier_features"] == ["fare_zscore", "seconds_zscore"] and rows[0]["max_abs_zscore"] == 4.0
