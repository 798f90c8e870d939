import math

from pyspark.sql import functions as F

from cabmetrics.functions.scalar import packed_id, plain_id
from cabmetrics.functions import round_ratio, round_to
from cabmetrics.plans.marts import anomaly_features, stage_trips, trip_metrics
from helpers import trip, trips_df


def three_trips(spark):
    return trips_df(spark, [
        trip("a", "2023-01-01 00:00", 600, 2.0, 10.0, 2.0),
        trip("b", "2023-01-07 23:45", 1800, 10.0, 20.0, None),
        trip("c", "2023-03-02 12:00", 7, 10.0, 30.0, 0.0),
    ])


def test_calendar_parts_and_ratios(spark):
    got = {r["unique_key"]: r for r in stage_trips(three_trips(spark)).collect()}
    assert (got["a"]["trip_hour"], got["a"]["day_of_week"], got["a"]["trip_month"]) == (0, 1, 1)
    assert (got["b"]["trip_hour"], got["b"]["day_of_week"]) == (23, 7)
    assert (got["c"]["trip_hour"], got["c"]["day_of_week"]) == (12, 5)
    assert [got[k]["avg_speed_mph"] for k in "abc"] == [12.0, 20.0, 5142.86]
    assert got["a"]["tip_percentage"] == 20.0 and got["b"]["tip_percentage"] is None
    assert got["c"]["tip_percentage"] == 0.0
    assert [got[k]["fare_per_mile"] for k in "abc"] == [5.0, 2.0, 3.0]
    assert str(got["a"]["trip_date"]) == "2023-01-01"


def test_fare_zscores(spark):
    z = {r["unique_key"]: r["fare_zscore"] for r in anomaly_features(stage_trips(three_trips(spark))).collect()}
    assert z == {"a": -1.0, "b": 0.0, "c": 1.0}


def test_guards_on_zero_and_missing_inputs(spark):
    df = trips_df(spark, [
        trip("s0", "2023-01-02 10:00", 0, 2.0, 10.0, 1.0),
        trip("f0", "2023-01-02 10:00", 600, 2.0, 0.0, 1.0),
        trip("m0", "2023-01-02 10:00", 600, 0.0, 10.0, 1.0),
        trip("fnan", "2023-01-02 10:00", 600, 2.0, float("nan"), 1.0),
        trip("fnull", "2023-01-02 10:00", 600, 2.0, None, 1.0),
    ])
    got = {r["unique_key"]: r for r in trip_metrics(df).collect()}
    assert got["s0"]["avg_speed_mph"] is None
    assert got["f0"]["tip_percentage"] == 0.0
    assert got["m0"]["fare_per_mile"] is None and got["m0"]["avg_speed_mph"] is None
    assert got["fnan"]["tip_percentage"] == 0.0 and math.isnan(got["fnan"]["fare_per_mile"])
    assert got["fnull"]["tip_percentage"] == 0.0 and got["fnull"]["fare_per_mile"] is None


def test_rounding_is_on_the_double_value(spark):
    df = spark.createDataFrame([(1.005,), (0.125,), (-0.125,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round_to(F.col("x"), 2)).collect()]
    # The product is taken in double arithmetic: 1.005 * 100 is 100.49999999999999,
    # while 2.675 * 100 rounds to exactly 267.5; halves go away from zero.
    assert got == [1.0, 0.13, -0.13, 2.68]


def test_round_ratio_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame([(201, 2), (-201, 2), (199, 2), (1, 3), (5, 3), (10**17 + 1, 2)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [101, -101, 100, 0, 2, 5 * 10**16 + 1]


def test_packed_ids_come_back_unchanged_and_take_half_the_room(spark):
    # made-up ids: digests in small and capital digits, of odd length, and plain words
    ids = ["ab" * 20, "0f" * 64, "AB" * 20, "a" * 41, "x" * 40, "", "007", "NA", "é", "ab", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string").select("id", packed_id("id").alias("packed"))
    rows = df.select("id", "packed", plain_id("packed").alias("plain")).collect()
    assert [r["plain"] for r in rows] == ids
    assert [len(r["packed"]) for r in rows[:2]] == [21, 65]
    assert len({bytes(r["packed"]) for r in rows[:-1]}) == len(ids) - 1
