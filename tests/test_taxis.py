"""Shifts, overlaps and empty runs against values worked out by hand and plain searches."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cabmetrics.operators.timeline import overlapping_pairs, overlapping_rows
from cabmetrics.operators.timeline import running_max
from cabmetrics.plans import taxis
from cabmetrics.plans.marts import stage_trips
from helpers import trip, trips_df

DAY0 = dt.datetime(2023, 1, 2)


def at(hours):
    return DAY0 + dt.timedelta(hours=hours)


def staged(spark, rows):
    return stage_trips(trips_df(spark, rows))


@pytest.fixture(scope="module")
def random_trips():
    """Dense timelines with equal starts, ends before starts, trips of many days, repeated rows and missing ids."""
    rng = random.Random(4)
    rows = []
    for i in range(400):
        start, length = rng.randrange(0, 40 * 96), rng.choice([-2, 0, 1, 1, 2, 3, 5, 40, 900])
        rows.append(trip(rng.choice([f"k{i}", f"k{i}", "twice", None]), DAY0 + dt.timedelta(minutes=15 * start),
                         end=DAY0 + dt.timedelta(minutes=15 * (start + length)), taxi=rng.choice(["a", "b", "b", "b", None]),
                         total=rng.choice([None, 1.005, 12.25]), pickup=rng.choice([1.0, 2.0, None, float("nan")]),
                         dropoff=rng.choice([1.0, 2.0, 3.0, None, float("nan")])))
    return rows + rows[:30]


def same_rows(got, want):
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def area(x):
    return None if x is None or x != x else x


def test_running_max_crosses_stretches(spark):
    rows = [("a", 0, 5), ("a", 0, 9), ("a", 25, None), ("a", 30, 3), ("b", 31, 1), ("a", -7, None)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = running_max(running_max(df, "k", "t", "v", "upto", stretch=10), "k", "t", "v", "before", inclusive=False, stretch=10)
    assert {tuple(r) for r in got.collect()} == {("a", 0, 5, 9, None), ("a", 0, 9, 9, None), ("a", 25, None, 9, 9), ("a", 30, 3, 9, 9),
                                                 ("b", 31, 1, 1, None), ("a", -7, None, None, None)}


def test_shift_ends_after_eight_hours_without_trips(spark):
    rows = [trip("a", at(0), end=at(2), total=1.0), trip("b", at(1), end=at(1.5), total=2.0),
            trip("c", at(10), end=at(9), total=None),  # exactly 8 hours after the latest end; its own end comes before its start
            trip("d", at(17.5), end=at(18), total=None), trip("e", at(0), end=at(1), taxi=None)]
    assert [tuple(r) for r in taxis.taxi_shifts(staged(spark, rows)).orderBy("shift_start").collect()] == [
        ("t1", at(0), at(2), 2, 7200.0, 3.0), ("t1", at(10), at(18), 2, 1800.0, None)]


def test_shifts_equal_a_plain_sweep(spark, random_trips):
    want = []
    for taxi in "ab":
        shift = None
        for start in sorted({r[2] for r in random_trips if r[1] == taxi}):
            rows = [r for r in random_trips if r[1] == taxi and r[2] == start]
            if shift is None or start - shift["end"] >= dt.timedelta(hours=8):
                shift = {"start": start, "end": start, "trips": 0, "busy": dt.timedelta(), "total": []}
                want.append((taxi, shift))
            end = max(start, *(r[3] for r in rows))
            shift["busy"] += max(dt.timedelta(), end - max(start, shift["end"]))
            shift["end"] = max(shift["end"], end)
            shift["trips"] += len(rows)
            shift["total"] += [r[12] for r in rows if r[12] is not None]
    got = taxis.taxi_shifts(staged(spark, random_trips)).orderBy("taxi_id", "shift_start").collect()
    assert [tuple(r)[:5] for r in got] == [(t, s["start"], s["end"], s["trips"], s["busy"].total_seconds()) for t, s in want]
    for r, (_, s) in zip(got, want):
        assert (r["revenue"] is None and not s["total"]) or abs(r["revenue"] - sum(s["total"])) < 0.006


def test_overlaps_equal_all_pairs(spark, random_trips):
    want = []
    rows = [r for r in random_trips if r[0] and r[1]]
    for i, one in enumerate(rows):
        for two in rows[i + 1:]:
            first, second = sorted((one, two), key=lambda r: (r[2], r[0]))
            shared = (min(first[3], second[3]) - second[2]).total_seconds()
            if first[1] == second[1] and first[0] != second[0] and shared > 0:
                want.append((first[1], first[0], first[2], second[0], second[2], shared))
    assert len(want) > 500
    same_rows(taxis.overlapping_trips(staged(spark, random_trips)), want)


def test_touching_trips_do_not_overlap(spark):
    rows = [trip("b", at(0), end=at(1)), trip("a", at(1), end=at(2)), trip("c", at(1.5), end=at(1.5)), trip("d", at(1), end=at(1.25))]
    assert [tuple(r) for r in taxis.overlapping_trips(staged(spark, rows)).collect()] == [("t1", "a", at(1), "d", at(1), 900.0)]


def test_empty_runs_equal_a_plain_search(spark, random_trips):
    want = []
    rows = [r for r in random_trips if r[1]]
    for r in rows:
        before = [(p[3], p[2], -(area(p[7]) or 99)) for p in rows if p[1] == r[1] and p[2] < r[2] and p[3] <= r[2]]
        found = [None] * 4
        if before:
            end, _, place = max(before)
            place = None if place == -99 else -place
            moved = None if place is None or area(r[6]) is None else place != r[6]
            found = [end, place, (r[2] - end).total_seconds(), moved]
        want.append((r[0], r[1], r[2], r[6], *found))
    same_rows(taxis.empty_runs(staged(spark, random_trips)), want)


def test_signs_of_fraud_are_counted_per_taxi(spark):
    rows = [trip("a", at(0), end=at(2)), trip("b", at(1), end=at(3)), trip("b", at(1), end=at(3)), trip("c", at(1), end=at(3)),
            trip("d", at(9), end=at(9.5), taxi="t2", fare=25.0), trip("e", at(9), taxi="t2", fare=20.0), trip("f", at(9), taxi=None, fare=90.0),
            trip(None, at(9), taxi="t3")]
    flagged = spark.createDataFrame([("t1", 1), ("t1", 0), ("t3", 1), (None, 1)], "taxi_id string, is_anomaly long")
    got = taxis.suspect_taxis(staged(spark, rows), flagged).orderBy("taxi_id")
    # the route's median fare is 10, and exactly twice that does not count
    assert [tuple(r) for r in got.collect()] == [("t1", 4, 1, 4, 0), ("t2", 2, 0, 1 + 1, 1), ("t3", 1, 1, 0, 0)]


def test_no_trips(spark):
    none = staged(spark, [trip("a", at(0), taxi=None)]).where(F.lit(False))
    assert taxis.taxi_shifts(none).count() == taxis.overlapping_trips(none).count() == taxis.empty_runs(none).count() == 0


def test_rows_in_a_pair_are_found_without_listing_pairs(spark):
    rows = spark.createDataFrame([("t", f"k{i % 37}", i * 7 * 60_000_000, (i * 7 + (i * i) % 23) * 60_000_000) for i in range(120)]
                                 + [("u", "a", 0, 10), ("u", "a", 5, 20), ("u", "b", 20, 30)], "taxi string, key string, start long, end long")
    pairs = overlapping_pairs(rows, "taxi", "key")
    sides = [pairs.select("taxi", *[F.col(f"{s}_{c}").alias(c) for c in ("key", "start", "end")]) for s in ("first", "second")]
    found = overlapping_rows(rows, "taxi", "key")
    want = sorted(map(tuple, sides[0].union(sides[1]).distinct().collect()))
    assert 0 < len(want) < 120 and sorted(map(tuple, found.collect())) == want
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") == 2 and "Join Inner" not in plan
