"""Demand, rankings, tariffs, drift and subtotals against values worked out by hand or checked by their definition."""

import datetime as dt

import numpy as np
import pytest

from cabmetrics.plans import demand, drift, fares, reports
from cabmetrics.plans.marts import stage_trips
from helpers import trip, trips_df


def staged(spark, rows):
    return stage_trips(trips_df(spark, rows))


def test_gap_is_an_hour_far_below_its_week(spark):
    # Five Mondays; the fourth has no trips at 10:00.  Area 2 has a single trip.
    rows = [trip(f"{week}-{i}", f"2023-01-{2 + 7 * week:02d} 10:15", pickup=1.0) for week in range(4) if week != 3 for i in range(2)]
    rows += [trip(f"last-{i}", "2023-01-30 10:00", pickup=1.0) for i in range(2)]
    rows += [trip("other", "2023-01-02 09:00", pickup=2.0), trip("nowhere", "2022-01-02 09:00", pickup=None), trip("nan", "2022-01-02 09:00", pickup=float("nan"))]
    got = demand.demand_gaps(staged(spark, rows)).collect()
    assert len(got) == 2 * (28 * 24 + 2)
    assert [tuple(r) for r in got if r["is_gap"]] == [(1.0, dt.datetime(2023, 1, 23, 10), 0, 2.0, 0.0, True)]


def test_flow_changed_when_it_moved_by_more_than_it_varies(spark):
    def flow(pickup, month, per_day):
        return [trip(f"{pickup}-{month}-{day}-{i}", f"2023-{month:02d}-{day + 1:02d} 10:00", pickup=pickup, dropoff=9.0)
                for day, n in enumerate(per_day) for i in range(n)]

    rows = flow(1.0, 4, [2] * 30) + flow(1.0, 5, [6] * 31)  # steady, then three times as many
    rows += flow(2.0, 4, [0, 4] * 15) + flow(2.0, 5, [0, 6] * 15)  # varies more than it grew
    rows += flow(3.0, 5, [1])  # new, but a single trip
    rows += [rows[0]] * 50 + [trip(None, "2023-04-02 10:00", pickup=1.0, dropoff=9.0), trip("june", "2023-06-01 00:00", pickup=4.0)]
    got = {r["pickup_community_area"]: r for r in demand.flow_changes(staged(spark, rows), dt.date(2023, 4, 1), dt.date(2023, 5, 1)).collect()}
    assert {a: (r["earlier_trips"], r["later_trips"], r["changed"]) for a, r in got.items()} == {
        1.0: (60, 186, True), 2.0: (60, 90, False), 3.0: (0, 1, False)}
    # steady flows vary less than chance would, so chance sets the error: 2 / 30 and 6 / 31
    assert got[1.0]["change_per_day"] == 4 and abs(got[1.0]["standard_errors"] - 4 / (2 / 30 + 6 / 31) ** 0.5) < 1e-12
    # varying ones by their own days
    error = np.var([0, 4] * 15, ddof=1) / 30 + np.var([0, 6] * 15 + [0], ddof=1) / 31
    assert abs(got[2.0]["standard_errors"] - (90 / 31 - 2) / error ** 0.5) < 1e-12


def plain_ranks(moves, steps=500):
    areas = sorted({a for pair in moves for a in pair})
    flow = np.zeros((len(areas), len(areas)))
    for a, b in moves:
        flow[areas.index(b), areas.index(a)] += 1
    out = flow.sum(axis=0)
    flow[:, out == 0] = 1
    flow /= flow.sum(axis=0)
    x = np.full(len(areas), 1 / len(areas))
    for _ in range(steps):
        x = 0.15 / len(areas) + 0.85 * flow @ x
    return dict(zip(areas, x))


@pytest.mark.parametrize("moves", [[(1.0, 2.0), (2.0, 1.0), (2.0, 3.0), (3.0, 3.0), (1.0, 4.0), (1.0, 4.0)], [(5.0, 6.0)], [(7.0, 7.0)]])
def test_area_scores_solve_their_equation(spark, work, moves):
    rows = [trip(str(i), "2023-01-02 10:00", pickup=a, dropoff=b) for i, (a, b) in enumerate(moves)] + [trip("x", "2023-01-02 10:00", dropoff=None)]
    got = {r["community_area"]: r for r in demand.area_ranking(spark, staged(spark, rows), work).collect()}
    want = plain_ranks(moves)
    assert got.keys() == want.keys() and abs(sum(r["score"] for r in got.values()) - 1) < 1e-12
    for area, r in got.items():
        assert abs(r["score"] - want[area]) < 1e-7 and r["arrivals"] == sum(b == area for _, b in moves)


def test_prices_minimise_the_loss_and_ignore_absurd_fares(spark, work):
    rng = np.random.default_rng(2)
    rows, dearer = [], []
    for i in range(300):
        miles, seconds = round(float(rng.uniform(0.5, 20)), 1), int(rng.integers(120, 4000))
        fare = float(np.round(3.25 + 2.25 * miles + 0.3 * seconds / 60 + rng.normal(0, 0.8), 2)) if i % 9 else 9000.0
        rows.append(trip(str(i), "2023-01-02 10:00", seconds=seconds, miles=miles, fare=fare, company=None))
        dearer.append(trip(str(i), "2023-01-02 10:00", seconds=seconds, miles=miles, fare=fare + 1, company="Dearer"))
    exact = [trip(str(i), "2023-01-02 10:00", seconds=60 * (1 + i % 7), miles=1.0 + i % 5, fare=5.0 + 2 * (1.0 + i % 5), company="Exact") for i in range(100)]
    same = [trip(str(i), "2023-01-02 10:00", company="Same") for i in range(120)]  # many prices fit these
    few = [trip(str(i), "2023-01-02 10:00", company="Few") for i in range(99)]
    odd = [trip("inf", "2023-01-02 10:00", fare=float("inf"), company="Few")]
    got = {r["company"]: r for r in fares.fare_model(spark, staged(spark, rows + dearer + exact + same + few + odd), work).collect()}
    assert set(got) == {None, "Dearer", "Exact", "Same"} and got[None]["trips"] == 300
    prices = np.array(got[None][2:])
    x = np.array([(1, r[5], r[4] / 60) for r in rows])
    pull = np.clip(np.array([r[8] for r in rows]) - x @ prices, -1, 1)
    assert np.abs(x.T @ pull).max() < 1e-6  # the slope of the loss is 0
    assert np.allclose(np.array(got["Dearer"][2:]) - prices, [1, 0, 0], atol=1e-6)
    assert np.allclose(got["Exact"][2:], [5, 2, 0], atol=1e-6)
    assert abs(np.array(got["Same"][2:]) @ [1, 2.0, 10] - 10.0) < 1e-6


def test_drift_is_the_largest_gap_between_shares(spark, work):
    old = [trip(str(i), "2023-01-02 10:00", fare=f) for i, f in enumerate([1.0, 2.0, 3.0, 4.0])]
    new = [trip(str(i), "2023-01-02 11:00", fare=f) for i, f in enumerate([3.0, 3.0, 9.0, 4.0] * 2)]
    got = {r["feature"]: tuple(r)[1:] for r in drift.feature_drift(spark, staged(spark, old), staged(spark, new), work).collect()}
    assert len(got) == 7 and got["fare"] == (4, 8, 0.5, 2.0)
    assert got["trip_hour"] == (4, 8, 1.0, 10.0) and got["day_of_week"] == (4, 8, 0.0, 2.0)


def test_subtotals_count_each_taxi_once(spark):
    rows = [trip("a", "2023-01-02 10:00", company=None, taxi="x", total=1.25), trip("b", "2023-02-02 10:00", company="A", taxi="x", total=2.0),
            trip("c", "2023-02-02 10:00", company="A", taxi=None, total=None)]
    got = {(r["company"], str(r["month_start"] or "all"), r["all_companies"]): tuple(r)[6:]
           for r in reports.summary_cube(staged(spark, rows)).where("all_payment_types").collect()}
    assert got == {(None, "all", True): (3, 1, 3.25), (None, "all", False): (1, 1, 1.25), ("A", "all", False): (2, 1, 2.0),
                   (None, "2023-01-01", True): (1, 1, 1.25), (None, "2023-02-01", True): (2, 1, 2.0),
                   (None, "2023-01-01", False): (1, 1, 1.25), ("A", "2023-02-01", False): (2, 1, 2.0)}


def test_taxis_of_a_period_from_daily_records(spark):
    rows = [trip(f"{day}-{i}", f"2023-01-{day:02d} 10:00", taxi=f"t{i + 300 * (day % 2)}") for day in (1, 2, 3, 12) for i in range(600)]
    rows.append(trip("none", "2023-01-20 10:00", taxi=None))
    got = {r["trip_date"].day: tuple(r)[1:] for r in reports.active_taxis(reports.daily_taxi_records(staged(spark, rows))).collect()}
    exact = {day: tuple(len({i + 300 * (d % 2) for d in (1, 2, 3, 12) if day - length < d <= day for i in range(600)}) for length in (7, 30))
             for day in range(1, 21)}
    assert got.keys() == exact.keys()
    for day, (week, month) in exact.items():
        assert abs(got[day][0] - week) <= 0.03 * week and abs(got[day][1] - month) <= 0.03 * month
