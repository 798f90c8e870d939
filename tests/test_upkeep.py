"""Stored tables brought up to date: only the days concerned change, and the result is that of a full run."""

import datetime as dt
import os

from cabmetrics import jobs
from cabmetrics.operators.merge import merge_insert_only
from cabmetrics.plans import audits, upkeep
from cabmetrics.plans.build import refresh_after_ingest
from cabmetrics.plans.marts import stage_trips, trips_summary
from cabmetrics.sources.tables import copy_to_day_partitioned, read_day_partitioned
from helpers import trip, trips_df


def files(path):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, names in os.walk(path)
            for f in names if f.endswith(".parquet")}


def same(one, two):
    return one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()


def test_only_days_with_new_rows_are_summed_up_again(spark, work):
    raw, table = f"{work}/raw", f"{work}/summary"
    copy_to_day_partitioned(trips_df(spark, [trip("a", "2023-01-02 10:00"), trip("b", "2023-01-03 10:00"), trip("c", "2023-01-04 10:00")]), raw)
    assert len(upkeep.refresh_summary(spark, raw, table)) == 3
    before = files(table)
    # a later trip of the second, one that staging drops on the third, and one on a new day
    late = [trip("d", "2023-01-03 11:00"), trip("e", "2023-01-04 11:00", end=None), trip("f", "2023-01-09 11:00"), trip("a", "2023-01-02 12:00")]
    merge_insert_only(spark, raw, trips_df(spark, late), f"{work}/new")
    days = upkeep.refresh_summary(spark, raw, table)
    assert days == [dt.date(2023, 1, 3), dt.date(2023, 1, 4), dt.date(2023, 1, 9)]
    got = upkeep.stored_summary(spark, table, days)
    assert same(got.drop("recomputed"), trips_summary(stage_trips(read_day_partitioned(spark, raw))))
    assert {r["trip_date"].day for r in got.where("recomputed").collect()} == {3, 4, 9}
    kept = [f for f in before if "2023-01-02" in f]
    assert kept and all(files(table)[f] == before[f] for f in kept)
    assert upkeep.refresh_summary(spark, raw, table) == []


def test_summary_job_equals_a_full_rebuild_outside_january(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    got = jobs.incremental_summary(spark, tables)
    full = jobs.trips_summary(spark, tables)
    assert same(got.where("NOT recomputed").drop("recomputed"), full.join(got.where("recomputed").select("trip_date").distinct(), "trip_date", "left_anti"))
    assert got.where("recomputed AND (trip_date < '2023-01-01' OR trip_date > '2023-01-31')").isEmpty()
    assert not got.where("recomputed").isEmpty()


def test_changed_trips_are_replaced_and_withdrawn_ones_removed(spark, work):
    stored = [trip("same", "2023-01-02 10:00"), trip("moved", "2023-01-03 10:00"), trip("twice", "2023-01-04 10:00", fare=1.0),
              trip("twice", "2023-01-05 10:00", fare=2.0), trip("gone", "2023-01-06 10:00"), trip("void", "2023-01-07 10:00"),
              trip(None, "2023-01-07 10:00"), trip("nan", "2023-01-08 10:00", tips=float("nan"))]
    source = trips_df(spark, [trip("same", "2023-01-02 10:00"), trip("same", "2023-01-09 10:00"), trip("moved", "2023-01-12 10:00"),
                              trip("twice", "2023-01-04 10:00", fare=3.0), trip("void", "2023-01-07 10:00", fare=0.0),
                              trip("new", "2023-01-07 10:00"), trip("nan", "2023-01-08 10:00", tips=float("nan"))])
    raw = f"{work}/raw"
    copy_to_day_partitioned(trips_df(spark, stored), raw)
    untouched = {f: t for f, t in files(raw).items() if "2023-01-02" in f or "2023-01-08" in f}
    assert len(upkeep.correct_stored_trips(spark, source, raw, f"{work}/run")) == 6
    got = read_day_partitioned(spark, raw)
    assert sorted((r["unique_key"] or "", r["trip_start_timestamp"].day, r["fare"]) for r in got.collect()) == [
        ("", 7, 10.0), ("moved", 12, 10.0), ("nan", 8, 10.0), ("same", 2, 10.0), ("twice", 4, 3.0), ("twice", 4, 3.0)]
    assert len(untouched) == 2 and untouched.items() <= files(raw).items()
    assert audits.stale_stored_trips(got, source).isEmpty()
    assert upkeep.correct_stored_trips(spark, source, raw, f"{work}/again") == []


def test_correction_of_the_stored_table(spark, data_dir):
    tables = f"{data_dir}/odd"
    got, source = jobs.correct_stored_trips(spark, tables), jobs.source_table(spark, tables)
    assert audits.stale_stored_trips(got, source).isEmpty()
    stored, stale = jobs.loaded_table(spark, tables), jobs.stale_stored_trips(spark, tables)
    assert stored.count() - stale.where("status = 'withdrawn'").count() >= got.count() >= stored.count() - stale.count()
    assert same(got.where("unique_key IS NULL"), stored.where("unique_key IS NULL"))


def test_summary_after_a_load_counts_old_and_new_trips(spark, work):
    raw = f"{work}/raw"
    copy_to_day_partitioned(trips_df(spark, [trip("a", "2023-02-02 10:00", total=10.0)]), raw)
    source = trips_df(spark, [trip("a", "2023-02-02 10:00", total=99.0), trip("b", "2023-02-02 10:30", total=5.5), trip("c", "2023-04-02 10:00")])
    got = refresh_after_ingest(spark, source, raw, dt.date(2023, 2, 1), f"{work}/run").collect()
    assert [(r["trip_date"].day, r["total_trips"], r["total_revenue"]) for r in got] == [(2, 2, 15.5)]


def test_correction_compares_whole_rows_after_one_shuffle_of_the_source(spark, work):
    target = f"{work}/raw"
    digest = "ab" * 20  # a made-up key in the form of a digest
    old = [trip(digest, "2023-01-02 10:00", fare=5.0), trip("gone", "2023-01-02 11:00"), trip("same", "2023-01-03 10:00", tips=None)]
    copy_to_day_partitioned(trips_df(spark, old), target)
    source = trips_df(spark, [trip(digest, "2023-01-04 10:00", fare=6.0), *[trip("same", "2023-01-03 10:00", tips=None)] * 3])
    upkeep.correct_stored_trips(spark, source, target, f"{work}/c")
    got = read_day_partitioned(spark, target).select("unique_key", "fare", "tips").collect()
    assert sorted(map(tuple, got)) == [(digest, 6.0, 1.0), ("same", 10.0, None)]
