import glob
import os
import threading
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabmetrics import session
from cabmetrics.operators import merge
from cabmetrics.operators.merge import merge_insert_only
from cabmetrics.operators.quality import ValidationError
from cabmetrics.plans import ingest
from cabmetrics.schema import TRIP_COLUMNS
from cabmetrics.sources.tables import copy_to_day_partitioned, read_day_partitioned, write_day_partitioned
from helpers import trip, trips_df


def table(spark, path):
    return sorted(tuple(r) for r in read_day_partitioned(spark, path).select("unique_key", "fare").collect())


def test_merge_is_insert_only_on_the_key(spark, work):
    target = f"{work}/raw"
    copy_to_day_partitioned(trips_df(spark, [trip("a", "2023-02-02 10:00", fare=1.0)]), target)
    batch = trips_df(spark, [trip("a", "2023-02-20 10:00", fare=2.0), trip("b", "2023-02-03 10:00", fare=2.0)])
    inserted = merge_insert_only(spark, target, batch, f"{work}/s1")
    assert [r[0] for r in inserted.select("unique_key").collect()] == ["b"]
    assert table(spark, target) == [("a", 1.0), ("b", 2.0)]
    merge_insert_only(spark, target, batch, f"{work}/s2")
    assert table(spark, target) == [("a", 1.0), ("b", 2.0)]


def test_null_key_is_inserted_every_time(spark, work):
    target = f"{work}/raw"
    row = trips_df(spark, [trip(None, "2023-02-02 10:00")])
    merge_insert_only(spark, target, row, f"{work}/s1")
    merge_insert_only(spark, target, row, f"{work}/s2")
    assert read_day_partitioned(spark, target).count() == 2


def source_rows(spark):
    rows = []
    for i in range(40):
        day = 1 + i % 28
        rows.append(trip(f"k{i}", f"2023-0{1 + i % 3}-{day:02d} 0{i % 10}:15", fare=5.0 + i))
    # Re-deliveries: a changed fare, a move into the next window, exact copies, NULL keys.
    rows += [trip("k1", "2023-02-02 00:15", fare=99.0), trip("k2", "2023-03-02 12:00", fare=7.0),
             trip("k3", "2023-03-02 12:00"), trip("k3", "2023-03-02 12:00"),
             trip(None, "2023-01-05 10:00"), trip(None, "2023-01-06 10:00"), trip(None, "2023-03-02 10:00")]
    return trips_df(spark, rows)


def stored(spark, path):
    return sorted(tuple(str(v) for v in r) for r in read_day_partitioned(spark, path).collect())


def test_backfill_equals_window_by_window_loads(spark, work):
    src = source_rows(spark)
    base = trips_df(spark, [trip("k5", "2023-01-06 05:15", fare=1.0)])
    one, seq = f"{work}/one", f"{work}/seq"
    copy_to_day_partitioned(base, one)
    copy_to_day_partitioned(base, seq)
    starts = ["2023-01-01", "2023-02-01", "2023-03-01"]
    res = ingest.load_windows(spark, src, one, starts, f"{work}/w1")
    for i, s in enumerate(starts):
        ingest.ingest_window(spark, src, seq, s, f"{work}/w2-{i}")
    assert stored(spark, one) == stored(spark, seq)
    got = read_day_partitioned(spark, one)
    keyed = got.where(F.col("unique_key").isNotNull())
    assert keyed.count() == keyed.select("unique_key").distinct().count()
    # k5 was stored before and keeps its old fare.
    assert got.where("unique_key = 'k5'").first()["fare"] == 1.0
    counts = {str(r["window_start"]): r for r in res.counts.collect()}
    assert sum(r["inserted"] for r in counts.values()) == got.count() - 1
    for r in counts.values():
        assert r["extracted"] - r["duplicates"] == r["deduplicated"] == r["inserted"] + r["skipped"]


def test_rerun_adds_only_null_key_rows(spark, work):
    src = source_rows(spark)
    target = f"{work}/raw"
    ingest.backfill(spark, src, target, f"{work}/r1", "2023-01-01", "2023-03-01")
    first = read_day_partitioned(spark, target)
    n1, keys1 = first.count(), sorted(r[0] for r in first.where("unique_key IS NOT NULL").select("unique_key").collect())
    ingest.backfill(spark, src, target, f"{work}/r2", "2023-01-01", "2023-03-01")
    second = read_day_partitioned(spark, target)
    keys2 = sorted(r[0] for r in second.where("unique_key IS NOT NULL").select("unique_key").collect())
    # NULL-key rows qualify in the January window (two rows, one kept) and in February and March (one row,
    # 2023-03-02 lies in both).
    assert keys1 == keys2 and second.count() == n1 + 3


def test_restart_after_partial_run_gives_the_same_keys(spark, work):
    src = source_rows(spark)
    full, part = f"{work}/full", f"{work}/part"
    ingest.backfill(spark, src, full, f"{work}/f", "2023-01-01", "2023-03-01")
    ingest.ingest_window(spark, src, part, "2023-01-01", f"{work}/p0")
    ingest.backfill(spark, src, part, f"{work}/p1", "2023-01-01", "2023-03-01")
    def keys(path):
        return sorted(r[0] for r in read_day_partitioned(spark, path)
                      .where("unique_key IS NOT NULL").select("unique_key").collect())
    assert keys(full) == keys(part)


def test_failed_window_stops_before_any_write(spark, work):
    src = source_rows(spark).where(~F.col("trip_start_timestamp").between("2023-02-01", "2023-03-04"))
    target = f"{work}/raw"
    copy_to_day_partitioned(trips_df(spark, [trip("old", "2022-12-30 10:00")]), target)
    with pytest.raises(ValidationError):
        ingest.load_windows(spark, src, target, ["2023-01-01", "2023-02-01", "2023-03-01"], f"{work}/x")
    assert [r[0] for r in read_day_partitioned(spark, target).select("unique_key").collect()] == ["old"]


def test_merge_is_the_same_with_broadcast_and_shuffled_joins(spark, work):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    got = []
    try:
        for i, size in enumerate(["-1", "100m"]):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
            target = f"{work}/t{i}"
            copy_to_day_partitioned(trips_df(spark, [trip("k1", "2023-01-02 10:00"), trip(None, "2023-01-02 10:00")]), target)
            batch = trips_df(spark, [trip("k1", "2023-01-03 10:00"), trip("k2", "2023-01-03 10:00"), trip(None, "2023-01-04 10:00")])
            inserted = merge_insert_only(spark, target, batch, f"{work}/s{i}")
            assert inserted.count() == 2
            got.append(stored(spark, target))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got[0] == got[1] and len(got[0]) == 4


def test_parallel_backfill_stores_each_key_once(spark, work):
    src = source_rows(spark)
    target = f"{work}/raw"
    ingest.parallel_backfill(spark, src, target, ["2023-01-01", "2023-02-01", "2023-03-01"], work)
    got = read_day_partitioned(spark, target)
    keyed = got.where("unique_key IS NOT NULL")
    assert keyed.count() == keyed.select("unique_key").distinct().count() == 40
    assert got.where("unique_key IS NULL").count() == 3
    assert set(got.columns) == set(TRIP_COLUMNS)


def test_load_takes_over_from_a_killed_writer(spark, work):
    target = f"{work}/raw"
    merge_insert_only(spark, target, trips_df(spark, [trip("a", "2023-01-02 10:00")]), f"{work}/one")
    open(f"{target}/_commit-0.lock", "w").close()  # as a killed writer leaves it
    spark.conf.set("spark.cabmetrics.lockSeconds", "1")
    try:
        for run in ("two", "three"):
            merge_insert_only(spark, target, trips_df(spark, [trip("a", "2023-01-02 10:00"), trip("b", "2023-01-02 10:00")]), f"{work}/{run}")
    finally:
        spark.conf.unset("spark.cabmetrics.lockSeconds")
    assert sorted(r["unique_key"] for r in read_day_partitioned(spark, target).collect()) == ["a", "b"]


def test_lock_of_a_live_writer_is_respected(spark, work):
    spark.conf.set("spark.cabmetrics.lockSeconds", "1")
    order = []

    def other() -> None:
        with session._lock_file(spark, work, 0.05):  # what another application does
            order.append("other")

    try:
        with session.exclusive(spark, work):
            waiting = threading.Thread(target=other)
            waiting.start()
            time.sleep(2.5)
            order.append("first")
        waiting.join(20)
    finally:
        spark.conf.unset("spark.cabmetrics.lockSeconds")
    assert order == ["first", "other"]


def test_load_shuffles_its_rows_once(spark):
    rows = ingest.tagged_batches(source_rows(spark), ["2023-01-01", "2023-02-01", "2023-03-01"])
    plan = merge.first_rows(rows, group_col="window_start")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Sort" not in plan[plan.index("Exchange "):]


def test_busy_keys_are_thinned_before_the_shuffle_with_the_same_rows(spark, monkeypatch):
    src = source_rows(spark).unionByName(trips_df(spark, [trip("k1", f"2023-0{m}-{d:02d} 10:00") for m in (1, 2, 3) for d in range(1, 28)]))
    rows = ingest.tagged_batches(src, ["2023-01-01", "2023-02-01", "2023-03-01"])
    known = src.where("unique_key = 'k7'")
    plain = merge.first_rows(rows, known, "window_start")
    monkeypatch.setattr(merge, "BUSY_ROWS", 50)
    thinned = merge.first_rows(rows, known, "window_start")
    assert "Union" in thinned._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, plain.collect())) == sorted(map(str, thinned.collect()))


def test_backfill_stages_its_batches_once_with_short_ids(spark, work):
    res = ingest.backfill(spark, source_rows(spark), f"{work}/raw", f"{work}/run", "2023-01-01", "2023-03-01")
    assert os.listdir(f"{work}/run") == ["dedup_batches"]
    staged = spark.read.parquet(f"{work}/run/dedup_batches")
    assert dict(staged.dtypes)["unique_key"] == dict(staged.dtypes)["taxi_id"] == "binary"
    assert staged.where("is_new").count() == res.inserted.count() == read_day_partitioned(spark, f"{work}/raw").count()


def test_window_counts_do_not_change_when_the_table_grows(spark, work):
    src, target = source_rows(spark), f"{work}/raw"
    counts = ingest.backfill(spark, src, target, f"{work}/r1", "2023-01-01", "2023-03-01").counts
    before = sorted(map(tuple, counts.collect()))
    ingest.backfill(spark, src, target, f"{work}/r2", "2023-01-01", "2023-03-01")
    assert sorted(map(tuple, counts.collect())) == before
    assert "Join" not in counts._jdf.queryExecution().executedPlan().toString()


def test_parallel_loads_stage_short_ids(spark, work):
    ingest.parallel_backfill(spark, source_rows(spark), f"{work}/raw", ["2023-01-01", "2023-02-01", "2023-03-01"], work)
    assert dict(spark.read.parquet(f"{work}/window-2023-02-01").dtypes)["taxi_id"] == "binary"


def test_taxi_ids_are_stored_once_per_file_not_once_per_trip(spark, work):
    ids = {"unique_key": F.sha1(F.col("id").cast("string")), "taxi_id": F.sha2((F.col("id") % 30_000).cast("string"), 512)}
    trips = spark.range(150_000).crossJoin(trips_df(spark, [trip("k", "2023-01-02 10:00")])).withColumns(ids).select(*TRIP_COLUMNS)
    merge.stage_batches(spark, trips.coalesce(1), f"{work}/staged")
    write_day_partitioned(trips, f"{work}/raw")
    for table in ("staged", "raw"):
        files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{work}/{table}/**/*.parquet", recursive=True)]
        sizes = [f.row_group(g).column(TRIP_COLUMNS.index("taxi_id")).total_compressed_size for f in files for g in range(f.num_row_groups)]
        assert sum(f.num_rows for f in files) == 150_000 and sum(sizes) < 150_000 * 64 * 0.9, (table, sizes)


def test_merge_sends_known_keys_to_the_rows_and_not_the_rows_to_the_keys(spark, work, monkeypatch):
    source_rows(spark).write.parquet(f"{work}/batch")
    batch = spark.read.parquet(f"{work}/batch")
    known = batch.where("unique_key IN ('k1', 'k2')").select("unique_key")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for keys larger than the usual limit
    try:
        sent = merge.rows_without(batch, known)
        assert "hashpartitioning" not in sent._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(merge, "BROADCAST_KEYS", 1)
        shuffled = merge.rows_without(batch, known)
        assert "hashpartitioning" in shuffled._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, sent.collect())) == sorted(map(str, shuffled.collect()))
        assert sent.count() == batch.count() - 4 and sent.where("unique_key IS NULL").count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
