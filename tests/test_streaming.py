from pyspark.sql import functions as F

from cabmetrics.plans.marts import stage_trips, trips_summary
from cabmetrics.schema import TRIP_COLUMNS, TRIP_SCHEMA
from cabmetrics.sources.tables import copy_to_day_partitioned, read_day_partitioned
from cabmetrics.streaming.ingest import read_stream, start_stream_ingest
from cabmetrics.streaming.summary import current_summary, start_stream_summary
from oracle import spark_rows


def split_into_files(spark, df, path, parts=4):
    """Write ``df`` as several files so that a stream reads several micro-batches."""
    df.withColumn("_part", F.pmod(F.xxhash64(*TRIP_COLUMNS), F.lit(parts))) \
        .repartition(parts, "_part").drop("_part").write.mode("overwrite").parquet(path)


def test_streamed_summary_equals_batch_summary(spark, data_dir, work):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/loaded_trips.parquet")
    split_into_files(spark, raw, f"{work}/raw_files")
    stream = read_stream(spark, f"{work}/raw_files", TRIP_SCHEMA, max_files_per_trigger=1)
    q = start_stream_summary(spark, stream, f"{work}/changelog", f"{work}/ck")
    q.awaitTermination()
    batches = spark.read.parquet(f"{work}/changelog").select("batch_id").distinct().count()
    assert batches >= 2
    got = current_summary(spark, f"{work}/changelog")
    want = spark_rows(trips_summary(stage_trips(raw)), 9)
    assert spark_rows(got, 9) == want
    # A restart from the checkpoint finds nothing new and keeps the same result.
    stream = read_stream(spark, f"{work}/raw_files", TRIP_SCHEMA, max_files_per_trigger=1)
    start_stream_summary(spark, stream, f"{work}/changelog", f"{work}/ck").awaitTermination()
    assert spark_rows(current_summary(spark, f"{work}/changelog"), 9) == want


def test_changelog_is_read_from_its_last_full_copy(spark, work, monkeypatch):
    from cabmetrics.streaming import summary
    from helpers import trip, trips_df

    monkeypatch.setattr(summary, "SNAPSHOT_EVERY", 2)
    rows = [trip(f"k{n}", "2023-01-02 10:00", taxi=f"t{n % 3}", company="A" if n == 0 else "B") for n in range(5)]
    for n, row in enumerate(rows):
        trips_df(spark, [row]).coalesce(1).write.mode("append").parquet(f"{work}/raw_files")
        stream = read_stream(spark, f"{work}/raw_files", TRIP_SCHEMA)
        start_stream_summary(spark, stream, f"{work}/changelog", f"{work}/ck").awaitTermination()
        got = {r["company"]: (r["total_trips"], r["unique_taxis"]) for r in current_summary(spark, f"{work}/changelog").collect()}
        assert got == ({"A": (1, 1)} if n == 0 else {"A": (1, 1), "B": (n, min(n, 3))})
    log = spark.read.parquet(f"{work}/changelog")
    assert "_taxi_set" not in log.columns
    # batches 1 and 3 hold both companies, the others only the one that changed
    assert {r["batch_id"]: r["count"] for r in log.groupBy("batch_id").count().collect()} == {0: 1, 1: 2, 2: 1, 3: 2, 4: 1}


def test_streamed_load_inserts_each_new_key_once_and_restarts(spark, data_dir, work):
    tables = f"{data_dir}/sf0.001"
    source = spark.read.parquet(f"{tables}/taxi_trips.parquet")
    split_into_files(spark, source, f"{work}/source_files", parts=3)
    target = f"{work}/raw"
    loaded = spark.read.parquet(f"{tables}/loaded_trips.parquet")
    copy_to_day_partitioned(loaded, target)
    for _ in range(2):  # the second start resumes from the checkpoint and adds nothing
        stream = read_stream(spark, f"{work}/source_files", TRIP_SCHEMA, max_files_per_trigger=1)
        start_stream_ingest(spark, stream, target, f"{work}/ck").awaitTermination()
    got = read_day_partitioned(spark, target)
    keyed = got.where("unique_key IS NOT NULL")
    assert keyed.count() == keyed.select("unique_key").distinct().count()
    qualifying = source.where(
        (F.to_date("trip_start_timestamp") >= "2023-01-01") & (F.to_date("trip_start_timestamp") <= "2023-07-01")
        & (F.col("fare") > 0) & ~F.isnan("fare") & (F.col("trip_miles") > 0) & ~F.isnan("trip_miles")
        & (F.col("trip_seconds") > 0))
    want = loaded.select("unique_key").union(qualifying.select("unique_key")).where("unique_key IS NOT NULL").distinct()
    assert keyed.select("unique_key").distinct().count() == want.count()
    added = got.exceptAll(loaded.select(*TRIP_COLUMNS))
    assert got.count() == loaded.count() + added.count()
    assert added.where("unique_key IS NOT NULL").join(loaded, "unique_key", "left_semi").count() == 0


def test_replayed_micro_batch_is_applied_once(spark, work, monkeypatch):
    import datetime as dt
    import shutil

    from cabmetrics.streaming import ingest as stream_ingest
    from helpers import trip, trips_df

    target, state = f"{work}/raw", f"{work}/state"
    batch = trips_df(spark, [trip("a", "2023-02-02 10:00"), trip(None, "2023-02-03 10:00"),
                             trip(None, "2023-02-04 10:00")])
    lo, hi = dt.date(2023, 1, 1), dt.date(2023, 7, 2)
    copy_to_day_partitioned(trips_df(spark, [trip("old", "2023-02-02 09:00")]), target)

    # A failure inside the append: the replay appends the staged rows once.
    real_append = stream_ingest.append_rows

    def lost_executor(*args):
        # A failure made up for the test: the append dies before it commits.
        raise RuntimeError("append lost")

    monkeypatch.setattr(stream_ingest, "append_rows", lost_executor)
    try:
        stream_ingest.apply_batch(spark, batch, 0, target, state, lo, hi)
    except RuntimeError:
        pass
    monkeypatch.setattr(stream_ingest, "append_rows", real_append)
    stream_ingest.apply_batch(spark, batch, 0, target, state, lo, hi)
    assert read_day_partitioned(spark, target).count() == 3

    # A crash after the append but before the commit mark: the replay only marks.
    stream_ingest.apply_batch(spark, batch, 1, target, state, lo, hi)
    n = read_day_partitioned(spark, target).count()
    shutil.rmtree(f"{state}/committed/batch=1")
    stream_ingest.apply_batch(spark, batch, 1, target, state, lo, hi)
    assert read_day_partitioned(spark, target).count() == n == 4
    # The second batch could only add its one NULL-key row; key "a" was stored by the first.


def test_batch_stored_in_part_is_completed_by_its_replay(spark, work, monkeypatch):
    import datetime as dt

    from cabmetrics.streaming import ingest as stream_ingest
    from helpers import trip, trips_df

    target, state = f"{work}/raw", f"{work}/state"
    copy_to_day_partitioned(trips_df(spark, [trip("old", "2023-02-02 09:00")]), target)
    batch = trips_df(spark, [trip("a", "2023-02-02 10:00"), trip("b", "2023-02-05 10:00"), trip(None, "2023-02-05 11:00")])
    real_append = stream_ingest.append_rows

    def half_append(rows, path, n):
        # A failure made up for the test: one of two days is written.
        real_append(rows.where("unique_key = 'a'"), path, 1)
        raise RuntimeError("executor lost")

    args = (0, target, state, dt.date(2023, 1, 1), dt.date(2023, 7, 2))
    monkeypatch.setattr(stream_ingest, "append_rows", half_append)
    try:
        stream_ingest.apply_batch(spark, batch, *args)
    except RuntimeError:
        pass
    monkeypatch.setattr(stream_ingest, "append_rows", real_append)
    stream_ingest.apply_batch(spark, batch, *args)
    keys = sorted(str(r[0]) for r in read_day_partitioned(spark, target).select("unique_key").collect())
    assert keys == ["None", "a", "b", "old"]


def test_streamed_load_stages_only_new_rows_with_short_ids(spark, work):
    from helpers import trip, trips_df

    trips_df(spark, [trip(k, "2023-01-02 10:00") for k in ("a", "b", "b")]).write.parquet(f"{work}/files")
    old = trips_df(spark, [trip("a", "2023-01-01 10:00")])
    start_stream_ingest(spark, read_stream(spark, f"{work}/files", TRIP_SCHEMA), f"{work}/raw", f"{work}/ck", stored=old).awaitTermination()
    staged = spark.read.parquet(f"{work}/ck/batches/inserted/batch=0")
    assert staged.count() == 1 and dict(staged.dtypes)["unique_key"] == "binary"
    assert [r["unique_key"] for r in read_day_partitioned(spark, f"{work}/raw").collect()] == ["b"]
