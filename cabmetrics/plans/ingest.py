"""Incremental loads of the raw trips table.

A load extracts 31-day windows of the source (starts may overlap), checks
each window's batch, deduplicates it by key and merges it insert-only into
the day-partitioned raw table.

Several windows run as one Spark job with the same result as running them
one after another: each row is tagged with every window that contains its
start date; the rows are deduplicated per (key, window), then, per key, the
earliest window's row is kept, which is the row a sequence of single-window
loads would have stored first.  NULL keys never match, so every window keeps
and inserts its own NULL-key row.  Both deduplications are ``row_number() ==
1`` filters that Spark runs as a group limit before and after the shuffle,
so a key repeated by a third of the rows does not land whole in one task.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.operators.dedup import dedup_by_key, duplicate_count, null_key_group, row_order
from cabmetrics.operators.filters import (WINDOW_DAYS, as_date, extract_window, monthly_starts,
                                          positive_filter, tag_windows)
from cabmetrics.operators.merge import append_rows, merge_insert_only, stage_batches
from cabmetrics.operators.quality import (ValidationError, check_aggregates, check_rows, null_profile,
                                          raise_on_failure, validate_batch, warn_duplicates)
from cabmetrics.schema import KEY, TRIP_COLUMNS
from cabmetrics.sources.csv import TEXT_SCHEMA, TIMESTAMP_FORMAT, conform_schema, read_csv, write_csv
from cabmetrics.sources.tables import ensure_day_partitioned, read_day_partitioned, with_stored
from cabmetrics.session import delete_own_path, exclusive

log = logging.getLogger("cabmetrics.ingest")

WINDOWS_2023 = monthly_starts("2023-01-01", "2023-06-01")


@dataclass
class LoadResult:
    """What a load did: its per-window audit, checks and inserted rows."""
    counts: DataFrame        # window_start, extracted, duplicates, deduplicated, inserted, skipped
    checks: list             # validation rows of every window
    inserted: DataFrame      # the staged inserted rows, with window_start
    failed: str | None       # the first failing window, if the run stopped


def windows_frame(spark: SparkSession, starts: Sequence[dt.date]) -> DataFrame:
    return spark.createDataFrame([(as_date(s),) for s in starts], "window_start date")


def tagged_batches(source: DataFrame, starts: Sequence[dt.date], days: int = WINDOW_DAYS) -> DataFrame:
    """Every window's qualifying rows, tagged with ``window_start``."""
    return tag_windows(positive_filter(source.select(*TRIP_COLUMNS)), starts, days)


def per_window_dedup(tagged: DataFrame, group_col: str = "window_start") -> DataFrame:
    """One row per (key, group), NULL key counting as one key."""
    return dedup_by_key(tagged, KEY, row_order(TRIP_COLUMNS), also_by=[group_col])


def earliest_window_rows(per_group: DataFrame, group_col: str = "window_start") -> DataFrame:
    """Per key, the row of its earliest group; NULL-key rows stay one per
    group."""
    order = [F.col(group_col).asc()] + row_order(TRIP_COLUMNS)
    return dedup_by_key(per_group, KEY, order, also_by=[null_key_group(KEY, group_col)])


def merge_in_order(spark: SparkSession, per_group: DataFrame, target_path: str,
                   work_dir: str, group_col: str = "window_start", stored: DataFrame | None = None) -> DataFrame:
    """Insert-only merge of batches taken in ``group_col`` order, as one job.

    ``per_group`` holds one row per (key, group).  Returns the inserted rows
    with their group.
    """
    return merge_insert_only(spark, target_path, earliest_window_rows(per_group, group_col),
                             f"{work_dir}/inserted", extra=(group_col,), stored=stored)


def load_windows(spark: SparkSession, source: DataFrame, target_path: str,
                 starts: Sequence[str | dt.date], work_dir: str,
                 days: int = WINDOW_DAYS, raise_errors: bool = True, stored: DataFrame | None = None) -> LoadResult:
    """Load windows in order into the day-partitioned table at ``target_path``.

    ``stored`` holds rows of earlier loads that lie elsewhere.  Their keys are not
    inserted again, and the rows are neither copied nor changed.

    Checks run for every window before anything is written; when one fails, a
    ``ValidationError`` is raised and nothing is stored.  With ``raise_errors``
    off, the windows before the failed one are loaded instead.
    """
    starts = sorted(as_date(s) for s in starts)
    tagged = tagged_batches(source, starts, days)

    # One aggregate gives every window's checks and its extracted row count.
    found = {r["window_start"]: r.asDict() for r in check_aggregates(tagged, ["window_start"]).collect()}
    checks = [row for s in starts for row in check_rows(found.get(s), s)]
    failed = next((r["window_start"] for r in checks if not r["passed"]), None)
    if failed is not None and raise_errors:
        raise_on_failure([r for r in checks if r["window_start"] == failed], f"window {failed}")
    loadable = [s for s in starts if failed is None or s < failed]

    tagged_ok = tagged.where(F.col("window_start").isin(loadable)) if failed else tagged
    ensure_day_partitioned(spark, target_path)
    with exclusive(spark, target_path):
        known = with_stored(read_day_partitioned(spark, target_path), stored)
        per_window = stage_batches(spark, tagged_ok, f"{work_dir}/dedup_batches", known, "window_start")
        inserted = per_window.where("is_new").drop("is_new")
        append_rows(inserted, target_path, inserted.count())

    kept = {r["window_start"]: r for r in per_window.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_new").alias("new")).collect()}
    audit = []
    for s in loadable:
        extracted = int((found.get(s) or {}).get("_rows", 0))
        rows, new = (kept[s]["rows"], kept[s]["new"]) if s in kept else (0, 0)
        audit.append((s, extracted, extracted - rows, rows, new, rows - new))
    counts = spark.createDataFrame(audit, "window_start date, extracted bigint, duplicates bigint, "
                                          "deduplicated bigint, inserted bigint, skipped bigint")
    warn_duplicates([{"window_start": a[0], "duplicates": a[2]} for a in audit], "window")
    for r in null_profile(per_window, ["window_start"]) \
            .orderBy("window_start", "column_name").collect():
        log.info("window %s: %s has %d NULL of %d rows", r["window_start"], r["column_name"],
                 r["nulls"], r["rows"])
    return LoadResult(counts, checks, inserted, None if failed is None else str(failed))


def ingest_window(spark: SparkSession, source: DataFrame, target_path: str,
                  start: str | dt.date, work_dir: str, days: int = WINDOW_DAYS,
                  stored: DataFrame | None = None) -> LoadResult:
    """One monthly load: extract, check, deduplicate, merge insert-only."""
    return load_windows(spark, source, target_path, [start], work_dir, days, stored=stored)


def backfill(spark: SparkSession, source: DataFrame, target_path: str, work_dir: str,
             first: str | dt.date = "2023-01-01", last: str | dt.date = "2023-06-01",
             days: int = WINDOW_DAYS, stored: DataFrame | None = None) -> LoadResult:
    """Load every monthly window from ``first`` to ``last`` in order."""
    return load_windows(spark, source, target_path, monthly_starts(first, last), work_dir, days, stored=stored)


def parallel_backfill(spark: SparkSession, source: DataFrame, target_path: str,
                      starts: Sequence[str | dt.date], work_dir: str,
                      days: int = WINDOW_DAYS, max_workers: int = 6, stored: DataFrame | None = None) -> None:
    """Run one load per window concurrently against one target.

    Extraction, checks and deduplication run in parallel Spark jobs, each
    staged in its own folder.  The merge step (anti-join against the target,
    then append) holds the target's commit lock, so each commit sees every
    earlier commit and no key is stored twice, whichever application the
    other writers run in.  Which window stores a key is the one that
    commits first.
    """
    ensure_day_partitioned(spark, target_path)

    def run(start: dt.date) -> None:
        batch = extract_window(source, start, days)
        checks = validate_batch(batch).collect()
        raise_on_failure(checks, f"window {start}")
        staged = f"{work_dir}/window-{start.isoformat()}"
        rows = stage_batches(spark, batch, staged, stored)
        merge_insert_only(spark, target_path, rows, f"{staged}-inserted", batch_is_stored=True)

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        for f in [pool.submit(run, as_date(s)) for s in starts]:
            f.result()


def ingest_window_via_csv(spark: SparkSession, source: DataFrame, target_path: str,
                          start: str | dt.date, work_dir: str, days: int = WINDOW_DAYS,
                          stored: DataFrame | None = None) -> DataFrame:
    """The monthly load with a CSV hand-off between its steps.

    Extract to CSV; read it back typed; run the fatal checks; warn on
    duplicates; deduplicate and rewrite the CSV; read it back as text and conform it
    to the schema in a staging table (replaced); merge insert-only; drop the staging table.
    Returns the target table.  An unreadable value fails the read
    (``FAILFAST``) before anything reaches the target.
    """
    handoff = f"{work_dir}/handoff_csv"
    write_csv(extract_window(source, start, days), handoff)
    batch = read_csv(spark, handoff)
    raise_on_failure(validate_batch(batch).collect(), f"window {start}")
    warn_duplicates([r.asDict() for r in duplicate_count(batch).collect()], "window")
    deduped = dedup_by_key(batch)
    for r in null_profile(deduped).collect():
        log.info("%s has %d NULL of %d rows", r["column_name"], r["nulls"], r["rows"])
    write_csv(deduped, f"{handoff}_dedup")
    staging = f"{work_dir}/staging_taxi_trips"
    typed = conform_schema(read_csv(spark, f"{handoff}_dedup", TEXT_SCHEMA), timestamp_format=TIMESTAMP_FORMAT)
    typed.write.mode("overwrite").parquet(staging)
    merge_insert_only(spark, target_path, spark.read.parquet(staging), f"{work_dir}/inserted", stored=stored)
    delete_own_path(spark, staging)
    return with_stored(read_day_partitioned(spark, target_path), stored)


__all__ = ["LoadResult", "ValidationError", "WINDOWS_2023", "backfill", "ingest_window",
           "ingest_window_via_csv", "load_windows", "parallel_backfill", "tagged_batches"]
