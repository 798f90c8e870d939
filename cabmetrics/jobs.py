"""Named jobs over a folder of trip tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``taxi_trips.parquet`` (the trip source), ``loaded_trips.parquet`` (the raw
table as earlier loads left it) and ``window_extracts.parquet`` (CSV records
of the monthly extract files), and returns a DataFrame.  Jobs that load or
rebuild tables never touch the inputs: they store new rows in a fresh folder
under the shared checkpoint folder, beside the raw table.  Only jobs that change
stored rows, or compare a table with its earlier state, copy it first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.operators.dedup import dedup_by_key, duplicate_count as _duplicate_count
from cabmetrics.operators.filters import extract_window as _extract_window
from cabmetrics.operators.quality import (check_not_null, check_unique, null_profile as _null_profile,
                                          source_freshness as _source_freshness,
                                          validate_batch as _validate_batch, warn_duplicates,
                                          zscore_outliers as _zscore_outliers)
from cabmetrics.operators.filters import clean_trips as _clean_trips
from cabmetrics.operators.setops import union_all
from cabmetrics.plans import audits, demand, drift, fares, ingest, marts, reports, taxis, upkeep
from cabmetrics.schema import TRIP_COLUMNS, TRIP_SCHEMA
from cabmetrics.session import new_run_dir, prepare, ship_package
from cabmetrics.sources.csv import read_csv, write_csv
from cabmetrics.sources.tables import (copy_to_day_partitioned, read_day_partitioned, with_stored,
                                       write_day_partitioned as _write_day_partitioned)

FEBRUARY = dt.date(2023, 2, 1)
JANUARY = dt.date(2023, 1, 1)
FRESHNESS_AS_OF = "2023-07-10 00:00:00"


# --- inputs ----------------------------------------------------------------

def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """A trips table with the declared 15 columns and types."""
    prepare(spark)
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA.fields])


def source_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(spark, f"{tables_dir}/taxi_trips.parquet")


def loaded_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(spark, f"{tables_dir}/loaded_trips.parquet")


def extract_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{tables_dir}/window_extracts.parquet") \
        .select("extract_file", F.col("line_no").cast("long"), "record")


def fresh_raw_table(spark: SparkSession, tables_dir: str, label: str) -> tuple[str, str]:
    """(work folder, raw table path) with the raw table copied in."""
    work = new_run_dir(spark, label)
    target = f"{work}/taxi_pipeline/raw_taxi_trips"
    copy_to_day_partitioned(loaded_table(spark, tables_dir), target)
    return work, target


def beside_raw_table(spark: SparkSession, tables_dir: str, label: str) -> tuple[str, str, DataFrame]:
    """(work folder, path for new rows, stored rows) of a load that leaves the
    raw table where it is and stores its rows in a table beside it."""
    work = new_run_dir(spark, label)
    return work, f"{work}/taxi_pipeline/raw_taxi_trips", loaded_table(spark, tables_dir)


def written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a fresh folder and read back, for results that
    are both logged and returned."""
    path = f"{new_run_dir(spark, label)}/{label}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.stage_trips(loaded_table(spark, tables_dir))


def summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.trips_summary(staged(spark, tables_dir))


# --- extraction, checks and loads ------------------------------------------

def extract_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _extract_window(source_table(spark, tables_dir), FEBRUARY)


def dedup_february(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_by_key(extract_window(spark, tables_dir))


def validate_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = ingest.tagged_batches(source_table(spark, tables_dir), ingest.WINDOWS_2023)
    groups = ingest.windows_frame(spark, ingest.WINDOWS_2023)
    return _validate_batch(tagged, ["window_start"], groups)


def duplicate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus rows of repeated keys per window; warns, never fails."""
    tagged = ingest.tagged_batches(source_table(spark, tables_dir), ingest.WINDOWS_2023)
    groups = ingest.windows_frame(spark, ingest.WINDOWS_2023)
    counts = written(spark, groups.join(_duplicate_count(tagged, by=["window_start"]), "window_start", "left")
                     .fillna(0, ["batch_rows", "distinct_keys", "duplicates"]), "duplicate_counts")
    warn_duplicates([r.asDict() for r in counts.collect()], "window")
    return counts


def null_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts per column of each deduplicated window batch; logged.

    Every window and column appears, an empty window with zero counts.
    """
    tagged = ingest.tagged_batches(source_table(spark, tables_dir), ingest.WINDOWS_2023)
    found = _null_profile(ingest.per_window_dedup(tagged), ["window_start"])
    grid = spark.createDataFrame([(w, c) for w in ingest.WINDOWS_2023 for c in TRIP_COLUMNS],
                                 "window_start date, column_name string")
    profile = written(spark, grid.join(found, ["window_start", "column_name"], "left")
                      .fillna(0, ["rows", "nulls"]), "null_profile")
    for r in profile.orderBy("window_start", "column_name").collect():
        ingest.log.info("window %s: %s has %d NULL of %d rows", r["window_start"], r["column_name"],
                        r["nulls"], r["rows"])
    return profile


def merge_february(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the February load inserts into the raw table."""
    work, target, stored = beside_raw_table(spark, tables_dir, "merge")
    res = ingest.ingest_window(spark, source_table(spark, tables_dir), target, FEBRUARY, work, stored=stored)
    return res.inserted.select(*TRIP_COLUMNS)


def ingest_february(spark: SparkSession, tables_dir: str) -> DataFrame:
    work, target, stored = beside_raw_table(spark, tables_dir, "ingest")
    ingest.ingest_window(spark, source_table(spark, tables_dir), target, FEBRUARY, work, stored=stored)
    return with_stored(read_day_partitioned(spark, target), stored)


def reload_january(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late January arrivals inserted by re-running the January window."""
    work, target, stored = beside_raw_table(spark, tables_dir, "reload")
    res = ingest.ingest_window(spark, source_table(spark, tables_dir), target, JANUARY, work, stored=stored)
    return res.inserted.select(*TRIP_COLUMNS)


def backfill_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    work, target, stored = beside_raw_table(spark, tables_dir, "backfill")
    ingest.backfill(spark, source_table(spark, tables_dir), target, f"{work}/run1", stored=stored)
    return with_stored(read_day_partitioned(spark, target), stored)


def backfill_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    work, target, stored = beside_raw_table(spark, tables_dir, "rerun")
    source = source_table(spark, tables_dir)
    ingest.backfill(spark, source, target, f"{work}/run1", stored=stored)
    ingest.backfill(spark, source, target, f"{work}/run2", stored=stored)
    return with_stored(read_day_partitioned(spark, target), stored)


def window_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    work, target, stored = beside_raw_table(spark, tables_dir, "counts")
    res = ingest.backfill(spark, source_table(spark, tables_dir), target, f"{work}/run1", stored=stored)
    return res.counts


def parallel_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    work, target, stored = beside_raw_table(spark, tables_dir, "parallel")
    ingest.parallel_backfill(spark, source_table(spark, tables_dir), target,
                             ingest.WINDOWS_2023, work, stored=stored)
    return with_stored(read_day_partitioned(spark, target), stored)


def write_day_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'partitioned')}/taxi_pipeline/raw_taxi_trips"
    _write_day_partitioned(loaded_table(spark, tables_dir), path, mode="errorifexists")
    return read_day_partitioned(spark, path, with_date=True)


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'csv')}/taxi_raw_csv"
    write_csv(extract_window(spark, tables_dir), path)
    return read_csv(spark, path)


def ingest_february_via_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    work, target, stored = beside_raw_table(spark, tables_dir, "csv-ingest")
    return ingest.ingest_window_via_csv(spark, source_table(spark, tables_dir), target,
                                        FEBRUARY, work, stored=stored)


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [check_unique(t(spark, tables_dir)).select(F.lit(name).alias("table_name"),
                                                       "unique_key",
                                                       F.col("occurrences").cast("long"))
             for name, t in (("taxi_trips", source_table), ("loaded_trips", loaded_table))]
    return union_all(*parts)


def check_not_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [check_not_null(t(spark, tables_dir)).select(F.lit(name).alias("table_name"),
                                                         *TRIP_COLUMNS)
             for name, t in (("taxi_trips", source_table), ("loaded_trips", loaded_table))]
    return union_all(*parts)


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _source_freshness(source_table(spark, tables_dir), FRESHNESS_AS_OF, 24.0, 72.0)


# --- models and marts ------------------------------------------------------

def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_trips(loaded_table(spark, tables_dir))


def stage_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged(spark, tables_dir)


def trip_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.trip_metrics(source_table(spark, tables_dir))


def trips_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary(spark, tables_dir)


def global_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.feature_stats(staged(spark, tables_dir))


def anomaly_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.anomaly_features(staged(spark, tables_dir))


def zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _zscore_outliers(anomaly_features(spark, tables_dir))


def build_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cabmetrics.plans.build import build_marts as _build

    return _build(spark, loaded_table(spark, tables_dir), new_run_dir(spark, "marts")).sizes


def publish_named_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging, both marts and the anomaly results under names that other sessions find."""
    from cabmetrics.plans.named import publish

    return publish(spark, f"{tables_dir}/loaded_trips.parquet", new_run_dir(spark, "named", lasting=True))


def refresh_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cabmetrics.plans.build import refresh_after_ingest as _refresh

    work, target, stored = beside_raw_table(spark, tables_dir, "refresh")
    return _refresh(spark, source_table(spark, tables_dir), target, FEBRUARY, work, stored)


def approx_unique_taxis_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_unique_taxis_daily(staged(spark, tables_dir))


def trips_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trips_by_weekday(summary(spark, tables_dir))


def revenue_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_hour(summary(spark, tables_dir))


def top_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_companies(summary(spark, tables_dir))


def payment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_distribution(summary(spark, tables_dir))


# --- anomaly detection -----------------------------------------------------

def _fitted(spark: SparkSession, tables_dir: str, label: str):
    from cabmetrics.plans import detect

    work = new_run_dir(spark, label)
    return work, detect.fit(spark, anomaly_features(spark, tables_dir), work)


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cabmetrics.plans import detect

    return detect.feature_matrix(anomaly_features(spark, tables_dir))


def iforest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fitted(spark, tables_dir, "forest")[1].nodes


def iforest_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cabmetrics.plans import detect

    work, model = _fitted(spark, tables_dir, "score")
    return detect.score(model, work)


def contamination_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cabmetrics.plans import detect

    work, model = _fitted(spark, tables_dir, "offset")
    n, offset, below = detect.contamination_offset(detect.score(model, work))
    return spark.createDataFrame([(n, offset, below)], "n_rows bigint, offset double, n_below bigint")


def flag_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cabmetrics.plans import detect

    work, model = _fitted(spark, tables_dir, "flag")
    scores = detect.score(model, work)
    _, offset, _ = detect.contamination_offset(scores)
    return detect.flag(scores, offset)


def anomaly_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cabmetrics.plans import detect

    rate = detect.anomaly_rate(flag_anomalies(spark, tables_dir))
    r = rate.first()
    detect.log.info("anomalies detected: %d of %d (%s%%)", r["flagged"], r["total"], r["pct"])
    return rate


def sample_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cabmetrics.operators.sampling import sample_exact as _sample

    return _sample(feature_matrix(spark, tables_dir), 10_000, 42)


def shap_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cabmetrics.operators import treeshap
    from cabmetrics.schema import MODEL_FEATURES

    _, model = _fitted(spark, tables_dir, "shap")
    wide = treeshap.shap_wide(model.inputs, model.nodes_local, MODEL_FEATURES, keep=["unique_key"])
    return treeshap.shap_long(wide, MODEL_FEATURES, ["unique_key"])


def shap_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cabmetrics.plans import detect

    _, model = _fitted(spark, tables_dir, "importance")
    imp = detect.shap_importance(model, sample=10_000, seed=42)
    for r in imp.orderBy("rank").collect():
        detect.log.info("feature importance (SHAP) %d %s: %.4f", r["rank"], r["feature"],
                        r["importance"])
    return imp


def shap_importance_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cabmetrics.plans import detect

    _, model = _fitted(spark, tables_dir, "importance-full")
    return detect.shap_importance(model, sample=None)


def detect_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cabmetrics.plans import detect

    work = new_run_dir(spark, "detect")
    return detect.detect_anomalies(spark, anomaly_features(spark, tables_dir), work).results


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the six 2023 windows, rebuild both marts, detect anomalies."""
    from cabmetrics.plans import detect
    from cabmetrics.plans.build import build_marts as _build

    work, target, stored = beside_raw_table(spark, tables_dir, "refresh-all")
    ingest.backfill(spark, source_table(spark, tables_dir), target, f"{work}/backfill", stored=stored)
    built = _build(spark, with_stored(read_day_partitioned(spark, target), stored), f"{work}/marts")
    return detect.detect_anomalies(spark, built.features, f"{work}/detect", mart_is_stored=True).results


def score_source_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source's trips, judged by a model saved from the stored trips."""
    from cabmetrics.plans import detect

    model = new_run_dir(spark, "saved-model")
    detect.save_model(spark, staged(spark, tables_dir), model)
    return detect.judge_trips(spark, marts.stage_trips(source_table(spark, tables_dir)), model)


def anomaly_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results table of the detection, without the importance log."""
    from cabmetrics.plans import detect

    work = new_run_dir(spark, "results")
    return detect.detect_anomalies(spark, anomaly_features(spark, tables_dir), work,
                                   explain=False).results


def anomalies_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.anomalies_per_day(anomaly_results(spark, tables_dir))


def top_anomaly_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_anomaly_companies(anomaly_results(spark, tables_dir))


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.score_distribution(anomaly_results(spark, tables_dir))


def company_anomaly_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.company_anomaly_rate(anomaly_results(spark, tables_dir))


# --- audits of the stored trips ---------------------------------------------

def stale_stored_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.stale_stored_trips(loaded_table(spark, tables_dir), source_table(spark, tables_dir))


def fare_versus_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.fare_versus_route(staged(spark, tables_dir))


def company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    return audits.company_names(staged(spark, tables_dir))


# --- upkeep of stored tables ------------------------------------------------

def incremental_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hourly summary after late January trips arrived, only their days computed anew."""
    work, target = fresh_raw_table(spark, tables_dir, "incremental")
    table = f"{work}/trips_summary"
    upkeep.refresh_summary(spark, target, table)
    ingest.ingest_window(spark, source_table(spark, tables_dir), target, JANUARY, work)
    return upkeep.stored_summary(spark, table, upkeep.refresh_summary(spark, target, table))


def correct_stored_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table after changed trips were replaced and withdrawn ones removed."""
    work, target = fresh_raw_table(spark, tables_dir, "correct")
    upkeep.correct_stored_trips(spark, source_table(spark, tables_dir), target, work)
    return read_day_partitioned(spark, target)


# --- taxis, areas and fares -------------------------------------------------

def taxi_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxis.taxi_shifts(staged(spark, tables_dir))


def overlapping_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxis.overlapping_trips(staged(spark, tables_dir))


def empty_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxis.empty_runs(staged(spark, tables_dir))


def suspect_taxis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalous, overlapping and overpriced trips per taxi."""
    from cabmetrics.plans import detect

    flagged = detect.flagged_rows(spark, anomaly_features(spark, tables_dir), new_run_dir(spark, "suspects"), ("taxi_id",))
    return taxis.suspect_taxis(staged(spark, tables_dir), flagged)


def demand_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.demand_gaps(staged(spark, tables_dir))


def flow_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows between areas in the source's trips of May 2023 against those of April."""
    return demand.flow_changes(marts.stage_trips(source_table(spark, tables_dir)), dt.date(2023, 4, 1), dt.date(2023, 5, 1))


def area_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.area_ranking(spark, staged(spark, tables_dir), new_run_dir(spark, "areas"))


def fare_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.fare_model(spark, staged(spark, tables_dir), new_run_dir(spark, "fare-model"))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the source's trips have moved from the stored ones."""
    return drift.feature_drift(spark, staged(spark, tables_dir), marts.stage_trips(source_table(spark, tables_dir)),
                               new_run_dir(spark, "drift"))


def summary_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.summary_cube(staged(spark, tables_dir))


def taxi_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active taxis over the last 7 and 30 days, told from the stored records of single days."""
    return reports.active_taxis(written(spark, reports.daily_taxi_records(staged(spark, tables_dir)), "daily_taxi_records"))


# --- extract files ---------------------------------------------------------

def parse_extract_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the extract files; unreadable records are written to a
    quarantine table with file, line and reason."""
    from cabmetrics.sources.extracts import parse_extract_records as _parse

    parsed = _parse(extract_records(spark, tables_dir), new_run_dir(spark, "parsed-extracts"))
    path = f"{new_run_dir(spark, 'quarantine')}/extract_quarantine"
    parsed.quarantine.write.parquet(path)
    n = spark.read.parquet(path).count()
    if n:
        ingest.log.warning("%d extract records quarantined in %s", n, path)
    return parsed.rows


def extract_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cabmetrics.sources.extracts import parse_extract_records as _parse

    return _parse(extract_records(spark, tables_dir)).quarantine


def validate_extract_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file checks; failing files are reported with their counts."""
    from cabmetrics.plans.extract_load import report_failing_files
    from cabmetrics.plans.extract_load import validate_extract_files as _validate
    from cabmetrics.sources.extracts import parse_extract_records as _parse

    records = extract_records(spark, tables_dir)
    parsed = _parse(records, new_run_dir(spark, "parsed-extracts"))
    report = written(spark, _validate(records, parsed), "extract_file_checks")
    report_failing_files(report)
    return report


def load_extract_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cabmetrics.plans.extract_load import load_extract_files as _load

    work, target, stored = beside_raw_table(spark, tables_dir, "extracts")
    return _load(spark, extract_records(spark, tables_dir), target, work, stored)


# --- streaming -------------------------------------------------------------

def stream_ingest_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table after the trip source, read as a stream, is loaded."""
    from cabmetrics.streaming.ingest import read_stream, start_stream_ingest

    work, target, stored = beside_raw_table(spark, tables_dir, "stream-ingest")
    query = start_stream_ingest(spark, read_stream(spark, f"{tables_dir}/taxi_trips.parquet"),
                                target, f"{work}/checkpoint", stored=stored)
    query.awaitTermination()
    return with_stored(read_day_partitioned(spark, target), stored)


def stream_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary maintained by streaming the raw table."""
    from cabmetrics.streaming.ingest import read_stream
    from cabmetrics.streaming.summary import current_summary, start_stream_summary

    work = new_run_dir(spark, "stream-summary")
    query = start_stream_summary(spark, read_stream(spark, f"{tables_dir}/loaded_trips.parquet"),
                                 f"{work}/changelog", f"{work}/checkpoint")
    query.awaitTermination()
    return current_summary(spark, f"{work}/changelog")


# --- further dashboard and monitoring jobs ---------------------------------

def anomaly_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flagged trip and feature: SHAP value, base value and anomaly score."""
    from cabmetrics.plans import detect

    work, model = _fitted(spark, tables_dir, "explain-flagged")
    return detect.explain_flagged(model, work)


def company_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.company_freshness(source_table(spark, tables_dir), FRESHNESS_AS_OF)


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_summary(staged(spark, tables_dir))


def hourly_anomaly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged share of trips per hour of day and day of week."""
    from cabmetrics.plans import detect

    work, model = _fitted(spark, tables_dir, "profile")
    return detect.anomaly_profile(model, work)
