"""Anomaly detection over the feature mart.

The model input is staged once (it feeds the fit, the scores and the SHAP
sample); the node table is saved so scoring can reuse it; scores are
written once, and the contamination offset is their exact 5th percentile,
found by bucket refinement rather than by collecting every score.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.functions import round_ratio
from cabmetrics.operators import iforest, treeshap
from cabmetrics.operators.sampling import exact_percentile, sample_exact
from cabmetrics.plans import marts
from cabmetrics.schema import KEY, MODEL_FEATURES, RESULT_COLUMNS
from cabmetrics.sources.tables import overwrite_table, pack_ids, unpack_ids

log = logging.getLogger("cabmetrics.detect")

# Mart columns copied into the results next to the two model columns.
CARRIED = [c for c in RESULT_COLUMNS if c not in ("anomaly_score", "is_anomaly")]


def model_rows(features_mart: DataFrame) -> DataFrame:
    """Mart rows the model uses: fare and speed z-scores both present."""
    return features_mart.where(F.col("fare_zscore").isNotNull() & F.col("speed_zscore").isNotNull())


def feature_matrix(features_mart: DataFrame, carry: tuple[str, ...] = (KEY,)) -> DataFrame:
    """``carry`` columns and the seven model inputs as doubles, NULL and NaN
    set to 0."""
    rows = model_rows(features_mart)
    return rows.select(*carry, *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES]) \
        .na.fill(0.0, MODEL_FEATURES)


@dataclass
class Model:
    nodes: DataFrame          # the saved node table
    nodes_local: pd.DataFrame  # the same, collected (bounded by the parameters)
    inputs: DataFrame         # staged model rows with carried columns
    rows: int


def fit(spark: SparkSession, features_mart: DataFrame, work_dir: str, n_trees: int = 100,
        max_samples: int = 256, seed: int = 42, carry: tuple[str, ...] = (KEY,),
        mart_is_stored: bool = False) -> Model:
    """Fit the forest and save its node table.

    The model input is read several times, so it is written first, unless
    ``mart_is_stored`` says that the mart is a table already."""
    inputs = feature_matrix(features_mart, carry)
    if not mart_is_stored:
        inputs_path = f"{work_dir}/model_input"
        inputs.write.mode("overwrite").parquet(inputs_path)
        inputs = spark.read.parquet(inputs_path)
    n = inputs.count()
    nodes_path = f"{work_dir}/forest_nodes"
    iforest.fit_forest(inputs, MODEL_FEATURES, n_trees, max_samples, seed, rows=n) \
        .write.mode("overwrite").parquet(nodes_path)
    nodes = spark.read.parquet(nodes_path)
    return Model(nodes, nodes.toPandas(), inputs, n)


def score(model: Model, work_dir: str, keep: tuple[str, ...] = (KEY,), rows: DataFrame | None = None) -> DataFrame:
    """Path length and raw score of every model row, written once.

    ``rows`` is a feature matrix with more columns than the model's input holds."""
    path = f"{work_dir}/scores"
    pack_ids(iforest.score(model.inputs if rows is None else rows, model.nodes_local, MODEL_FEATURES, keep)) \
        .write.mode("overwrite").parquet(path)
    return unpack_ids(model.inputs.sparkSession.read.parquet(path))


def contamination_offset(scores: DataFrame, contamination: float = 0.05) -> tuple[int, float, int]:
    """(rows, offset, rows strictly below the offset)."""
    n, offset = exact_percentile(scores, "raw_score", contamination)
    if n == 0:
        raise ValueError("no scored rows")
    below = scores.where(F.col("raw_score") < F.lit(offset)).count()
    return n, offset, below


def flag(scores: DataFrame, offset: float, keep: tuple[str, ...] = (KEY,)) -> DataFrame:
    """``anomaly_score = raw_score - offset``; ``is_anomaly`` is 1 below 0."""
    anomaly = F.col("raw_score") - F.lit(offset)
    return scores.select(*keep, "raw_score", anomaly.alias("anomaly_score"),
                         (anomaly < 0).cast("long").alias("is_anomaly"))


def anomaly_rate(flags: DataFrame) -> DataFrame:
    """Scored rows, flagged rows and the flagged percent to two places."""
    agg = flags.agg(F.count(F.lit(1)).cast("long").alias("total"),
                    F.coalesce(F.sum("is_anomaly"), F.lit(0)).cast("long").alias("flagged"))
    pct = F.when(F.col("total") > 0,
                 round_ratio(F.col("flagged") * 10000, F.col("total")) / F.lit(100.0))
    return agg.select("total", "flagged", pct.alias("pct"))


def shap_importance(model: Model, rows: DataFrame | None = None, sample: int | None = 10_000,
                    seed: int = 42) -> DataFrame:
    """Ranked mean |SHAP| per feature over a seeded sample (or all rows
    when ``sample`` is None)."""
    rows = model.inputs.select(KEY, *MODEL_FEATURES) if rows is None else rows
    if sample is not None:
        # The sample leaves its top-k step as one partition; spread it again
        # so the attributions run on every core.
        spread = rows.sparkSession.sparkContext.defaultParallelism
        rows = sample_exact(rows, sample, seed, rows=model.rows).repartition(spread, KEY)
    wide = treeshap.shap_wide(rows, model.nodes_local, MODEL_FEATURES)
    return treeshap.importance(wide, MODEL_FEATURES)


@dataclass
class Detection:
    model: Model
    offset: float
    n_below: int
    results: DataFrame
    rate: DataFrame
    importance: DataFrame


def detect_anomalies(spark: SparkSession, features_mart: DataFrame, work_dir: str,
                     n_trees: int = 100, max_samples: int = 256, seed: int = 42,
                     contamination: float = 0.05, shap_sample: int = 10_000,
                     explain: bool = True, mart_is_stored: bool = False) -> Detection:
    """Fit, score and label every model row; replace the results table; log
    the flagged count and rate and the feature importances."""
    model = fit(spark, features_mart, work_dir, n_trees, max_samples, seed, mart_is_stored=mart_is_stored)
    scores = score(model, work_dir, tuple(CARRIED), feature_matrix(features_mart, tuple(CARRIED)))
    n, offset, below = contamination_offset(scores, contamination)
    labelled = flag(scores, offset, keep=tuple(CARRIED))
    results = overwrite_table(labelled.select(*RESULT_COLUMNS), f"{work_dir}/anomaly_results")
    rate = anomaly_rate(results)
    r = rate.first()
    log.info("anomalies detected: %d of %d (%.2f%%)", r["flagged"], r["total"], r["pct"] or 0.0)
    imp = shap_importance(model, sample=shap_sample, seed=seed) if explain else None
    if imp is not None:
        for row in imp.orderBy("rank").collect():
            log.info("feature importance (SHAP) %d %s: %.4f", row["rank"], row["feature"],
                     row["importance"])
    return Detection(model, offset, below, results, rate, imp)


def flagged_rows(spark: SparkSession, features_mart: DataFrame, work_dir: str, keep: tuple[str, ...],
                 contamination: float = 0.05) -> DataFrame:
    """The given mart columns of every scored trip with its label, without the results table."""
    scores = score(fit(spark, features_mart, work_dir), work_dir, keep, feature_matrix(features_mart, keep))
    return flag(scores, contamination_offset(scores, contamination)[1], keep=keep)


def save_model(spark: SparkSession, staged: DataFrame, model_dir: str,
               contamination: float = 0.05) -> None:
    """Fit the detection on ``staged`` trips and keep all that judging needs in
    ``model_dir``: the forest (``forest_nodes``) and, in one row
    (``limits``), the feature statistics and the score offset."""
    stats_path = f"{model_dir}/feature_stats"
    marts.feature_stats(staged).write.mode("overwrite").parquet(stats_path)
    stats = spark.read.parquet(stats_path)
    model = fit(spark, marts.anomaly_features(staged, stats), model_dir)
    _, offset, _ = contamination_offset(score(model, model_dir), contamination)
    stats.withColumn("score_offset", F.lit(offset)).write.mode("overwrite").parquet(f"{model_dir}/limits")


def judge_trips(spark: SparkSession, staged: DataFrame, model_dir: str) -> DataFrame:
    """Score and label ``staged`` trips by a model that ``save_model`` kept.

    Nothing is refitted, so a trip's score does not depend on the other trips.
    Trips without a fare or speed z-score are left out."""
    limits = spark.read.parquet(f"{model_dir}/limits")
    nodes = spark.read.parquet(f"{model_dir}/forest_nodes").toPandas()
    features = marts.anomaly_features(staged, limits.drop("score_offset"))
    scores = iforest.score(feature_matrix(features, tuple(CARRIED)), nodes, MODEL_FEATURES, CARRIED)
    return flag(scores, limits.first()["score_offset"], keep=tuple(CARRIED)).select(*RESULT_COLUMNS)


def explain_flagged(model: Model, work_dir: str, contamination: float = 0.05) -> DataFrame:
    """SHAP attributions of the flagged trips only: one row per flagged
    trip and feature, with its anomaly score.  Scoring keeps the features,
    so only the flagged 5% reach the (costlier) explanation step."""
    keep = (KEY, *MODEL_FEATURES)
    path = f"{work_dir}/scores_with_features"
    iforest.score(model.inputs, model.nodes_local, MODEL_FEATURES, keep) \
        .write.mode("overwrite").parquet(path)
    scores = model.inputs.sparkSession.read.parquet(path)
    _, offset, _ = contamination_offset(scores, contamination)
    flagged = flag(scores, offset, keep=keep).where(F.col("is_anomaly") == 1)
    wide = treeshap.shap_wide(flagged, model.nodes_local, MODEL_FEATURES,
                              keep=[KEY, "anomaly_score"])
    return treeshap.shap_long(wide, MODEL_FEATURES, [KEY, "anomaly_score"])


def anomaly_profile(model: Model, work_dir: str, contamination: float = 0.05) -> DataFrame:
    """Scored and flagged trips, and the flagged percent, per UTC hour of day
    and day of week: when unusual trips cluster."""
    keep = (KEY, "trip_hour", "day_of_week")
    path = f"{work_dir}/scores_by_time"
    iforest.score(model.inputs, model.nodes_local, MODEL_FEATURES, keep) \
        .write.mode("overwrite").parquet(path)
    scores = model.inputs.sparkSession.read.parquet(path)
    _, offset, _ = contamination_offset(scores, contamination)
    flags = flag(scores, offset, keep=keep)
    per = flags.groupBy(F.col("trip_hour").cast("long").alias("trip_hour"),
                        F.col("day_of_week").cast("long").alias("day_of_week")) \
        .agg(F.count(F.lit(1)).cast("long").alias("trips"),
             F.sum("is_anomaly").cast("long").alias("anomalies"))
    return per.withColumn("anomaly_pct",
                          round_ratio(F.col("anomalies") * 10000, F.col("trips")) / F.lit(100.0))
