import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmetrics.operators.iforest import (average_path, compile_forest, fit_forest, max_depth_for,
                                          path_lengths, raw_scores, score)
from model_helpers import FEATURES, one_split_tree


def test_average_path_constants():
    assert average_path([0, 1, 2]).tolist() == [0.0, 0.0, 1.0]
    assert average_path([256])[0] == pytest.approx(10.244771, abs=1e-6)
    assert average_path([3])[0] == pytest.approx(1.207392, abs=1e-6)
    assert max_depth_for(256) == 8 and max_depth_for(1) == 1 and max_depth_for(300) == 9


def test_hand_built_tree_scores(spark):
    forest = compile_forest(one_split_tree(), FEATURES)
    X = np.zeros((2, 7))
    X[:, 0] = [5.0, 9.0]
    h = path_lengths(forest, X)
    assert h == pytest.approx([2.207392, 1.0], abs=1e-6)
    assert raw_scores(forest, h) == pytest.approx([-0.437660, -0.687744], abs=1e-6)
    df = spark.createDataFrame([("a", 5.0), ("b", 9.0)], "k string, x0 double")
    for c in FEATURES[1:]:
        df = df.withColumn(c, F.lit(0.0))
    got = {r["k"]: r["raw_score"] for r in score(df, one_split_tree(), FEATURES, ["k"]).collect()}
    assert got["a"] == pytest.approx(-0.437660, abs=1e-6) and got["b"] == pytest.approx(-0.687744, abs=1e-6)


def blobs(spark, n=3000, outliers=30, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 1, size=(n, 7))
    x[:outliers] += 8.0
    rows = [(f"r{i}", *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "k string, " + ", ".join(f"{c} double" for c in FEATURES))


def test_fit_builds_a_valid_node_table(spark):
    df = blobs(spark)
    nodes = fit_forest(df, FEATURES, n_trees=20, max_samples=256, seed=42).toPandas()
    assert sorted(nodes["tree_id"].unique()) == list(range(20))
    roots = nodes[nodes.node_id == 1]
    assert (roots.n_samples == 256).all() and nodes.depth.max() <= 8
    by = {(r.tree_id, r.node_id): r for r in nodes.itertuples()}
    for r in nodes.itertuples():
        if isinstance(r.feature, str):
            left, right = by[(r.tree_id, 2 * r.node_id)], by[(r.tree_id, 2 * r.node_id + 1)]
            assert left.n_samples + right.n_samples == r.n_samples and left.depth == r.depth + 1
        else:
            assert math.isnan(r.threshold) or r.threshold is None
            assert (r.tree_id, 2 * r.node_id) not in by


def test_fit_does_not_depend_on_partitioning(spark):
    df = blobs(spark, n=800)
    a = fit_forest(df, FEATURES, n_trees=5, seed=1).toPandas().sort_values(["tree_id", "node_id"])
    b = fit_forest(df.repartition(7), FEATURES, n_trees=5, seed=1).toPandas().sort_values(["tree_id", "node_id"])
    assert a.reset_index(drop=True).equals(b.reset_index(drop=True))


def test_planted_outliers_score_lower(spark):
    df = blobs(spark)
    nodes = fit_forest(df, FEATURES, n_trees=50, seed=42).toPandas()
    scored = score(df, nodes, FEATURES, ["k"]).withColumn("out", F.regexp_extract("k", r"\d+", 0).cast("int") < 30)
    means = {r["out"]: r["m"] for r in scored.groupBy("out").agg(F.avg("raw_score").alias("m")).collect()}
    assert means[True] < means[False] - 0.1


def test_degenerate_inputs(spark):
    df = spark.createDataFrame([(1.0,) * 7] * 5, ", ".join(f"{c} double" for c in FEATURES))
    nodes = fit_forest(df, FEATURES, n_trees=3).toPandas()
    assert (nodes.node_id == 1).all() and nodes.feature.isna().all()
    one = spark.createDataFrame([(1.0,) * 7], ", ".join(f"{c} double" for c in FEATURES))
    forest = compile_forest(fit_forest(one, FEATURES, n_trees=2).toPandas(), FEATURES)
    assert raw_scores(forest, path_lengths(forest, np.ones((1, 7)))).tolist() == [-0.5]
    with pytest.raises(ValueError):
        fit_forest(one.where(F.lit(False)), FEATURES)


def test_common_rows_are_drawn_in_proportion(spark):
    # A third of the rows share their features; each tree should hold about a third of them.
    rare = spark.range(4000).select(*[F.rand(i).alias(c) for i, c in enumerate(FEATURES)])
    same = spark.range(2000).select(*[F.lit(0.5).alias(c) for c in FEATURES])
    far = spark.range(20).select(*[(F.lit(50.0) + F.rand(i)).alias(c) for i, c in enumerate(FEATURES)])
    df = rare.unionByName(same).unionByName(far)
    nodes = fit_forest(df, FEATURES, n_trees=40, seed=42).toPandas()
    leaves = nodes[nodes["feature"].isna()].groupby("tree_id")["n_samples"].max()
    assert 60 < leaves.mean() < 110  # 256 / 3 is about 85
    scores = score(same.limit(1).unionByName(far.limit(1)), nodes, FEATURES, []).toPandas()["raw_score"]
    assert scores[0] > scores[1]
