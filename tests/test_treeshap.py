import tracemalloc

import numpy as np
import pandas as pd
import pytest

from cabmetrics.operators.iforest import compile_forest, fit_forest, path_lengths, score
from cabmetrics.operators.treeshap import build_tables, explain, importance, shap_long, shap_wide
from model_helpers import FEATURES, brute_force_shap, one_split_tree
from test_iforest import blobs


def test_one_split_tree_values():
    tables = build_tables(one_split_tree(), FEATURES)
    assert tables.base_value == pytest.approx(1.905544, abs=1e-6)
    X = np.zeros((2, 7))
    X[:, 0] = [5.0, 9.0]
    phi = explain(tables, X)
    assert phi[:, 0] == pytest.approx([0.301848, -0.905544], abs=1e-6)
    assert np.abs(phi[:, 1:]).max() == 0.0


def test_matches_brute_force_and_adds_up(spark):
    df = blobs(spark, n=400, outliers=10, seed=3)
    nodes = fit_forest(df, FEATURES, n_trees=3, max_samples=32, seed=5).toPandas()
    tables = build_tables(nodes, FEATURES)
    X = df.select(*FEATURES).limit(6).toPandas().to_numpy()
    X[0] += 8.0
    phi = explain(tables, X)
    for row in range(3):
        assert phi[row] == pytest.approx(brute_force_shap(nodes, X[row], FEATURES), abs=1e-9)
    h = path_lengths(compile_forest(nodes, FEATURES), X)
    assert tables.base_value + phi.sum(axis=1) == pytest.approx(h, abs=1e-9)


def test_distributed_values_and_importance(spark):
    df = blobs(spark, n=600, outliers=10, seed=4)
    nodes = fit_forest(df, FEATURES, n_trees=10, seed=5).toPandas()
    wide = shap_wide(df, nodes, FEATURES, keep=["k"])
    long = shap_long(wide, FEATURES, ["k"])
    assert long.count() == 600 * 7 and long.columns == ["k", "feature", "shap_value", "base_value"]
    h = {r["k"]: r["path_length"] for r in score(df, nodes, FEATURES, ["k"]).collect()}
    for r in wide.limit(50).collect():
        assert r["base_value"] + sum(r[c] for c in FEATURES) == pytest.approx(h[r["k"]], abs=1e-9)
    imp = importance(wide, FEATURES).orderBy("rank").collect()
    assert [r["rank"] for r in imp] == list(range(1, 8))
    assert all(a["importance"] >= b["importance"] for a, b in zip(imp, imp[1:]))
    assert all(r["importance"] >= 0 for r in imp)


def test_explaining_takes_little_memory_beside_the_tables():
    rng, rows = np.random.default_rng(1), []
    for tree in range(40):
        for node in range(1, 128):  # full trees of 64 leaves
            inner = node < 64
            rows.append((tree, node, node.bit_length() - 1, "abcdefg"[rng.integers(7)] if inner else None, rng.normal() if inner else None, 256 >> (node.bit_length() - 1)))
    nodes = pd.DataFrame(rows, columns=["tree_id", "node_id", "depth", "feature", "threshold", "n_samples"])
    tracemalloc.start()
    try:
        tables = build_tables(nodes, list("abcdefg"))
        explain(tables, rng.normal(size=(300, 7)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 2.5 * tables.table.nbytes
