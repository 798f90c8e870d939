"""Hand-built forests and a brute-force Shapley reference."""

import itertools
import math

import numpy as np
import pandas as pd

from cabmetrics.operators.iforest import average_path

FEATURES = [f"x{i}" for i in range(7)]


def one_split_tree() -> pd.DataFrame:
    """psi = 4: the root splits on x0 <= 5 into leaves of 3 and 1 samples."""
    return pd.DataFrame({
        "tree_id": [0, 0, 0], "node_id": [1, 2, 3], "depth": [0, 1, 1],
        "feature": ["x0", None, None], "threshold": [5.0, None, None], "n_samples": [4, 3, 1]})


def expected_h(nodes: pd.DataFrame, x, known: set, features) -> float:
    """Worth of a coalition in one tree: follow known features, average the rest."""
    by_id = {int(r.node_id): r for r in nodes.itertuples(index=False)}
    fidx = {c: i for i, c in enumerate(features)}

    def walk(nid):
        n = by_id[nid]
        if not isinstance(n.feature, str):
            return n.depth + float(average_path([n.n_samples])[0])
        f = fidx[n.feature]
        left, right = by_id[2 * nid], by_id[2 * nid + 1]
        if f in known:
            return walk(2 * nid if x[f] <= n.threshold else 2 * nid + 1)
        return (left.n_samples * walk(2 * nid) + right.n_samples * walk(2 * nid + 1)) / n.n_samples

    return walk(1)


def brute_force_shap(nodes: pd.DataFrame, x, features) -> np.ndarray:
    m = len(features)
    trees = [t for _, t in nodes.groupby("tree_id")]
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for size in range(m):
            w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
            for s in itertools.combinations(others, size):
                s = set(s)
                gain = sum(expected_h(t, x, s | {i}, features) - expected_h(t, x, s, features) for t in trees)
                phi[i] += w * gain / len(trees)
    return phi
