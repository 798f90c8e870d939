"""Path-dependent TreeSHAP for the isolation forest (Lundberg et al., 2020).

The explained value is a row's path length ``h``.  In one tree, the worth of
a feature set ``S`` for a row is the expected ``h`` when the row follows the
splits on features in ``S`` and, at splits on other features, both branches
count in proportion to their training samples.  That expectation is a sum
over leaves of ``h_leaf * prod_{j in S} o_j * prod_{j not in S} z_j``, where
for the leaf's path ``o_j`` is 1 when the row meets every condition on
feature ``j`` (it lies in the leaf's interval on ``j``) and ``z_j`` is the
product of the child/parent sample ratios of the edges on ``j``.

Each leaf is therefore a product game whose Shapley values depend on the row
only through the bits ``o_j`` of the features on its path (at most seven
here).  For player ``i``::

    phi_i = h (a_i - b_i) sum_s s! (d - 1 - s)! / d! * e_s

with ``a_j = o_j``, ``b_j = z_j`` and ``e_s`` the coefficient of ``t^s`` in
``prod_{j != i} (b_j + a_j t)``.  We tabulate ``phi`` for every bit pattern of
every leaf once per worker, then explain a batch of rows by computing each
row's pattern per leaf (a walk down all trees at once) and summing table
entries.  Summing
over trees and dividing by their number gives the forest's attributions;
the base value is the expected ``h`` with no feature known, and base plus
attributions equals the row's mean path length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmetrics.operators.iforest import average_path
from cabmetrics.session import ship_package

LEAVES_AT_ONCE = 256  # tabulated together; all at once would take many times the table's memory


@dataclass
class LeafTables:
    """Everything a worker needs to explain rows with one forest."""
    levels: list          # per depth: (node index, parent index, parent feature, threshold, is left)
    n_nodes: int
    leaf_index: np.ndarray  # [L] node index of each leaf
    table: np.ndarray     # [L * 2**F, F]: row ``leaf * 2**F + mask`` holds the attributions
    base_value: float
    n_trees: int


def _leaves(nodes: pd.DataFrame, n_features: int, feature_cols: list) -> list[dict]:
    """Walk each tree and describe every leaf by its path."""
    fidx = {c: i for i, c in enumerate(feature_cols)}
    out = []
    for tree_id, tree in nodes.groupby("tree_id"):
        by_id = {int(r.node_id): r for r in tree.itertuples(index=False)}
        root_n = float(by_id[1].n_samples)
        stack = [(1, np.zeros(n_features, dtype=bool), np.ones(n_features))]
        while stack:
            nid, on_path, z = stack.pop()
            node = by_id[nid]
            if not isinstance(node.feature, str):
                h = float(node.depth) + float(average_path([node.n_samples])[0])
                out.append({"tree": int(tree_id), "node": nid, "z": z, "h": h,
                            "weight": float(node.n_samples) / root_n, "on_path": on_path})
                continue
            f = fidx[node.feature]
            for child in (2 * nid, 2 * nid + 1):
                cz, cp = z.copy(), on_path.copy()
                cz[f] *= float(by_id[child].n_samples) / float(node.n_samples)
                cp[f] = True
                stack.append((child, cp, cz))
    return out


def _pattern_table(d: int, z: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Shapley values of the leaf games for every bit pattern.

    ``z`` is ``[L, d]`` (ratios of the path features of L leaves with the
    same ``d``), ``h`` is ``[L]``.  Returns ``[L, 2**d, d]``.
    """
    patterns = 2 ** d
    a = ((np.arange(patterns)[:, None] >> np.arange(d)[None, :]) & 1).astype(float)  # [P, d]
    weights = np.array([math.factorial(s) * math.factorial(d - 1 - s) / math.factorial(d)
                        for s in range(d)])
    L = len(z)
    out = np.zeros((L, patterns, d))
    for i in range(d):
        coef = np.zeros((L, patterns, d))
        coef[:, :, 0] = 1.0
        for j in range(d):
            if j == i:
                continue
            bj = z[:, j][:, None, None]
            aj = a[:, j][None, :, None]
            shifted = np.zeros_like(coef)
            shifted[:, :, 1:] = coef[:, :, :-1]
            coef = coef * bj + shifted * aj
        total = (coef * weights[None, None, :]).sum(axis=2)            # [L, P]
        out[:, :, i] = h[:, None] * (a[None, :, i] - z[:, i][:, None]) * total
    return out


def build_tables(nodes: pd.DataFrame, feature_cols: Sequence[str]) -> LeafTables:
    """Tabulate every leaf of a node table, indexed by the mask of features
    whose conditions on the leaf's path the row meets (bit ``f`` for
    feature ``f``; features off the path always count as met)."""
    feature_cols = list(feature_cols)
    nf = len(feature_cols)
    fidx = {c: i for i, c in enumerate(feature_cols)}
    nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    pos = {(int(t), int(n)): i for i, (t, n) in enumerate(zip(nodes["tree_id"], nodes["node_id"]))}
    depth = nodes["depth"].to_numpy()
    levels = []
    for d in range(1, int(depth.max()) + 1):
        idx = np.flatnonzero(depth == d)
        parent = np.array([pos[(int(nodes.at[i, "tree_id"]), int(nodes.at[i, "node_id"]) // 2)]
                           for i in idx], dtype=np.int64)
        feat = np.array([fidx[nodes.at[p, "feature"]] for p in parent], dtype=np.int64)
        thr = nodes["threshold"].to_numpy(dtype=float)[parent]
        left = (nodes["node_id"].to_numpy()[idx] % 2) == 0
        levels.append((idx, parent, feat, thr, left))

    leaves = _leaves(nodes, nf, feature_cols)
    n_trees = int(nodes["tree_id"].nunique())
    L, G = len(leaves), 2 ** nf
    leaf_index = np.array([pos[(lf["tree"], lf["node"])] for lf in leaves], dtype=np.int64)
    table = np.zeros((L, G, nf))
    dims = np.array([int(lf["on_path"].sum()) for lf in leaves])
    g = np.arange(G)
    for d in np.unique(dims):
        if d == 0:
            continue
        members = np.flatnonzero(dims == d)
        feats = [np.flatnonzero(leaves[k]["on_path"]) for k in members]
        z = np.stack([leaves[k]["z"][f] for k, f in zip(members, feats)])
        h = np.array([leaves[k]["h"] for k in members])
        for s in range(0, len(members), LEAVES_AT_ONCE):
            part = slice(s, s + LEAVES_AT_ONCE)
            phi = _pattern_table(int(d), z[part], h[part])    # [m, 2**d, d]
            for row, (k, f) in enumerate(zip(members[part], feats[part])):
                local = sum(((g >> int(fk)) & 1) << j for j, fk in enumerate(f))   # [G]
                table[k][:, f] = phi[row][local]
    base = sum(lf["h"] * lf["weight"] for lf in leaves) / n_trees
    return LeafTables(levels, len(nodes), leaf_index, table.reshape(L * G, nf), base, n_trees)


_TABLES: dict = {}


def tables_cached(nodes: pd.DataFrame, feature_cols: Sequence[str]) -> LeafTables:
    """``build_tables``, kept per Python worker so that each forest is
    tabulated once per worker rather than once per task."""
    key = (int(pd.util.hash_pandas_object(nodes, index=False).sum()), tuple(feature_cols))
    if key not in _TABLES:
        if len(_TABLES) >= 2:
            _TABLES.clear()
        _TABLES[key] = build_tables(nodes, feature_cols)
    return _TABLES[key]


def explain(tables: LeafTables, X: np.ndarray, chunk: int = 32) -> np.ndarray:
    """Attributions ``[n, F]`` of the rows of ``X``, ``chunk`` rows at a time: a row
    takes a third of a megabyte here.

    All trees are walked together, one depth at a time: a node's mask marks
    the features whose conditions on the path to it the row breaks.  Each
    leaf then contributes the table row for the complementary mask.
    """
    n, nf = X.shape
    full = (1 << nf) - 1
    patterns = 1 << nf
    base_rows = (np.arange(len(tables.leaf_index), dtype=np.int64) * patterns)[:, None]
    shifts = [(feat.astype(np.uint8))[:, None] for _, _, feat, _, _ in tables.levels]
    out = np.zeros((n, nf))
    for s in range(0, n, chunk):
        x = X[s:s + chunk]
        mask = np.zeros((tables.n_nodes, len(x)), dtype=np.uint8)
        for (idx, parent, feat, thr, left), shift in zip(tables.levels, shifts):
            xv = x[:, feat].T                                  # [nodes, rows]
            broken = np.where(left[:, None], xv > thr[:, None], xv <= thr[:, None])
            mask[idx] = mask[parent] | (broken.astype(np.uint8) << shift)
        met = full ^ mask[tables.leaf_index]                   # [L, rows]
        out[s:s + chunk] = tables.table[base_rows + met].sum(axis=0)
    return out / tables.n_trees


def shap_wide(df: DataFrame, nodes: pd.DataFrame, feature_cols: Sequence[str],
              keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, one attribution column per feature (same names as
    the features) and ``base_value`` per row."""
    import pyarrow as pa

    feature_cols, keep = list(feature_cols), list(keep)
    ship_package(df.sparkSession)
    bc = df.sparkSession.sparkContext.broadcast(nodes)
    out_schema = T.StructType([df.schema[c] for c in keep]
                              + [T.StructField(c, T.DoubleType()) for c in feature_cols]
                              + [T.StructField("base_value", T.DoubleType())])

    def run(batches):
        tables = tables_cached(bc.value, feature_cols)
        for batch in batches:
            X = np.column_stack([
                batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in feature_cols
            ]) if batch.num_rows else np.zeros((0, len(feature_cols)))
            phi = explain(tables, X)
            arrays = [batch.column(c) for c in keep] + \
                [pa.array(phi[:, i], pa.float64()) for i in range(len(feature_cols))] + \
                [pa.array(np.full(len(X), tables.base_value), pa.float64())]
            names = keep + feature_cols + ["base_value"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    in_cols = keep + [c for c in feature_cols if c not in keep]
    return df.select(*in_cols).mapInArrow(run, out_schema)


def shap_long(wide: DataFrame, feature_cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per input row and feature: ``keep``, feature, shap_value, base_value."""
    return wide.unpivot(list(keep) + ["base_value"], list(feature_cols), "feature", "shap_value") \
        .select(*keep, "feature", "shap_value", "base_value")


def importance(wide: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Mean absolute attribution per feature, ranked (descending, then name)."""
    means = wide.agg(*[F.avg(F.abs(F.col(c))).alias(c) for c in feature_cols])
    long = means.unpivot([], list(feature_cols), "feature", "importance")
    from pyspark.sql import Window

    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    # Seven rows: ranking them in one task is bounded work.
    return long.select("feature", "importance", F.row_number().over(w).cast("long").alias("rank"))
