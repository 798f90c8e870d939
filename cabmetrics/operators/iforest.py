"""A distributed Isolation Forest (Liu, Ting and Zhou, 2008).

Fit: the trees need ``psi = min(max_samples, n)`` rows each.  A pool of
``n_trees * psi`` rows is drawn from the whole input without shuffling it
(a uniform sample, see ``draw_rows``) and stored; each tree then
takes the ``psi`` pool rows with the smallest tree-seeded hash, so every
tree's sample is uniform over the whole input and independent of
partitioning.  Trees grow
in parallel with ``groupBy("tree_id").applyInPandas``, 256 rows per group.
A node splits on a feature drawn at random among those not constant in the
node, at a threshold drawn uniformly between the feature's minimum and
maximum there; ``x <= threshold`` goes left.  A node becomes a leaf when it
holds at most one row, its rows are all equal, or it reaches depth
``ceil(log2(max(psi, 2)))``.  Draws come from a generator seeded with
``(seed, tree_id)``.

The model is a node table ``(tree_id, node_id, depth, feature, threshold,
n_samples)``; node ids number a heap (root 1, children ``2i`` and ``2i + 1``).
Its size is bounded by the parameters (``n_trees * (2 ** (depth + 1) - 1)``
rows), which is what makes broadcasting it to the scoring tasks safe.

Score: a row's path length in a tree is the depth of the leaf it reaches
plus ``c(leaf size)``; the raw score is ``-2 ** (-mean path / c(psi))``, in
``[-1, 0)``, lower meaning more anomalous.  Scoring is ``mapInArrow`` over
Arrow batches: all rows of a batch walk all trees together, one vectorised
step per level.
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

from cabmetrics.operators.sampling import HASH_MIN, HASH_SPAN, draw_rows
from cabmetrics.session import ship_package

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.LongType()), T.StructField("node_id", T.LongType()),
    T.StructField("depth", T.LongType()), T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()), T.StructField("n_samples", T.LongType()),
])


def average_path(m) -> np.ndarray:
    """``c(m)``: the average path length of an unsuccessful search among
    ``m`` points; 0 for ``m <= 1`` and 1 for ``m = 2``."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[m == 2] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def max_depth_for(psi: int) -> int:
    return int(math.ceil(math.log2(max(psi, 2))))


def grow_tree(X: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; returns ``(node_id, depth, feature_index or
    -1, threshold or NaN, n_samples)`` per node."""
    nodes = []
    stack = [(1, 0, np.arange(len(X)))]
    while stack:
        node, depth, idx = stack.pop()
        m = len(idx)
        if m <= 1 or depth >= max_depth:
            nodes.append((node, depth, -1, math.nan, m))
            continue
        sub = X[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if len(varying) == 0:
            nodes.append((node, depth, -1, math.nan, m))
            continue
        f = int(varying[rng.integers(len(varying))])
        thr = float(rng.uniform(lo[f], hi[f]))
        if thr >= hi[f]:
            thr = float(np.nextafter(hi[f], -np.inf))
        go_left = sub[:, f] <= thr
        nodes.append((node, depth, f, thr, m))
        stack.append((2 * node + 1, depth + 1, idx[~go_left]))
        stack.append((2 * node, depth + 1, idx[go_left]))
    return nodes


def fit_forest(features: DataFrame, feature_cols: Sequence[str], n_trees: int = 100,
               max_samples: int = 256, seed: int = 42, rows: int | None = None) -> DataFrame:
    """Fit the forest on ``features`` and return its node table (lazy)."""
    feature_cols = list(feature_cols)
    n = features.count() if rows is None else rows
    if n == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    psi = min(max_samples, n)
    depth_limit = max_depth_for(psi)
    pool_size = min(n, n_trees * psi)
    ship_package(features.sparkSession)
    pool = draw_rows(features, feature_cols, pool_size, n, seed)
    samples = _tree_samples(pool, feature_cols, n_trees, psi, pool_size, seed)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree_id"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        nodes = grow_tree(pdf[feature_cols].to_numpy(dtype=float), rng, depth_limit)
        return pd.DataFrame({
            "tree_id": tree,
            "node_id": [nd[0] for nd in nodes],
            "depth": [nd[1] for nd in nodes],
            "feature": [feature_cols[nd[2]] if nd[2] >= 0 else None for nd in nodes],
            "threshold": [nd[3] if nd[2] >= 0 else None for nd in nodes],
            "n_samples": [nd[4] for nd in nodes],
        })

    return samples.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA)


def _tree_samples(pool: DataFrame, feature_cols: list, n_trees: int, psi: int, pool_size: int,
                  seed: int) -> DataFrame:
    """Each tree's ``psi`` pool rows with the smallest tree-seeded hash.

    A pool row lists the trees whose hash of it falls below a bound that
    admits about ``psi + 6 sqrt(psi)`` rows per tree, so only those pairs are
    materialised; a tree left short doubles the bound and the step repeats.
    """
    from pyspark.sql import Window

    q = min(1.0, (psi + 6.0 * math.sqrt(psi) + 10.0) / pool_size)
    trees = F.sequence(F.lit(0).cast("long"), F.lit(n_trees - 1).cast("long"))
    while True:
        bound = min(HASH_MIN + int(q * HASH_SPAN), 2 ** 63 - 1)
        picked = F.filter(trees, lambda t: F.xxhash64(F.lit(seed), t, F.col("_h")) <= F.lit(bound)) \
            if q < 1.0 else trees
        cand = pool.select(*feature_cols, "_h", F.explode(picked).alias("tree_id")) \
            .withColumn("_th", F.xxhash64(F.lit(seed), F.col("tree_id"), F.col("_h")))
        if q >= 1.0:
            break
        short = cand.groupBy("tree_id").count().where(F.col("count") >= psi).count()
        if short == n_trees:
            break
        q = min(1.0, q * 2.0)
    w = Window.partitionBy("tree_id").orderBy("_th", *feature_cols, "_h")
    return cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= psi) \
        .select("tree_id", *feature_cols)


@dataclass
class CompiledForest:
    """Node arrays of all trees, concatenated; children index these arrays."""
    feature: np.ndarray      # int16, -1 for a leaf
    threshold: np.ndarray    # float64
    left: np.ndarray         # int32
    right: np.ndarray        # int32
    leaf_path: np.ndarray    # float64: depth + c(n_samples) at leaves
    roots: np.ndarray        # int32, one per tree
    max_depth: int
    psi: int
    feature_cols: list


def compile_forest(nodes: pd.DataFrame, feature_cols: Sequence[str]) -> CompiledForest:
    """Dense arrays for vectorised traversal of a node table."""
    feature_cols = list(feature_cols)
    fidx = {c: i for i, c in enumerate(feature_cols)}
    nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    pos = {(int(t), int(n)): i for i, (t, n) in enumerate(zip(nodes["tree_id"], nodes["node_id"]))}
    feat = np.array([fidx[f] if isinstance(f, str) else -1 for f in nodes["feature"]], dtype=np.int16)
    thr = nodes["threshold"].to_numpy(dtype=float, na_value=np.nan)
    left = np.array([pos.get((int(t), 2 * int(n)), i) for i, (t, n) in
                     enumerate(zip(nodes["tree_id"], nodes["node_id"]))], dtype=np.int32)
    right = np.array([pos.get((int(t), 2 * int(n) + 1), i) for i, (t, n) in
                      enumerate(zip(nodes["tree_id"], nodes["node_id"]))], dtype=np.int32)
    leaf_path = nodes["depth"].to_numpy(dtype=float) + average_path(nodes["n_samples"].to_numpy())
    roots = np.array([pos[(int(t), 1)] for t in sorted(nodes["tree_id"].unique())], dtype=np.int32)
    psi = int(nodes.loc[nodes["node_id"] == 1, "n_samples"].max())
    return CompiledForest(feat, thr, left, right, leaf_path, roots,
                          int(nodes["depth"].max()), psi, feature_cols)


_COMPILED: dict = {}


def compiled_cached(nodes: pd.DataFrame, feature_cols: Sequence[str]) -> CompiledForest:
    """``compile_forest``, kept per Python worker so that the tasks a reused
    worker runs compile each forest once."""
    key = (int(pd.util.hash_pandas_object(nodes, index=False).sum()), tuple(feature_cols))
    if key not in _COMPILED:
        if len(_COMPILED) >= 4:
            _COMPILED.clear()
        _COMPILED[key] = compile_forest(nodes, feature_cols)
    return _COMPILED[key]


def path_lengths(forest: CompiledForest, X: np.ndarray) -> np.ndarray:
    """Mean path length of each row of ``X`` over the trees."""
    n = len(X)
    node = np.broadcast_to(forest.roots, (n, len(forest.roots))).copy()
    rows = np.arange(n)[:, None]
    for _ in range(forest.max_depth):
        f = forest.feature[node]
        internal = f >= 0
        if not internal.any():
            break
        xv = X[rows, np.where(internal, f, 0)]
        nxt = np.where(xv <= forest.threshold[node], forest.left[node], forest.right[node])
        node = np.where(internal, nxt, node)
    return forest.leaf_path[node].sum(axis=1) / len(forest.roots)


def raw_scores(forest: CompiledForest, mean_path: np.ndarray) -> np.ndarray:
    c = float(average_path([forest.psi])[0])
    if c == 0.0:
        return np.full_like(mean_path, -0.5)
    return -np.power(2.0, -mean_path / c)


def score(df: DataFrame, nodes: pd.DataFrame, feature_cols: Sequence[str],
          keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus ``path_length`` and ``raw_score`` per row.

    ``nodes`` is the collected node table (bounded by the fit parameters);
    it is broadcast once and compiled in each Python worker.
    """
    import pyarrow as pa

    feature_cols, keep = list(feature_cols), list(keep)
    spark = df.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(nodes)
    in_cols = keep + [c for c in feature_cols if c not in keep]
    out_schema = T.StructType([df.schema[c] for c in keep] + [
        T.StructField("path_length", T.DoubleType()), T.StructField("raw_score", T.DoubleType())])

    def run(batches):
        forest = compiled_cached(bc.value, feature_cols)
        for batch in batches:
            X = np.column_stack([
                batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in feature_cols
            ]) if batch.num_rows else np.zeros((0, len(feature_cols)))
            h = path_lengths(forest, X)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [pa.array(h, pa.float64()),
                                                   pa.array(raw_scores(forest, h), pa.float64())],
                schema=pa.schema([pa.field(f.name, batch.schema.field(f.name).type)
                                  for f in out_schema.fields[:len(keep)]]
                                 + [pa.field("path_length", pa.float64()),
                                    pa.field("raw_score", pa.float64())]))

    return df.select(*in_cols).mapInArrow(run, out_schema)
