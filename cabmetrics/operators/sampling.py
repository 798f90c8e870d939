"""Seeded exact-size sampling and exact order statistics, both distributed.

``take_smallest`` returns the ``k`` rows with the smallest 64-bit hash.  A
first pass keeps rows whose hash falls below a threshold that admits about
``k + 6 sqrt(k)`` of them (a few standard deviations above ``k``); only that
small candidate set is sorted.  The rare shortfall doubles the threshold and
retries, so the result is always exact.  A plain ``orderBy().limit(k)``
would ship ``k`` rows from every task into one.

``exact_percentile`` finds order statistics without collecting the column.
Each pass groups the remaining value range into
4096 buckets (count, min and max per bucket), keeps the bucket that holds
the wanted rank, and stops when the bucket is a single value or small
enough to sort.  Every pass is one
aggregate; the driver only ever sees bucket summaries and at most
``max_sort`` values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.session import new_run_dir, ship_package

HASH_MIN = -(2 ** 63)
HASH_SPAN = 2 ** 64


def row_hash(columns: Sequence[str | Column], seed: int) -> Column:
    """A 64-bit hash of the seed and the row's values; equal rows tie."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in columns])


def take_smallest(df: DataFrame, hash_col: str, k: int, n: int | None = None,
                  tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``min(k, n)`` rows with the smallest ``hash_col``."""
    n = df.count() if n is None else n
    if n <= k:
        return df
    frac = min(1.0, (k + 6.0 * math.sqrt(k) + 10.0) / n)
    while True:
        limit = min(HASH_MIN + int(frac * HASH_SPAN), 2 ** 63 - 1)
        cand = df.where(F.col(hash_col) <= F.lit(limit)) if frac < 1.0 else df
        if frac >= 1.0 or cand.count() >= k:
            break
        frac = min(1.0, frac * 2.0)
    order = [F.col(hash_col)] + [F.col(c).asc_nulls_last() for c in tie_break]
    return cand.orderBy(*order).limit(k)


def _draws(share: float):
    """How many of some equal rows are drawn, given which of them is the first."""
    @F.pandas_udf("long")
    def drawn(first: pd.Series, copies: pd.Series, seeds: pd.Series) -> pd.Series:
        found = (first <= copies).to_numpy().astype(np.int64)
        for i in np.flatnonzero(first < copies):
            rng = np.random.default_rng(int(seeds.iloc[i]) & (2 ** 64 - 1))
            found[i] += rng.binomial(copies.iloc[i] - first.iloc[i], share)
        return pd.Series(found)

    return drawn


def draw_rows(df: DataFrame, columns: Sequence[str], k: int, n: int, seed: int, buckets: int = 1 << 18) -> DataFrame:
    """``k`` of the ``n`` rows without replacement, every row on its own and equal rows too, with a hash ``_h``.

    A hash of a row's values says which of its copies would be the first to be
    drawn.  The rows are counted in ``buckets`` by that hash, and a row whose first
    draw lies beyond its bucket's count can't be drawn.  So only few rows are
    shuffled to count their copies exactly.  The result, ``columns`` as doubles, is
    stored, and is the same under any partitioning.
    """
    ship_package(df.sparkSession)
    share = min(1.0, (k + 6.0 * math.sqrt(k) + 10.0) / n)
    rows = df.withColumn("_row", row_hash(df.columns, seed)).withColumn("_bucket", F.pmod("_row", F.lit(buckets)))
    counts = F.broadcast(rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_most")))
    while True:
        uniform = (F.col("_row").cast("double") + 2.0 ** 63 + 1.0) / (2.0 ** 64 + 2050.0)
        first = F.lit(1).cast("long") if share == 1.0 else F.floor(F.log(uniform) / math.log1p(-share)) + 1
        able = rows if share == 1.0 else rows.join(counts, "_bucket").where(first <= F.col("_most"))
        copies = able.groupBy(*df.columns, "_row").agg(F.count(F.lit(1)).alias("_copies"))
        drawn = copies.withColumn("_drawn", _draws(share)(first, "_copies", "_row")).where("_drawn > 0").withColumn(
            "_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_drawn"))))
        hashed = drawn.select(*[F.col(c).cast("double").alias(c) for c in columns],
                              row_hash([*df.columns, "_copy"], seed).alias("_h"))
        path = new_run_dir(df.sparkSession, "drawn-rows")
        hashed.orderBy("_h", *columns).limit(k).write.parquet(path)
        pool = df.sparkSession.read.parquet(path)
        if share == 1.0 or pool.count() == k:
            return pool
        share = min(1.0, share * 2.0)


def sample_exact(df: DataFrame, n: int = 10_000, seed: int = 42,
                 columns: Sequence[str] | None = None, rows: int | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by a seeded
    hash of each row's values, so the sample is the same under any
    partitioning and every row has the same chance."""
    columns = list(columns or df.columns)
    hashed = df.withColumn("_sample_hash", row_hash(columns, seed))
    return take_smallest(hashed, "_sample_hash", n, rows, tie_break=columns).drop("_sample_hash")


def _rank_value(df: DataFrame, x: Column, rank: int, lo: float, hi: float, below: int,
                buckets: int, max_sort: int) -> float:
    """Value at 0-based ``rank`` among non-NaN values of ``x``, given that
    ``below`` values lie under ``lo`` and the rank lies in ``[lo, hi]``."""
    while True:
        if lo == hi:
            return lo
        inside = df.where((x >= F.lit(lo)) & (x <= F.lit(hi)))
        width = (hi - lo) / buckets
        b = F.least(F.lit(buckets - 1), F.floor((x - F.lit(lo)) / F.lit(width))).cast("int")
        hist = inside.groupBy(b.alias("b")).agg(
            F.count(F.lit(1)).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")) \
            .orderBy("b").collect()
        seen = below
        for row in hist:
            if seen + row["n"] > rank:
                break
            seen += row["n"]
        if row["n"] <= max_sort or row["lo"] == row["hi"]:
            if row["lo"] == row["hi"]:
                return row["lo"]
            vals = inside.where((x >= F.lit(row["lo"])) & (x <= F.lit(row["hi"]))) \
                .select(x.alias("v")).orderBy("v").limit(rank - seen + 1).collect()
            return vals[-1]["v"]
        lo, hi, below = row["lo"], row["hi"], seen
        if (hi - lo) / buckets == 0.0:
            buckets = 2


def exact_percentile(df: DataFrame, column: str, q: float, buckets: int = 4096,
                     max_sort: int = 100_000) -> tuple[int, float | None]:
    """``(n, p)`` where ``p`` is the ``q`` quantile by linear interpolation:
    with sorted values ``s``, ``r = q (n - 1)``, ``k = floor(r)``,
    ``p = s(k) + (r - k)(s(k + 1) - s(k))``.  NaN values are ignored."""
    x = F.col(column)
    clean = df.where(x.isNotNull() & ~F.isnan(x))
    stats = clean.agg(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    n = stats["n"]
    if n == 0:
        return 0, None
    r = q * (n - 1)
    k = int(math.floor(r))
    frac = r - k
    sk = _rank_value(clean, x, k, stats["lo"], stats["hi"], 0, buckets, max_sort)
    if frac == 0.0 or k + 1 >= n:
        return n, sk
    nxt = clean.agg(F.count_if(x <= F.lit(sk)).alias("le"),
                    F.min(F.when(x > F.lit(sk), x)).alias("next")).first()
    sk1 = sk if nxt["le"] > k + 1 else nxt["next"]
    return n, sk + frac * (sk1 - sk)
