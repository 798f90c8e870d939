import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmetrics.operators.sampling import draw_rows, exact_percentile, sample_exact, take_smallest
from cabmetrics.plans.detect import contamination_offset, flag


def test_sample_has_exact_size_and_is_repeatable(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 7).cast("double").alias("x"))
    s = sample_exact(df, 300, 42)
    rows = s.collect()
    assert len(rows) == 300 and len({r["k"] for r in rows}) == 300
    again = sample_exact(df.repartition(5), 300, 42).collect()
    assert sorted(rows) == sorted(again)
    assert sample_exact(df, 300, 43).collect() != rows
    assert sample_exact(df, 10000, 42).count() == 5000


def test_take_smallest_retries_until_exact(spark):
    df = spark.range(2000).withColumn("h", F.xxhash64("id"))
    got = [r["id"] for r in take_smallest(df, "h", 500, n=2000).collect()]
    want = [r["id"] for r in df.orderBy("h").limit(500).collect()]
    assert got == want


@pytest.mark.parametrize("values", [
    np.random.default_rng(1).normal(size=5000),
    np.round(np.random.default_rng(2).normal(size=3001), 1),
    np.array([3.0] * 100),
    np.array([1.0, 2.0]),
])
def test_exact_percentile_matches_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    want = float(np.percentile(values, 5))
    for max_sort in (50, 100_000):  # more bucket passes, then fewer
        n, p = exact_percentile(df, "v", 0.05, buckets=16, max_sort=max_sort)
        assert n == len(values) and p == pytest.approx(want, abs=1e-12)


def test_offset_flags_five_percent(spark):
    scores = spark.createDataFrame([(str(i), -0.3 - i / 1000.0) for i in range(1000)], "unique_key string, raw_score double")
    n, offset, below = contamination_offset(scores)
    assert (n, below) == (1000, 50)
    assert flag(scores, offset).agg(F.sum("is_anomaly")).first()[0] == 50
    same = spark.createDataFrame([(str(i), -0.4) for i in range(100)], "unique_key string, raw_score double")
    _, offset, below = contamination_offset(same)
    assert offset == -0.4 and below == 0


def test_drawn_rows_are_a_fair_sample(spark):
    rare = spark.range(60_000).select(F.col("id").cast("double").alias("x"))
    df = rare.unionByName(spark.range(30_000).select(F.lit(-1.0).alias("x")))
    found = {parts: sorted(r["x"] for r in draw_rows(df.repartition(parts), ["x"], 900, 90_000, 5, buckets=1 << 12).collect()) for parts in (3, 8)}
    xs = found[3]
    assert len(xs) == 900 and found[8] == xs
    assert 240 < xs.count(-1.0) < 360  # a third of the rows are equal, and each is drawn on its own
    once = [x for x in xs if x >= 0]
    assert len(set(once)) == len(once) and 27_000 < sum(once) / len(once) < 33_000
    assert draw_rows(df, ["x"], 90_000, 90_000, 5).count() == 90_000
