"""What each company charges, estimated from its trips."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.functions import is_finite
from cabmetrics.session import ship_package

#: Entries of a symmetric 3 x 3 matrix that are summed up.
PAIRS = [(i, j) for i in range(3) for j in range(i + 1)]
#: Prices tried now, the best so far, the safe next try from there, and the loss of the best.
STATE = "company string, trips long, tried array<double>, best array<double>, safe array<double>, loss double, done boolean"


def _matrix(row: pd.Series, name: str) -> np.ndarray:
    out = np.empty((3, 3))
    for i, j in PAIRS:
        out[i, j] = out[j, i] = row[f"{name}{i}{j}"]
    return out


def next_prices(row: pd.Series, precision: float = 1e-6) -> tuple:
    """Judge the prices that a company tried, and choose the next ones.

    Where the loss fell, Newton's step follows: it ends exactly at the minimum once
    it is clear which trips lie beyond the bend of the loss.  Where the loss
    rose, the step of iteratively reweighted least squares from the best prices is
    taken instead, which never makes it worse.
    """
    tried, pull = np.array(row["tried"]), np.array([row[f"g{i}"] for i in range(3)])
    if row["now"] > row["loss"] * (1 + 1e-13):
        stuck = np.array_equal(tried, row["safe"])  # only rounding is left
        return list(row["best" if stuck else "safe"]), list(row["best"]), list(row["safe"]), row["loss"], stuck
    near, weighted = _matrix(row, "n"), _matrix(row, "w")
    safe = np.linalg.lstsq(weighted, pull, rcond=1e-12)[0]
    sure = np.linalg.matrix_rank(near, hermitian=True) == 3
    step = np.linalg.solve(near, pull) if sure else safe
    small = np.abs(step) <= precision * np.abs(tried) + 1e-9
    return list(tried + step), list(tried), list(tried + safe), row["now"], bool(small.all())


def fare_model(spark: SparkSession, staged: DataFrame, work_dir: str, bend: float = 1.0, least_trips: int = 100,
               most_rounds: int = 200) -> DataFrame:
    """Base fare and prices per mile and minute of each company with ``least_trips`` trips.

    They minimise the Huber loss of the fares: squares up to ``bend`` dollars, then
    straight lines, so that absurd fares hardly count.  In each round, Spark sums up
    22 numbers per company over all its trips, and the prices move.  No company's
    trips are gathered.  Trips with an infinite fare or distance are left out, and a
    missing company counts as one.  A round reads the companies' prices as
    stored by the one before.
    """
    ship_package(spark)
    path = f"{work_dir}/fares"
    staged.where(is_finite("fare") & is_finite("trip_miles")).select(
        F.col("company").alias("of"), F.col("fare").alias("y"), F.lit(1.0).alias("x0"), F.col("trip_miles").alias("x1"),
        (F.col("trip_seconds") / 60).alias("x2")).write.mode("overwrite").parquet(path)
    trips = spark.read.parquet(path)
    start = F.array(*[F.lit(0.0)] * 3)
    state = trips.groupBy(F.col("of").alias("company")).agg(F.count(F.lit(1)).alias("trips")).where(F.col("trips") >= least_trips).select(
        "company", "trips", start.alias("tried"), start.alias("best"), start.alias("safe"),
        F.lit(float("inf")).alias("loss"), F.lit(False).alias("done"))

    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            moved = [next_prices(row) for _, row in batch.iterrows()]
            yield batch[["company", "trips"]].assign(**{
                name: [m[i] for m in moved] for i, name in enumerate(["tried", "best", "safe", "loss", "done"])})

    x = [F.col(f"x{i}") for i in range(3)]
    for number in range(most_rounds + 1):
        state.write.mode("overwrite").parquet(f"{work_dir}/prices-{number}")
        state = spark.read.schema(STATE).parquet(f"{work_dir}/prices-{number}")
        if not state.where("NOT done").take(1):
            break
        off = F.col("y") - reduce(lambda a, b: a + b, [F.col("tried")[i] * x[i] for i in range(3)])
        size, inside = F.abs("off"), F.abs("off") <= bend
        pull, weight = F.greatest(F.lit(-bend), F.least(F.lit(bend), "off")), F.when(inside, 1.0).otherwise(bend / size)
        sums = [F.sum(F.when(inside, F.col("off") ** 2 / 2).otherwise(bend * (size - bend / 2))).alias("now"),
                *[F.sum(pull * x[i]).alias(f"g{i}") for i in range(3)],
                *[F.sum(F.when(inside, x[i] * x[j]).otherwise(0.0)).alias(f"n{i}{j}") for i, j in PAIRS],
                *[F.sum(weight * x[i] * x[j]).alias(f"w{i}{j}") for i, j in PAIRS]]
        found = trips.join(state.where("NOT done").select("company", "tried"), F.col("company").eqNullSafe(F.col("of"))) \
            .withColumn("off", off).groupBy("of").agg(*sums)
        moved = state.join(found, F.col("company").eqNullSafe(F.col("of"))).drop("of").mapInPandas(move, STATE)
        state = state.where("done").unionByName(moved)
    else:
        raise RuntimeError(f"prices still moved after {most_rounds} rounds")
    return state.select("company", "trips", *[F.col("tried")[i].alias(name) for i, name in enumerate(
        ["base_fare", "price_per_mile", "price_per_minute"])])
