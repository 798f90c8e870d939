"""Deduplication by key and the duplicate count a load warns with."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.schema import KEY, START, TRIP_COLUMNS


def row_order(columns: Sequence[str], first: Sequence[str] = (START,)) -> list[Column]:
    """A total order on row values: ``first`` columns, then the rest, each
    ascending with NULL last.  Rows that tie are equal, so the survivor of a
    deduplication is the same under any partitioning."""
    rest = [c for c in columns if c not in first]
    return [F.col(c).asc_nulls_last() for c in list(first) + rest]


def dedup_by_key(df: DataFrame, key: str = KEY, order_by: Sequence[Column] | None = None,
                 also_by: Sequence[str | Column] = ()) -> DataFrame:
    """Keep one whole row per ``key`` (NULL counting as one key).

    ``also_by`` adds partition columns, for example a window start for NULL
    keys.  The ``row_number() == 1`` filter is planned as a window group
    limit on both sides of the shuffle, so a key repeated by a third of the
    rows reaches the exchange only once per map task.
    """
    order = list(order_by) if order_by is not None else row_order(
        [c for c in df.columns if c in TRIP_COLUMNS] or df.columns)
    w = Window.partitionBy(F.col(key), *[F.col(c) if isinstance(c, str) else c
                                         for c in also_by]).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def null_key_group(key: str, group_col: str) -> Column:
    """A partition column that separates NULL-key rows by ``group_col`` and
    leaves keyed rows together."""
    return F.when(F.col(key).isNull(), F.col(group_col))


def duplicate_count(df: DataFrame, key: str = KEY, by: Sequence[str] = ()) -> DataFrame:
    """Rows, distinct keys (NULL as one value) and surplus rows, per ``by``."""
    agg = [F.count(F.lit(1)).alias("batch_rows"),
           (F.count_distinct(F.col(key))
            + F.max(F.col(key).isNull().cast("long"))).alias("distinct_keys")]
    grouped = df.groupBy(*by).agg(*agg) if by else df.agg(*agg)
    return grouped.withColumn("distinct_keys", F.coalesce("distinct_keys", F.lit(0)).cast("long")) \
        .withColumn("duplicates", F.col("batch_rows") - F.col("distinct_keys"))
