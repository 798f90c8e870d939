"""Bag union of DataFrames with the same columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*dfs: DataFrame, by_name: bool = True) -> DataFrame:
    """All rows of all inputs, repeats kept.  ``by_name`` matches columns by
    name; otherwise by position, as SQL's ``UNION ALL`` does."""
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    return reduce((lambda a, b: a.unionByName(b)) if by_name else (lambda a, b: a.union(b)), dfs)
