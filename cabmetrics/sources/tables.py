"""Path-based tables: the day-partitioned raw table, replaced tables and
views.

A "namespace" is a folder and a table is a folder beneath it.  Writing to a
missing table creates it.  The raw table is partitioned by ``trip_date``, the
UTC date of the trip start, so a filter on that column prunes directories.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmetrics.functions.scalar import packed_id, plain_id
from cabmetrics.schema import ID_COLUMNS, KEY, PARTITION_COLUMN, START, TRIP_COLUMNS, TRIP_SCHEMA
from cabmetrics.session import path_exists

RAW_SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField(PARTITION_COLUMN, T.DateType(), True)])

# Rows per output file of a partitioned write, and the fewest rows worth a
# write task of their own; together they set the range-partition count.
ROWS_PER_FILE = 1_000_000
MIN_ROWS_PER_TASK = 1_000

# Thousands of taxis have long ids that repeat all the time.  Past the usual 1 MB of distinct
# values, Parquet would write them out for every row.
COMPACT = {"compression": "zstd", "parquet.dictionary.page.size": str(32 * 1024 * 1024)}


def pack_ids(df: DataFrame) -> DataFrame:
    """Ids as bytes, for rows about to be shuffled: they make up most of a row."""
    return df.withColumns({c: packed_id(c) for c in ID_COLUMNS if dict(df.dtypes).get(c) == "string"})


def unpack_ids(df: DataFrame) -> DataFrame:
    """Undo ``pack_ids``."""
    return df.withColumns({c: plain_id(c) for c in ID_COLUMNS if dict(df.dtypes).get(c) == "binary"})


def with_trip_date(df: DataFrame, ts_col: str = START) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, F.to_date(F.col(ts_col)))


def ensure_day_partitioned(spark: SparkSession, path: str) -> None:
    """Create an empty day-partitioned table at ``path`` if there is none."""
    if not path_exists(spark, path):
        spark.createDataFrame([], RAW_SCHEMA).write.mode("append") \
            .partitionBy(PARTITION_COLUMN).parquet(path)


def write_day_partitioned(df: DataFrame, path: str, mode: str = "append",
                          rows: int | None = None, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write trips partitioned by UTC start day.

    Rows are range-partitioned on (day, key) first: each task then holds one
    or a few neighbouring days, so files per day stay few, and a day that
    holds a third of the rows is still split across tasks.  There are enough
    tasks to keep files near ``rows_per_file`` rows and, for small writes, to
    use every core.  Within a day, a taxi's trips lie together, so that its id takes
    little room.  ``rows`` is the row count when the caller knows it.
    Mode ``overwrite`` replaces the days that ``df`` has rows for and no others.
    """
    n = df.count() if rows is None else rows
    spread = min(df.sparkSession.sparkContext.defaultParallelism, math.ceil(n / MIN_ROWS_PER_TASK))
    parts = max(1, math.ceil(n / rows_per_file), spread)
    out = pack_ids(with_trip_date(df.select(*TRIP_COLUMNS)))
    dealt = out.repartitionByRange(parts, F.col(PARTITION_COLUMN), F.col(KEY)) \
        .sortWithinPartitions(PARTITION_COLUMN, "taxi_id")
    unpack_ids(dealt).write.mode(mode).options(**COMPACT).option("partitionOverwriteMode", "dynamic") \
        .partitionBy(PARTITION_COLUMN).parquet(path)


def read_day_partitioned(spark: SparkSession, path: str, with_date: bool = False) -> DataFrame:
    """Read the raw table; ``with_date`` keeps the partition column."""
    df = spark.read.schema(RAW_SCHEMA).parquet(path)
    return df if with_date else df.select(*TRIP_COLUMNS)


def with_stored(table: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The table's rows and those that earlier loads stored elsewhere."""
    return table if stored is None else stored.select(*table.columns).unionByName(table)


def copy_to_day_partitioned(df: DataFrame, path: str) -> None:
    """Store an existing trips DataFrame as a new day-partitioned table."""
    write_day_partitioned(df, path, mode="errorifexists")


def overwrite_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Truncate-and-load ``path`` and return the table read back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a (lazy) temporary view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
