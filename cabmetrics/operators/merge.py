"""Insert-only merge on the trip key.

``MERGE INTO`` needs a table format with row-level operations; on parquet the
same effect is an anti-join followed by an append.  Rows whose key already
exists are skipped, even when their values or dates differ, and no stored
row is ever changed.  NULL equals nothing, so a NULL-key row is always
inserted.

The rows to insert are staged (written) before the append: the anti-join
reads the target, and once the append has run, re-evaluating it would see
the new rows.  The staged copy is the exact set of inserted rows, which the
caller can count or return.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmetrics.operators.dedup import dedup_by_key, row_order
from cabmetrics.schema import KEY, TRIP_COLUMNS
from cabmetrics.session import delete_own_path, exclusive
from cabmetrics.sources.tables import (COMPACT, ensure_day_partitioned, pack_ids, read_day_partitioned,
                                       unpack_ids, with_stored, write_day_partitioned)

# Keys are counted in so many slots; a slot is busy from so many rows on.
KEY_SLOTS = 4096
BUSY_ROWS = 100_000

# So many keys fit into each executor's memory.
BROADCAST_KEYS = 2_000_000


def shared_keys(batch: DataFrame, target: DataFrame, key: str = KEY) -> DataFrame:
    """The target's keys that the batch has too."""
    keys = target.select(key).where(F.col(key).isNotNull())
    return keys.join(batch.select(key).where(F.col(key).isNotNull()), on=key, how="left_semi")


def new_rows(batch: DataFrame, target: DataFrame, key: str = KEY) -> DataFrame:
    """Batch rows whose key is NULL or absent from the target.

    Only the target's key column is read, and only the keys it shares with the
    batch reach the final anti-join.  Whether the batch's keys are broadcast
    to the target's scan or both are shuffled is up to Spark, by their real
    size.  The batch must be a stored table with one row per key.
    """
    return batch.join(shared_keys(batch, target, key), on=key, how="left_anti")


def rows_without(batch: DataFrame, known: DataFrame, key: str = KEY) -> DataFrame:
    """Batch rows whose key is NULL or not among the stored keys ``known``.

    Unless the keys are very many, they are sent to the rows, which are wide and
    then need no shuffle.
    """
    few = known.count() <= BROADCAST_KEYS
    return batch.join(F.broadcast(known) if few else known, on=key, how="left_anti")


def _busy_slots(rows: DataFrame, slot: Column) -> list[int]:
    """Slots with far more rows than others: one of their keys repeats very often."""
    counts = dict(rows.groupBy(slot).count().collect())
    most = max(BUSY_ROWS, 10 * sum(counts.values()) // KEY_SLOTS)
    return [s for s, n in counts.items() if n > most]


def first_rows(rows: DataFrame, stored: DataFrame | None = None, group_col: str | None = None) -> DataFrame:
    """One new row per key of ``rows``; or with a group column, one row per key and
    group, and in ``is_new`` whether it is new.

    A row is new if no ``stored`` row and no row of an earlier group has its key, or
    if it has none.  Ids are packed.

    Rows are wide, so they are shuffled only once, by key: that is enough to
    deduplicate them, to find each key's first group and to look up the stored
    keys.  They are not sorted before, which would spill.  Keys that repeat very
    often are the exception: of these, each task sends one row on.
    """
    rows = pack_ids(rows.select(*TRIP_COLUMNS, *([group_col] if group_col else [])))
    slot = F.pmod(F.xxhash64(KEY), F.lit(KEY_SLOTS))
    busy = _busy_slots(rows, slot)
    parts = [rows.where(~slot.isin(busy)).repartition(KEY), rows.where(slot.isin(busy))] if busy else [rows.repartition(KEY)]
    known = None if stored is None else \
        pack_ids(stored.select(KEY).where(F.col(KEY).isNotNull())).distinct().withColumn("_known", F.lit(True))

    def marked(part: DataFrame) -> DataFrame:
        kept = dedup_by_key(part, KEY, row_order(TRIP_COLUMNS), also_by=[group_col] if group_col else [])
        new = F.lit(True)
        if group_col:
            kept = kept.withColumn("_first", F.min(group_col).over(Window.partitionBy(KEY)))
            new = F.col(group_col) == F.col("_first")
        if known is not None:
            kept = kept.join(known, KEY, "left")
            new = new & F.col("_known").isNull()
        new = F.col(KEY).isNull() | new
        return kept.select(*rows.columns, new.alias("is_new")) if group_col else kept.where(new).select(*rows.columns)

    return reduce(DataFrame.unionByName, map(marked, parts))


def stage_batches(spark: SparkSession, rows: DataFrame, staging_path: str, stored: DataFrame | None = None,
                  group_col: str | None = None) -> DataFrame:
    """The ``first_rows`` of a load's batches, written once to ``staging_path`` and read back."""
    first_rows(rows, stored, group_col).write.mode("overwrite").options(**COMPACT).parquet(staging_path)
    return staged_rows(spark, staging_path)


def staged_rows(spark: SparkSession, staging_path: str) -> DataFrame:
    """Rows that an earlier step of a load has staged."""
    return unpack_ids(spark.read.parquet(staging_path))


def stage_new_rows(spark: SparkSession, target_path: str, batch: DataFrame, staging_path: str,
                   key: str = KEY, extra: tuple[str, ...] = (), stored: DataFrame | None = None,
                   batch_is_stored: bool = False) -> tuple[DataFrame, int]:
    """Write the batch rows the merge would insert to ``staging_path``;
    returns them (read back) and their number.  ``stored`` holds rows that count
    as part of the target but lie elsewhere.

    The batch itself is written first, beside ``staging_path``, so that its
    deduplication runs once and its size is known to the join, unless
    ``batch_is_stored`` says that it is read from a table already.  So are, for a
    while, the keys that the target has already.
    """
    ensure_day_partitioned(spark, target_path)
    target = with_stored(read_day_partitioned(spark, target_path), stored)
    staged_cols = TRIP_COLUMNS + [c for c in extra if c not in TRIP_COLUMNS]
    batch_path = f"{staging_path}-batch"
    batch = pack_ids(batch.select(*staged_cols))
    if not batch_is_stored:
        batch.write.mode("overwrite").options(**COMPACT).parquet(batch_path)
        batch = spark.read.parquet(batch_path)
    known_path = f"{staging_path}-known"
    shared_keys(batch, pack_ids(target.select(key)), key).write.mode("overwrite").parquet(known_path)
    rows_without(batch, spark.read.parquet(known_path), key).write.mode("overwrite").options(**COMPACT).parquet(staging_path)
    delete_own_path(spark, known_path)
    if not batch_is_stored:
        delete_own_path(spark, batch_path)
    inserted = staged_rows(spark, staging_path)
    return inserted, inserted.count()


def append_rows(rows: DataFrame, target_path: str, n: int) -> None:
    """Append staged rows to the day-partitioned target."""
    if n:
        write_day_partitioned(rows.select(*TRIP_COLUMNS), target_path, mode="append", rows=n)


def merge_insert_only(spark: SparkSession, target_path: str, batch: DataFrame,
                      staging_path: str, key: str = KEY,
                      extra: tuple[str, ...] = (), stored: DataFrame | None = None,
                      batch_is_stored: bool = False) -> DataFrame:
    """Append the batch rows with new keys to the day-partitioned target.

    ``extra`` columns of the batch (for example a window start) are kept in
    the staged rows but not written to the target.  Returns the staged rows.
    The target's commit lock is held from reading its keys to the append, so
    no key is stored twice, however many loads run at once.  ``stored`` holds
    earlier rows of the target that lie elsewhere and stay there.
    """
    ensure_day_partitioned(spark, target_path)
    with exclusive(spark, target_path):
        inserted, n = stage_new_rows(spark, target_path, batch, staging_path, key, extra, stored, batch_is_stored)
        append_rows(inserted, target_path, n)
    return inserted
