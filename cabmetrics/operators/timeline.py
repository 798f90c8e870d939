"""Running maxima and overlaps along each key's timeline, without a task per key.

A busy key can hold a large share of all rows, so nothing here sorts a whole key
in one task.  Timelines are cut into stretches of fixed length; what earlier
stretches hold reaches a stretch as one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.functions.scalar import int_div

HOUR = 3_600_000_000  # times are microseconds
DAY = 24 * HOUR


def running_max(rows: DataFrame, key: str, time: str, value: str, out: str, inclusive: bool = True,
                stretch: int = DAY) -> DataFrame:
    """Add ``out``: the largest ``value`` among the key's rows up to each row's ``time``.

    ``time`` is a whole number.  Rows with the same time count, unless
    ``inclusive`` is off.  NULL values are skipped, and ``out`` is NULL where there
    are no others.
    """
    cut = rows.withColumn("_stretch", int_div(F.col(time), F.lit(stretch)))
    earlier = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = cut.groupBy(key, "_stretch").agg(F.max(value).alias("_most")).select(
        key, "_stretch", F.max("_most").over(earlier).alias("_carried"))
    within = Window.partitionBy(key, "_stretch").orderBy(time).rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    return cut.join(carried, [key, "_stretch"]).select(
        *rows.columns, F.greatest(F.max(value).over(within), F.col("_carried")).alias(out))


def _width(level: Column) -> Column:
    return F.call_function("shiftleft", F.lit(HOUR), 2 * level)


def _neighbours(rows: DataFrame, key: str, name: str) -> tuple[DataFrame, DataFrame, list[str], Column]:
    """Both sides of the pairs that ``overlapping_pairs`` describes, the columns they share and when they pair.

    Of two overlapping rows, one holds the start of the other.  A row is filed under
    the few buckets it touches, whose width fits its length, and each start looks
    into the one bucket of every width in use.  So a row of many days does not
    spread over many hours, and short ones are compared with their neighbours only.
    """
    spans = rows.where("end > start").withColumn(
        "_level", F.greatest(F.lit(0), F.ceil(F.log(4.0, (F.col("end") - F.col("start")) / HOUR))).cast("int"))
    # one number for each fourfold length, so a dozen cover a thousand years
    levels = [r[0] for r in spans.select("_level").distinct().collect()] or [0]
    bucket = lambda time, level: int_div(time, _width(level))
    first = spans.withColumn("_bucket", F.explode(F.sequence(bucket(F.col("start"), F.col("_level")),
                                                             bucket(F.col("end") - 1, F.col("_level")))))
    second = spans.withColumn("_level", F.explode(F.array(*map(F.lit, sorted(levels))))).withColumn(
        "_bucket", bucket(F.col("start"), F.col("_level")))
    where = [key, "_level", "_bucket"]
    others = [c for c in rows.columns if c != key]
    first = first.select(*where, *[F.col(c).alias(f"first_{c}") for c in others])
    second = second.select(*where, *[F.col(c).alias(f"second_{c}") for c in others])
    a, b = F.col(f"first_{name}"), F.col(f"second_{name}")
    start, later = F.col("first_start"), F.col("second_start")
    return first, second, where, (later < F.col("first_end")) & ((start < later) | ((start == later) & (a < b))) & (a != b)


def overlapping_pairs(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Pairs of a key's rows whose times from ``start`` to ``end`` overlap, each pair once.

    Times are microseconds.  Returns ``key`` and the other columns of both rows with
    the prefixes ``first_`` and ``second_``: first comes the earlier start, then the
    smaller ``name``.  Rows with the same ``name`` form no pair.
    """
    first, second, where, paired = _neighbours(rows, key, name)
    return first.join(second, where).where(paired).drop("_level", "_bucket")


def overlapping_rows(rows: DataFrame, key: str, name: str) -> DataFrame:
    """The distinct rows that are part of any of the ``overlapping_pairs``.

    Pairs are not listed: a busy key has far more of them than rows.
    """
    first, second, where, paired = _neighbours(rows, key, name)

    def found(side: DataFrame, other: DataFrame, prefix: str) -> DataFrame:
        for c in where:
            other = other.withColumnRenamed(c, f"_other_{c}")
        same = [F.col(c) == F.col(f"_other_{c}") for c in where]
        return side.join(other, [*same, paired], "left_semi").select(
            *[F.col(c if c == key else f"{prefix}_{c}").alias(c) for c in rows.columns])

    return found(first, second, "first").unionByName(found(second, first, "second")).distinct()
