"""Audits of the stored trips: against the source, their routes and company names."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.schema import KEY, START, TRIP_COLUMNS

AREAS = ["pickup_community_area", "dropoff_community_area"]
#: The characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def stale_stored_trips(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Stored trips that the source no longer delivers, or only with other values.

    ``status`` is ``withdrawn`` or ``changed``; ``changed_columns`` lists the
    columns whose stored value none of the key's source rows has.  Repeated
    stored rows are each returned.  Rows without a key are not compared.
    """
    own = stored.where(F.col(KEY).isNotNull()).groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    now = source.select(*[F.col(c).alias(f"_now_{c}") for c in TRIP_COLUMNS]).distinct()
    same = {c: F.col(c).eqNullSafe(F.col(f"_now_{c}")) for c in TRIP_COLUMNS}
    every = F.lit(True)
    for equal in same.values():
        every = every & equal
    found = own.join(now, F.col(KEY) == F.col(f"_now_{KEY}"), "left").groupBy(*TRIP_COLUMNS, "_copies").agg(
        F.count(f"_now_{KEY}").alias("_rows"), F.bool_or(every).alias("_current"),
        *[F.bool_or(equal).alias(f"_has_{c}") for c, equal in same.items()])
    changed = F.array_compact(F.array(*[F.when(~F.col(f"_has_{c}"), F.lit(c)) for c in TRIP_COLUMNS]))
    gone = F.col("_rows") == 0
    return found.where(~F.col("_current")).select(
        KEY, START, "fare", "trip_total", F.when(gone, "withdrawn").otherwise("changed").alias("status"),
        F.when(~gone, changed).alias("changed_columns"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_copy")).drop("_copy")


def fare_versus_route(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each trip's fare against the exact median fare of its pickup and dropoff area.

    The median is found from the number of trips per fare, so a busy route is
    summed up before it is shuffled.  Trips without both areas are left out.
    """
    trips = staged.where(" AND ".join(f"{a} IS NOT NULL AND NOT isnan({a})" for a in AREAS))
    routes = trips.groupBy(*AREAS).agg(F.count(F.lit(1)).cast("long").alias("route_trips"),
                                       F.median("fare").alias("route_median_fare"))
    return trips.join(routes, AREAS).select(
        KEY, *keep, *AREAS, "fare", "route_trips", "route_median_fare",
        (F.col("fare") / F.col("route_median_fare")).alias("fare_ratio"))


def _plain(name: str) -> str:
    text = unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower())
    return re.sub(f"[{WHITE_SPACE}]+", " ", text).strip(" ")


def company_names(staged: DataFrame) -> DataFrame:
    """Map each spelling of a company to its most frequent one.

    Spellings are the same company if they agree without regard to case,
    Unicode composition, outer white space and the kind and length of inner
    white space.  Ties go to the spelling that comes first.
    """
    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(_plain)

    spellings = staged.where(F.col("company").isNotNull()).groupBy("company").agg(
        F.count(F.lit(1)).cast("long").alias("trips"))
    order = Window.partitionBy("_plain").orderBy(F.desc("trips"), "company")
    return spellings.withColumn("_plain", plain("company")).select(
        "company", F.first("company").over(order).alias("company_name"), "trips")
