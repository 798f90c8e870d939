"""The CSV hand-off: write a batch with a header and read it back typed.

The options make the round trip lossless for the trip schema: doubled
quotes inside quoted fields, no trimming of leading or trailing spaces,
quoted line breaks, and timestamps written with microseconds and offset.
Keys such as ``007`` or ``NA`` stay strings because the schema is declared,
never inferred.  An unreadable value fails the read (``FAILFAST``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmetrics.schema import TRIP_COLUMNS, TRIP_SCHEMA

#: The trip columns as text, for files whose writer did not keep to the declared types.
TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TRIP_COLUMNS])

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files with a header, replacing ``path``."""
    df.select(*TRIP_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Read a hand-off written by ``write_csv`` with the declared schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, mode="FAILFAST").csv(path)


def conform_schema(df: DataFrame, schema: T.StructType = TRIP_SCHEMA,
                   timestamp_format: str | None = None) -> DataFrame:
    """Coerce loosely typed columns (text, or doubles read from a CSV) to
    ``schema``; a value that does not convert fails the query.

    Timestamps are parsed (``timestamp_format`` or Spark's default forms);
    a whole-number column rejects a fractional value instead of truncating
    it, since ``CAST(60.5 AS BIGINT)`` would silently give 60.
    """
    out = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            text = c.cast("string")
            parsed = F.to_timestamp(text, timestamp_format) if timestamp_format else F.to_timestamp(text)
            value = F.when(text.isNull() | (text == ""), None).otherwise(
                F.coalesce(parsed, F.raise_error(F.concat(F.lit(f"bad timestamp in {field.name}: "), text))))
        elif isinstance(field.dataType, T.LongType):
            text = c.cast("string")
            whole = F.regexp_extract(text, r"^([+-]?\d+)(\.0*)?$", 1)  # keeps digits that a double would lose
            as_double = c.try_cast("double") if isinstance(df.schema[field.name].dataType, T.StringType) else c.cast("double")
            value = F.when(text.isNull() | (text == ""), None).when(whole != "", whole.cast("long")).when(
                as_double.isNull(), F.raise_error(F.concat(F.lit(f"not a number in {field.name}: "), text))).when(
                as_double != F.floor(as_double),
                F.raise_error(F.concat(F.lit(f"fractional value in {field.name}: "), c.cast("string")))
            ).otherwise(as_double.cast("long"))
        elif isinstance(field.dataType, T.DoubleType):
            value = F.when(c.cast("string") != "", c).cast(field.dataType)
        else:
            value = c.cast(field.dataType)
        out.append(value.cast(field.dataType).alias(field.name))
    return df.select(*out)
