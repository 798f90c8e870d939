import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabmetrics.operators.setops import union_all
from cabmetrics.schema import TRIP_COLUMNS
from cabmetrics.sources.csv import conform_schema


def text_row(**over):
    row = {c: None for c in TRIP_COLUMNS}
    row.update(unique_key="007", trip_start_timestamp="2023-01-05 10:15:00", trip_seconds="780.0",
               fare="12.5", company="A, \"B\" Inc")
    row.update(over)
    return tuple(row[c] for c in TRIP_COLUMNS)


def text_frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TRIP_COLUMNS))


def test_conform_schema_types_and_keeps_text(spark):
    got = conform_schema(text_frame(spark, [text_row()])).first()
    assert got["unique_key"] == "007" and got["trip_seconds"] == 780 and got["fare"] == 12.5
    assert got["trip_start_timestamp"] == dt.datetime(2023, 1, 5, 10, 15)
    assert got["trip_end_timestamp"] is None and got["company"] == 'A, "B" Inc'


@pytest.mark.parametrize("bad", [{"trip_seconds": "60.5"}, {"trip_start_timestamp": "not a time"}])
def test_conform_schema_fails_on_bad_values(spark, bad):
    with pytest.raises(Exception):
        conform_schema(text_frame(spark, [text_row(**bad)])).collect()


def test_union_all_keeps_repeats_and_nulls(spark):
    a = spark.createDataFrame([(1,), (None,)], "id bigint")
    b = spark.createDataFrame([(1,)], "id bigint")
    assert sorted(r[0] for r in union_all(a, b).collect() if r[0] is not None) == [1, 1]
    assert union_all(a, b, by_name=False).where(F.col("id").isNull()).count() == 1


def test_conform_schema_reads_empty_fields_and_long_numbers(spark):
    got = conform_schema(text_frame(spark, [text_row(trip_seconds="", fare=""), text_row(trip_seconds="9007199254740993")])).collect()
    assert got[0]["trip_seconds"] is None and got[0]["fare"] is None and got[1]["trip_seconds"] == 9007199254740993


def test_overwrite_table_replaces_all_partitions(spark, work):
    from cabmetrics.sources.tables import overwrite_table

    overwrite_table(spark.createDataFrame([(1, "a"), (2, "b")], "x int, p string"), f"{work}/t", ("p",))
    assert overwrite_table(spark.createDataFrame([(3, "b")], "x int, p string"), f"{work}/t", ("p",)).count() == 1
