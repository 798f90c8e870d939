"""Small builders shared by the tests."""

import datetime as dt

from cabmetrics.schema import TRIP_COLUMNS, TRIP_SCHEMA


def trip(key, start, seconds=600, miles=2.0, fare=10.0, tips=1.0, end="auto", company="Acme Cab",
         payment="Cash", taxi="t1", total="auto", tolls=0.0, extras=0.0, pickup=8.0, dropoff=32.0):
    """A source row; ``start`` is 'YYYY-MM-DD HH:MM[:SS]' in UTC."""
    s = dt.datetime.fromisoformat(start) if isinstance(start, str) else start
    e = s + dt.timedelta(seconds=seconds or 0) if end == "auto" else end
    t = (fare or 0) + (tips or 0) + tolls + extras if total == "auto" else total
    return (key, taxi, s, e, seconds, miles, pickup, dropoff, fare, tips, tolls, extras, t, payment, company)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


__all__ = ["TRIP_COLUMNS", "trip", "trips_df"]
