"""Column expressions shared by the models.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Rounding is ``round(x * 10**p) / 10**p`` in double
arithmetic, with halves away from zero; Spark's two-argument ``round`` on a
double rounds the shortest decimal text instead and can disagree with other
engines at ties such as 1.005.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def above_zero(c: str | Column, is_double: bool = True) -> Column:
    """``c > 0`` and, for doubles, not NaN.  NULL input gives NULL, which a
    filter drops; written as plain comparisons so it reaches the scan."""
    c = col(c)
    cond = c > 0
    if is_double:
        cond = cond & ~F.isnan(c)
    return cond


def not_above_zero(c: str | Column, is_double: bool = True) -> Column:
    """True when ``c`` is NULL, NaN or not above 0 (a failed check)."""
    return ~F.coalesce(above_zero(c, is_double), F.lit(False))


def is_finite(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def round_to(x: str | Column, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero."""
    scale = float(10 ** places)
    return F.round(col(x) * F.lit(scale)) / F.lit(scale)


def time_parts(ts: str | Column) -> dict[str, Column]:
    """UTC calendar parts of a timestamp; Sunday is day 1 of the week."""
    ts = col(ts)
    return {
        "trip_date": F.to_date(ts),
        "trip_hour": F.hour(ts).cast("long"),
        "day_of_week": F.dayofweek(ts).cast("long"),
        "trip_month": F.month(ts).cast("long"),
    }


def avg_speed_mph(miles: str | Column = "trip_miles",
                  seconds: str | Column = "trip_seconds") -> Column:
    """Miles per hour to two places; NULL unless both inputs are above 0."""
    miles, seconds = col(miles), col(seconds)
    hours = seconds.cast("double") / F.lit(3600.0)
    return F.when(above_zero(seconds, False) & above_zero(miles),
                  round_to(miles / hours, 2))


def tip_percentage(tips: str | Column = "tips",
                   fare: str | Column = "fare") -> Column:
    """Tips as percent of fare to two places; 0 unless the fare is above 0."""
    tips, fare = col(tips), col(fare)
    return F.when(above_zero(fare), round_to(tips / fare * F.lit(100.0), 2)) \
        .otherwise(F.lit(0.0))


def fare_per_mile(fare: str | Column = "fare",
                  miles: str | Column = "trip_miles") -> Column:
    """Fare divided by miles to two places; NULL unless miles are above 0."""
    fare, miles = col(fare), col(miles)
    return F.when(above_zero(miles), round_to(fare / miles, 2))


def zscore(x: str | Column, mean: Column, std: Column, places: int = 4) -> Column:
    """``(x - mean) / std`` to four places; NULL when std is 0 or NULL."""
    x = col(x)
    return F.when(std != F.lit(0.0), round_to((x - mean) / std, places))


def round_ratio(num: Column, den: Column) -> Column:
    """``num / den`` for whole numbers, rounded half away from zero, exactly.

    Both operands are 64-bit integers and ``den`` is positive; the result is a
    64-bit integer computed without floating point.
    """
    num, den = num.cast("long"), den.cast("long")
    return F.signum(num).cast("long") * int_div(F.abs(num) * 2 + den, den * 2)


def int_div(a: Column, b: Column) -> Column:
    """Exact integer division of longs (Spark SQL's ``div``)."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def packed_id(column: str | Column) -> Column:
    """An id as bytes, which take half the room if it is a long digest in hexadecimal digits.

    Any text has bytes of its own, and ``plain_id`` gives it back unchanged.  The
    order is that of the texts, with digests before all others.
    """
    text = F.col(column) if isinstance(column, str) else column
    digest = F.unhex(text)
    return F.when((F.length(text) >= 32) & (F.lower(F.hex(digest)) == text), F.concat(F.expr("X'00'"), digest)) \
        .otherwise(F.concat(F.expr("X'01'"), text.cast("binary")))


def plain_id(column: str | Column) -> Column:
    """The text of a ``packed_id``."""
    packed = F.col(column) if isinstance(column, str) else column
    rest = F.substring(packed, 2, 2**31 - 1)
    return F.when(F.substring(packed, 1, 1) == F.expr("X'00'"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
