"""Row filters: load windows, positive measures, cleaning and NULL guards."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions import above_zero
from cabmetrics.schema import END, START, TRIP_COLUMNS

POSITIVE_COLUMNS = ("fare", "trip_miles", "trip_seconds")
WINDOW_DAYS = 31


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def monthly_starts(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    """First days of the months from ``first`` to ``last``, both included."""
    first, last = as_date(first), as_date(last)
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _midnight(day: dt.date) -> Column:
    # A UTC midnight literal; the session time zone is pinned to UTC.
    return F.lit(day.isoformat()).cast("date").cast("timestamp")


def start_range(df: DataFrame, lo: dt.date, hi: dt.date,
                ts_col: str = START) -> DataFrame:
    """Rows whose UTC start date is in ``[lo, hi)``, as a half-open timestamp
    range so that the predicate reaches the parquet scan."""
    ts = F.col(ts_col)
    return df.where((ts >= _midnight(lo)) & (ts < _midnight(hi)))


def window_filter(df: DataFrame, start: str | dt.date, days: int = WINDOW_DAYS,
                  ts_col: str = START) -> DataFrame:
    """Keep ``start <= DATE(ts) < start + days``."""
    start = as_date(start)
    return start_range(df, start, start + dt.timedelta(days=days), ts_col)


def positive_filter(df: DataFrame, cols: Iterable[str] = POSITIVE_COLUMNS) -> DataFrame:
    """Keep rows whose listed measures are all above 0; NULL and NaN fail."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        cond = cond & above_zero(c, types[c] in ("double", "float"))
    return df.where(cond)


def extract_window(source: DataFrame, start: str | dt.date,
                   days: int = WINDOW_DAYS) -> DataFrame:
    """One window's batch: the 15 columns of qualifying source rows."""
    return positive_filter(window_filter(source.select(*TRIP_COLUMNS), start, days))


def tag_windows(df: DataFrame, starts: Sequence[str | dt.date],
                days: int = WINDOW_DAYS, ts_col: str = START,
                out_col: str = "window_start") -> DataFrame:
    """One output row per (row, window containing its UTC start date).

    Windows may overlap, so a row can appear under two starts.  The windows
    are a literal array, so no join is needed; a covering range filter keeps
    predicate pushdown.
    """
    starts = sorted(as_date(s) for s in starts)
    covered = start_range(df, starts[0], starts[-1] + dt.timedelta(days=days), ts_col)
    day = F.to_date(F.col(ts_col))
    arr = F.array(*[F.lit(s.isoformat()).cast("date") for s in starts])
    inside = F.filter(arr, lambda w: (day >= w) & (day < F.date_add(w, days)))
    return covered.withColumn(out_col, F.explode(inside))


def clean_trips(df: DataFrame) -> DataFrame:
    """Rows fit for analysis: both timestamps present and positive duration,
    distance and fare.  An end before the start is kept."""
    return positive_filter(df.where(F.col(START).isNotNull() & F.col(END).isNotNull()),
                           ("trip_seconds", "trip_miles", "fare"))


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
