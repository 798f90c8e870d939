"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("taxi_trips", "loaded_trips", "window_extracts")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _cell(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.isoformat()
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x, places) for x in v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def rows_of(pdf: pd.DataFrame, places: int) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False):
        out.append(tuple(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist")
                                  and pd.isna(x) and not (isinstance(x, float) and math.isnan(x)))
                         else _cell(x, places) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, places: int) -> list[tuple]:
    pdf = pd.DataFrame([r.asDict(recursive=True).values() for r in df.collect()],
                       columns=df.columns)
    return rows_of(pdf, places)


def compare(df, tables_dir: str, sql: str, places: int = 9) -> tuple[bool, str]:
    """(same, message): equal multisets of rows after rounding doubles."""
    got = spark_rows(df, places)
    want_pdf = duck(tables_dir, sql)
    if list(want_pdf.columns) != list(df.columns):
        return False, f"columns differ: {list(df.columns)} vs {list(want_pdf.columns)}"
    want = rows_of(want_pdf, places)
    if len(got) != len(want):
        return False, f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for a, b in zip(got, want):
        if a != b:
            return False, f"first difference:\n  spark  {a}\n  duckdb {b}"
    return True, f"{len(got)} rows equal"
