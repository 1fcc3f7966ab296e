"""Multiset comparison of a Spark result with a DuckDB statement over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("booking", "company", "users", "upload_lines", "front_desk_account")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)]


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def assert_same_rows(spark_df, pdf: pd.DataFrame, ordered: bool = False):
    got_cols = [c.lower() for c in spark_df.columns]
    exp_cols = [c.lower() for c in pdf.columns]
    assert got_cols == exp_cols, f"columns differ: {got_cols} vs {exp_cols}"
    got = rows_of_spark(spark_df)
    exp = rows_of_pandas(pdf)
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    for i, (a, b) in enumerate(zip(got, exp)):
        assert a == b, f"row {i} differs: {a} vs {b}"
