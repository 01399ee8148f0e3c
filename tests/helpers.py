"""Test helpers: DuckDB over the same parquet tables, and frame comparison."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["outlet_train", "outlet_score", "oof_preds", "score_preds"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if type(v) is datetime.date:
        # Dates compare as midnight timestamps, the form DuckDB returns them in.
        return pd.Timestamp(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, cols):
    return [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v))
                 for v in row)


def assert_frames_match(spark_df: pd.DataFrame, sql_df: pd.DataFrame, rel=1e-9, abs_=1e-9):
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(sql_df.columns), (cols, list(sql_df.columns))
    a = sorted(_rows(spark_df, cols), key=_key)
    b = sorted(_rows(sql_df, cols), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if x is None or y is None:
                assert x is None and y is None, (c, ra, rb)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
