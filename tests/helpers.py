"""Comparison of Spark results with DuckDB reference SQL, as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb


def norm(v):
    if v is None:
        return None
    try:
        import pandas as pd

        if v is pd.NaT:
            return None
        if isinstance(v, pd.Timestamp):
            v = v.to_pydatetime()
    except ImportError:
        pass
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def rows(cols, records):
    return sorted((tuple(norm(r[c]) for c in cols) for r in records), key=repr)


def duck(root: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{root}/{f}'")
    return con.execute(sql).fetchdf().to_dict("records")


def assert_same_as_sql(df, root: str, sql: str):
    got = [r.asDict(recursive=False) for r in df.collect()]
    exp = duck(root, sql)
    cols = df.columns
    a, b = rows(cols, got), rows(cols, exp)
    assert len(a) == len(b), (len(a), len(b))
    if a != b:
        only_a = [x for x in a if x not in set(b)][:3]
        only_b = [x for x in b if x not in set(a)][:3]
        raise AssertionError(f"differs: spark-only {only_a} sql-only {only_b}")
