"""Compare a Spark result with the DuckDB reference SQL kept beside the job."""

from __future__ import annotations

import glob
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "stockyard" / "plans"


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date() if v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0 else v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    try:
        from decimal import Decimal

        if isinstance(a, Decimal) or isinstance(b, Decimal):
            return Decimal(str(a)) == Decimal(str(b))
    except Exception:
        pass
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[list(columns)].itertuples(index=False, name=None)]


def assert_same(spark_df, expected: pd.DataFrame, key, rel=1e-9):
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    assert len(got) == len(expected), (len(got), len(expected))
    sort_key = lambda r: tuple((x is None, str(x)) for x in (r[columns.index(k)] for k in key))
    g = sorted(rows_of(got, columns), key=sort_key)
    e = sorted(rows_of(expected, columns), key=sort_key)
    bad = []
    for rg, re_ in zip(g, e):
        for c, a, b in zip(columns, rg, re_):
            if not _close(a, b, rel=rel):
                bad.append((c, a, b, rg[: len(key) + 1]))
    assert not bad, bad[:10]
