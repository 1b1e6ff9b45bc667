"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("bronze_postings", "api_pages", "posting_vectors", "judge_replies",
          "evaluation_history", "reprocess_queue", "feedback_history")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (float, np.floating)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        # Sums of doubles depend on the order rows are added.
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _order(row):
    return tuple((0, repr(x)) if not isinstance(x, float) else (1, "") for x in row) + \
        tuple(x for x in row if isinstance(x, float))


def compare(df, con, sql: str, columns=None) -> tuple[Counter, Counter]:
    """(rows only in Spark, rows only in DuckDB) over ``columns`` (default: all of df's).

    Rows are paired after sorting on their non-float values; doubles then
    match within a relative 1e-9.
    """
    columns = list(columns or df.columns)
    spark_rows = sorted((tuple(norm(v) for v in r) for r in df.select(*columns).collect()),
                        key=_order)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    ref_rows = sorted((tuple(norm(r[i]) for i in idx) for r in cur.fetchall()), key=_order)
    if len(spark_rows) == len(ref_rows) and all(_close(a, b) for a, b in zip(spark_rows, ref_rows)):
        return Counter(), Counter()
    only_spark = Counter(spark_rows) - Counter(ref_rows)
    only_ref = Counter(ref_rows) - Counter(spark_rows)
    return only_spark or Counter({"row count or order differs": 1}), only_ref
