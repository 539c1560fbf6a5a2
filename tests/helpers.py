"""Shared test helpers: comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("members", "payments", "user_logs", "churn_train", "churn_score")


def duckdb_with_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (2, str(v))
                 for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def same_rows(got_rows, expected_rows):
    """Pairs the two row lists after sorting; returns the unmatched rows of each side."""
    got = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    if len(got) == len(exp) and all(all(_close(a, b) for a, b in zip(g, e)) for g, e in zip(got, exp)):
        return [], []
    g_count = Counter(tuple(round(v, 5) if isinstance(v, float) else v for v in r) for r in got)
    e_count = Counter(tuple(round(v, 5) if isinstance(v, float) else v for v in r) for r in exp)
    return list((e_count - g_count).elements()), list((g_count - e_count).elements())


def assert_same_rows(spark_df, con, sql: str, max_report: int = 5) -> int:
    """The Spark rows equal the statement's rows as a multiset, column by column in order;
    doubles are compared with a tolerance for summation order."""
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    expected = result.fetchall()
    assert spark_df.columns == names, f"columns differ:\n{spark_df.columns}\n{names}"
    missing, extra = same_rows(spark_df.collect(), expected)
    if missing or extra:
        lines = [f"{len(missing)} expected rows missing, {len(extra)} unexpected rows"]
        for r in missing[:max_report]:
            lines.append(f"  missing {dict(zip(names, r))}")
        for r in extra[:max_report]:
            lines.append(f"  extra   {dict(zip(names, r))}")
        raise AssertionError("\n".join(lines))
    return len(expected)
