"""Helpers that compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = (
    "hire_rows",
    "wh_hires",
    "hire_files",
    "dept_source",
    "job_source",
    "wh_departments",
    "wh_jobs",
)


def data_dir(scale: str) -> str:
    """The folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every table of ``folder`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(
            tzinfo=None
        )
    if hasattr(v, "__int__") and type(v).__name__ == "Decimal":
        return float(v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, folder: str, ordered: bool = False) -> int:
    """Assert the Spark DataFrame and the DuckDB statement give the same rows.

    Column names must agree; rows are compared as multisets (or in order when
    ``ordered``). Returns the number of rows.
    """
    got = spark_df.collect()
    cols, want = duckdb_rows(sql, folder)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (
        spark_df.columns,
        cols,
    )
    got_rows = [tuple(r) for r in got]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got_rows] == [
            tuple(_norm(v) for v in r) for r in want
        ]
    g, w = normalized(got_rows), normalized(want)
    if g != w:
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
    return len(got_rows)
