"""Comparing a Spark result with the same result stated in DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TABLES = (
    "weekly_panel", "sheet_cells", "products", "regions", "model_trees", "model_inputs", "submissions",
    "procurement_lines", "lineitem",
)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float) and v == 0:
        return 0.0
    return v


def _key(row):
    out = []
    for x in row:
        if isinstance(x, float) and not math.isnan(x):
            out.append((False, "f", f"{x:.5g}"))
        else:
            out.append((x is None, str(type(x)), str(x)))
    return tuple(out)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, limit: int = 5) -> list[str]:
    """Human-readable differences between two results; empty when equal.

    Rows are matched after sorting; floats compare with a relative tolerance.
    """
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if list(s_cols) != list(d_cols):
        return [f"columns differ: {s_cols} vs {d_cols}"]
    a = sorted((tuple(norm(x) for x in r) for r in s_rows), key=_key)
    b = sorted((tuple(norm(x) for x in r) for r in d_rows), key=_key)
    if len(a) != len(b):
        return [f"row counts differ: {len(a)} vs {len(b)}"]
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    return [f"rows differ: spark {x} vs duckdb {y}" for x, y in bad[:limit]]
