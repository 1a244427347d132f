"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from ordermarts.sources.reader import BOOKING_SCHEMAS, SOURCE_NAMES, source_path


def duckdb_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A fresh in-process database with the sources as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*SOURCE_NAMES, *BOOKING_SCHEMAS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_path(base_dir, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):  # numpy scalars
        return _norm(v.item())
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, round(v, 4)))
        elif isinstance(v, (int, bool)):
            key.append((1, float(v)))
        else:
            key.append((2, str(v)))
    return key


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff(spark_result, duck_result, ignore: tuple[str, ...] = ()) -> str | None:
    """None when equal; otherwise a short description of the first difference."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if list(s_cols) != list(d_cols):
        return f"columns differ:\n spark {s_cols}\n duck  {d_cols}"
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    s = sorted((tuple(r[i] for i in keep) for r in s_rows), key=_sort_key)
    d = sorted((tuple(r[i] for i in keep) for r in d_rows), key=_sort_key)
    if len(s) != len(d):
        return f"row counts differ: spark {len(s)} duck {len(d)}"
    names = [s_cols[i] for i in keep]
    bad = 0
    first = None
    for a, b in zip(s, d):
        for name, x, y in zip(names, a, b):
            if not _close(x, y):
                bad += 1
                if first is None:
                    first = f"column {name}: spark {x!r} duck {y!r}\n spark row {a}\n duck row  {b}"
                break
    if bad:
        return f"{bad} rows differ; first: {first}"
    return None
