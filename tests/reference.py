"""Running reference SQL in DuckDB and comparing it with a Spark DataFrame."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("state_messages", "poll_snapshots", "archive_lines", "country_regions")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b) -> bool:
    """Equal values; floats equal to nine significant digits, as summation order may move the last ones."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def compare(spark_df, sql: str, folder: str, ordered: bool = False, drop: tuple[str, ...] = ()) -> list[str]:
    """Differences between a Spark result and a reference statement; empty when equal."""
    keep = [c for c in spark_df.columns if c not in drop]
    got = [tuple(_norm(v) for v in r) for r in spark_df.select(*keep).collect()]
    columns, want = duckdb_rows(sql, folder)
    want = [tuple(_norm(v) for v in r) for r in want]
    if columns != keep:
        return [f"columns differ: spark {keep} reference {columns}"]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    problems = []
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} reference {len(want)}")
    for i, (a, b) in enumerate(zip(got, want)):
        if not _same(a, b):
            problems.append(f"row {i}: spark {a} reference {b}")
            if len(problems) > 5:
                break
    return problems
