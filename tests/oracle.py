"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

import taskcast.jobs

TABLES = ("task_requests", "task_production", "task_runs", "prediction_lines")
SQL_DIR = Path(taskcast.jobs.__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_matches(df, sql: str, data_dir: str) -> None:
    cols, expected = duck_rows(sql, data_dir)
    assert [c.lower() for c in cols] == df.columns
    got = multiset(tuple(r) for r in df.collect())
    want = multiset(expected)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
