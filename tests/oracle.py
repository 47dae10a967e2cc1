"""Run a query's reference SQL in DuckDB and compare it with the Spark result."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

PLANS = Path(__file__).resolve().parent.parent / "linkrank" / "plans"
TABLES = ["revisions", "dump_records", "state_lines", "snapshot_requests"]


def reference_sql(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return v.isoformat()
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def differences(spark_df, sql: str, tables_dir: str, keys: list[str], rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Human-readable differences between the Spark result and the SQL result (empty when equal)."""
    cols, ref = duckdb_rows(sql, tables_dir)
    got_cols = spark_df.columns
    problems = []
    if got_cols != cols:
        problems.append(f"columns {got_cols} != {cols}")
        return problems
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    ref = [tuple(_norm(x) for x in r) for r in ref]
    if not keys:
        got_sorted, ref_sorted = sorted(got, key=repr), sorted(ref, key=repr)
        if len(got_sorted) != len(ref_sorted):
            return [f"{len(got_sorted)} rows in spark, {len(ref_sorted)} in sql"]
        bad = [(a, b) for a, b in zip(got_sorted, ref_sorted) if not _close(a, b, rel)]
        return [f"spark {a} != sql {b}" for a, b in bad[:limit]]
    idx = [cols.index(k) for k in keys]
    gmap = {tuple(r[i] for i in idx): r for r in got}
    rmap = {tuple(r[i] for i in idx): r for r in ref}
    if len(gmap) != len(got):
        problems.append(f"spark result repeats a key ({len(got)} rows, {len(gmap)} keys)")
    only_g = set(gmap) - set(rmap)
    only_r = set(rmap) - set(gmap)
    if only_g:
        problems.append(f"{len(only_g)} keys only in spark, e.g. {sorted(only_g, key=repr)[:limit]}")
    if only_r:
        problems.append(f"{len(only_r)} keys only in sql, e.g. {sorted(only_r, key=repr)[:limit]}")
    bad = [k for k in set(gmap) & set(rmap) if not _close(gmap[k], rmap[k], rel)]
    for k in sorted(bad, key=repr)[:limit]:
        problems.append(f"row {k}: spark {gmap[k]} != sql {rmap[k]}")
    if len(bad) > limit:
        problems.append(f"... {len(bad)} differing rows")
    return problems
