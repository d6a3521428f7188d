"""Helpers to compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

TABLES = ("meter_readings", "landing_lines", "staged_readings", "status_history", "run_schedule",
          "hourly_energy_archive")


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def rows_equal(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None, key=None):
    """Assert the Spark result and the SQL result hold the same rows (as multisets)."""
    cols = columns or spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.select(*cols).collect()]
    rel = con.sql(sql)
    ref_cols = rel.columns
    idx = [ref_cols.index(c) for c in cols]
    exp = [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if key is not None:
        got.sort(key=lambda r: _sort_key([r[i] for i in key]))
        exp.sort(key=lambda r: _sort_key([r[i] for i in key]))
    else:
        got.sort(key=_sort_key)
        exp.sort(key=_sort_key)
    bad = [(g, e) for g, e in zip(got, exp) if not rows_equal(g, e)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
