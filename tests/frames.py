"""Order-insensitive comparison of query results with tolerance for floats."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("bookings", "bookings_baseline", "meter_readings", "contacts_raw", "upload_files")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple("" if v is None else (f"{v:.6g}" if isinstance(v, float) else repr(v)) for v in row)


def same_value(a, b, rel=1e-7, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def diff_rows(got: list[tuple], want: list[tuple], limit: int = 5) -> list[str]:
    """Human-readable differences; empty when both multisets agree."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    if len(g) != len(w):
        return [f"row count {len(g)} != {len(w)}"]
    out = []
    for a, b in zip(g, w):
        if not (len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))):
            out.append(f"got {a!r}\n want {b!r}")
            if len(out) >= limit:
                break
    return out
