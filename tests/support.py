"""Helpers shared by the tests: data folders, DuckDB views and order-insensitive comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "visa_cases", "employer_aliases", "posts", "artists", "album_pages", "tracks", "track_lookups",
    "track_features", "audio_features", "snapshots", "employees",
]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; it must be given, there is no default."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _rounded(x, digits: int):
    if isinstance(x, float):
        return round(x, digits - 2) + 0.0
    if isinstance(x, tuple):
        return tuple(_rounded(v, digits) for v in x)
    return x


def _key(row, digits: int = 6):
    return tuple((x is None, str(type(x)), _rounded(x, digits) if x is not None else 0) for x in row)


def normalize(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, 12) for v in r) for r in rows]
    return sorted(out, key=lambda r: _key(r, digits))


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return normalize([tuple(r) for r in df.collect()], digits)


def sql_rows(con, sql: str, digits: int = 6) -> list[tuple]:
    return normalize(con.execute(sql).fetchall(), digits)


def _close(a, b, digits: int) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=10 ** -(digits + 3), abs_tol=10 ** -(digits + 3))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    got = spark_rows(df, digits)
    want = sql_rows(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert _close(g, w, digits), f"row {i}: {g} != {w}"
