"""Helpers for tests: run equivalent SQL with DuckDB and compare multisets of rows."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

RAW_TABLES = ("registrations", "launches", "video_actions", "uploads", "nation")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        r = round(f, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalized(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, sql: str, folder: str, columns: list[str] | None = None) -> None:
    """The Spark DataFrame and the DuckDB query hold the same multiset of rows.

    Doubles are compared to about 6 decimals: rows are ordered on values rounded to
    4 decimals, then matched pairwise with a small tolerance.
    """
    cols, expected = duck_rows(sql, folder)
    names = columns or cols
    actual = [tuple(r[c] for c in names) for r in df.select(*names).collect()]
    if columns:
        idx = [cols.index(c) for c in names]
        expected = [tuple(r[i] for i in idx) for r in expected]
    if len(actual) != len(expected):
        raise AssertionError(f"{len(actual)} rows vs {len(expected)} expected")
    key = lambda r: tuple((x is None, repr(x)) for x in (_norm(v, 4) for v in r))
    a = sorted((tuple(_norm(v, 9) for v in r) for r in actual), key=key)
    e = sorted((tuple(_norm(v, 9) for v in r) for r in expected), key=key)
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y)]
    if bad:
        raise AssertionError(f"{len(bad)} of {len(a)} rows differ; first: {bad[:3]}")
