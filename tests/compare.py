"""Row-set comparison of a Spark result with a DuckDB result, tolerant to float summation order."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(
    result: DataFrame,
    con: duckdb.DuckDBPyConnection,
    sql: str,
    *,
    rel: float = 1e-9,
    abs_: float = 1e-12,
    ignore: Iterable[str] = (),
    ordered: bool = False,
) -> int:
    """Assert equal columns and equal multisets of rows; returns the row count."""
    expected_rel = con.execute(sql)
    exp_cols = [d[0] for d in expected_rel.description]
    expected = [tuple(_norm(v) for v in r) for r in expected_rel.fetchall()]
    assert result.columns == exp_cols, f"columns differ: {result.columns} vs {exp_cols}"
    got = [tuple(_norm(v) for v in r) for r in result.collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    skip = {exp_cols.index(c) for c in ignore}
    if not ordered:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for g, e in zip(got, expected):
        for i, (a, b) in enumerate(zip(g, e)):
            if i in skip:
                continue
            assert _close(a, b, rel, abs_), f"column {exp_cols[i]}: {a!r} != {b!r}\n got {g}\n exp {e}"
    return len(got)
