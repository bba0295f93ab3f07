"""Row-set comparison with a tolerance for floating-point values."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float) or isinstance(a, decimal.Decimal):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dict) or isinstance(b, dict):
        return _norm(a) == _norm(b)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return _norm(a) == _norm(b)


def rows_of(df) -> list[tuple]:
    """Collected rows as tuples, nested rows turned into dicts."""
    cols = df.columns
    return [tuple(r.asDict(recursive=True)[c] for c in cols) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    """Equal as multisets (or as sequences), floats compared within 1e-9 relative."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=lambda r: _key([_norm(x) for x in r]))
        expected = sorted(expected, key=lambda r: _key([_norm(x) for x in r]))
    for a, e in zip(actual, expected):
        assert len(a) == len(e), (a, e)
        assert all(_close(x, y) for x, y in zip(a, e)), f"row {a} != {e}"
