"""Comparing query results with reference rows."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) if isinstance(v, float) else (1, str(v))
                 for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_match(actual, expected, ordered: bool):
    """Whether two lists of row tuples agree (doubles within a tolerance)."""
    actual = [tuple(_norm(v) for v in r) for r in actual]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    if len(actual) != len(expected):
        return False, f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_round_key)
        expected = sorted(expected, key=_round_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        if len(a) != len(e) or not all(_close(x, y) for x, y in zip(a, e)):
            return False, f"row {i}: {a} != {e}"
    return True, ""


def _round_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return tuple(out)
