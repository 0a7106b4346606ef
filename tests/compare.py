"""Multiset comparison of result rows with a tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if v is None:
        return ("z", None)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def _key(row):
    out = []
    for tag, v in row:
        if tag == "n" and float(v).is_integer() and abs(v) < 2**53:
            out.append((tag, int(v)))
        elif tag == "n":
            out.append((tag, float(f"{v:.9g}") if math.isfinite(v) else v))
        elif v is None:
            out.append(("", ""))
        else:
            out.append((tag, v))
    return tuple((t, repr(x)) for t, x in out)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual, expected, columns=None, rel=1e-9):
    """``actual`` and ``expected`` are lists of tuples; compare as multisets."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width {len(ra)} != {len(re_)}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            name = columns[j] if columns else j
            assert _close(x, y, rel), f"row {i} column {name}: {x!r} != {y!r}\n{ra}\n{re_}"
