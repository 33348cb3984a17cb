"""Row-set comparison of a Spark result with a reference result.

Rows compare as multisets. Timestamps are compared as UTC instants,
decimals and doubles numerically (doubles to a relative tolerance), so
results from engines with different number and time types line up.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def _key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def diff(left: list[tuple], right: list[tuple], rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two row multisets; empty when they match."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) >= limit:
                break
    return problems
