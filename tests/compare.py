"""Row comparison that tolerates float noise and ignores order."""

from __future__ import annotations

import datetime as dt
import math


def norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def normalised(rows, digits: int = 9) -> list[tuple]:
    return sorted((tuple(norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same_rows(actual, expected, digits: int = 9) -> None:
    a, e = normalised(actual, digits), normalised(expected, digits)
    if a != e:
        only_a = [r for r in a if r not in e][:5]
        only_e = [r for r in e if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(e)} rows; only in result {only_a}; only expected {only_e}")
