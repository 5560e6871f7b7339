"""Row comparison helpers for tests."""

from __future__ import annotations

import decimal
import math


def norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 2)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 2)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in row) for row in rows), key=_key)


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, e = normalized(actual), normalized(expected)
    if a != e:
        only_a = [r for r in a if r not in e][:5]
        only_e = [r for r in e if r not in a][:5]
        raise AssertionError(f"{label}: {len(a)} vs {len(e)} rows; only actual {only_a}; only expected {only_e}")
