"""Compare a Spark result with DuckDB rows as bags, floats within tolerance."""

import math
from datetime import datetime


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def assert_same_rows(got, want, columns):
    got_rows = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    want_rows = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(got_rows) == len(want_rows), f"row count {len(got_rows)} != {len(want_rows)}"
    bad = []
    for g, w in zip(got_rows, want_rows):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                if not math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6):
                    bad.append((g, w))
                    break
            elif a != b:
                bad.append((g, w))
                break
    assert not bad, f"{len(bad)} rows differ in {columns}; first: {bad[:3]}"
