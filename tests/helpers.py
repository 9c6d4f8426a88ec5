"""Comparison helpers for tests."""

import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _sort_key(row):
    return repr(tuple(float(f"{x:.5g}") if isinstance(x, float) and math.isfinite(x) else x for x in row))


def same_rows(a, b, rel=1e-7):
    """Multisets of rows equal up to float rounding; returns (ok, detail)."""
    a = sorted((tuple(_norm(x) for x in r) for r in a), key=_sort_key)
    b = sorted((tuple(_norm(x) for x in r) for r in b), key=_sort_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, float):
                if not (u == w or math.isclose(u, w, rel_tol=rel, abs_tol=1e-9)):
                    return False, f"{x} != {y}"
            elif u != w:
                return False, f"{x} != {y}"
    return True, ""


def duck_views(con, tables_dir):
    for t in ("yellow_trips", "green_trips", "yellow_refunds", "green_refunds", "emission_factors"):
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
