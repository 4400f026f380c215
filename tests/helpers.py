"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pandas as pd

BAR_SCHEMA = (
    "symbol string, ts timestamp, open double, high double, low double, close double, "
    "adj_close double, volume bigint"
)


def bars_frame(spark, rows):
    """Bars from (symbol, minute offset, high, low, close, adj_close) tuples, 5-minute spacing."""
    start = datetime(2026, 3, 2, 14, 30, tzinfo=timezone.utc)
    data = [
        (s, start + timedelta(minutes=5 * i), None if c is None else float(c),
         None if h is None else float(h), None if lo is None else float(lo),
         None if c is None else float(c), None if x is None else float(x), 100)
        for s, i, h, lo, c, x in rows
    ]
    return spark.createDataFrame(data, BAR_SCHEMA)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, date) and not isinstance(v, datetime):
        return datetime(v.year, v.month, v.day)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, keys: list[str], rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> None:
    """Same rows by key; floats compared with a tolerance, NULL equal to NaN."""
    cols = list(left.columns)
    assert sorted(cols) == sorted(right.columns), (cols, list(right.columns))
    lrows = sorted(rows_of(left, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in keys))
    rrows = sorted(rows_of(right, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in keys))
    assert len(lrows) == len(rrows), (len(lrows), len(rrows))
    for a, b in zip(lrows, rrows):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, a, b)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (c, x, y, a, b)
            else:
                assert x == y, (c, x, y, a, b)
