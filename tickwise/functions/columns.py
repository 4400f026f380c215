"""Column-level helpers: missing values, UTC days, linear predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, infinity included, is kept."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_missing(c: str | Column) -> Column:
    """NULL or NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def is_finite(c: str | Column) -> Column:
    """Present, not NaN, not infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def is_missing_or_infinite(c: str | Column) -> Column:
    return ~is_finite(c)


def linear_prediction(coefficients: Sequence[float], intercept: float, features: Sequence[str]) -> Column:
    """intercept + sum of w_i * feature_i for coefficients known on the driver.

    A feature may be a product of columns, written ``atr*sma``; ``1`` is the constant term.
    """
    expr = F.lit(float(intercept))
    for w, f in zip(coefficients, features):
        term = F.lit(float(w))
        for name in f.split("*"):
            term = term if name == "1" else term * F.col(name)
        expr = expr + term
    return expr


def utc_day(c: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(c)) / F.lit(86400)).cast("int"))


def utc_day_start(c: str | Column) -> Column:
    """Midnight UTC of the timestamp's day."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col(c)) / F.lit(86400)) * F.lit(86400))
