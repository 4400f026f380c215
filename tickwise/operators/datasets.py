"""From features to supervised examples: selection, completeness, labels, splits, expansions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.config import BROADCAST_ROW_LIMIT, CHUNK_PRESENT_ROWS, FEATURES, TARGET
from tickwise.functions.columns import is_missing
from tickwise.operators.ordering import next_in_order, nth_next

FEATURE_ROW = ["symbol", "ts", *FEATURES, TARGET]


def select_features(features: DataFrame) -> DataFrame:
    """symbol, ts, the eight features in model order, then the target price."""
    return features.select(*FEATURE_ROW)


def complete_condition(columns: Sequence[str] = (*FEATURES, TARGET)) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~is_missing(c)
    return cond


def drop_incomplete(df: DataFrame, columns: Sequence[str] = (*FEATURES, TARGET)) -> DataFrame:
    """Rows whose given columns are all present and not NaN (infinity is kept)."""
    return df.where(complete_condition(columns))


def next_bar_label(
    complete: DataFrame,
    horizon: int = 1,
    price: str = TARGET,
    chunk_rows: int = CHUNK_PRESENT_ROWS,
) -> DataFrame:
    """Pair each complete row with ``price`` of the ``horizon``-th next complete row of its symbol.

    Rows without such a successor (the last ``horizon`` of each symbol) are dropped.
    """
    if horizon == 1:
        labelled = next_in_order(complete, "symbol", "ts", price, "label")
    else:
        labelled = nth_next(complete, "symbol", "ts", price, horizon, "label", chunk_rows)
    return labelled.where(F.col("label").isNotNull())


def join_target(features_without_target: DataFrame, series: DataFrame, target: str = TARGET) -> DataFrame:
    """Attach ``target`` from the bar series to feature rows on (symbol, ts)."""
    right = series.select("symbol", "ts", target)
    return features_without_target.join(right, ["symbol", "ts"], "inner")


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after counting it; above ``limit`` rows it joins by shuffle."""
    return F.broadcast(df) if df.count() <= limit else df


def split_from_classes(
    instruments: DataFrame,
    train: Sequence[str] = ("fx",),
    test: Sequence[str] = ("equity",),
    validate: Sequence[str] = ("crypto", "etf"),
) -> DataFrame:
    """(symbol, split) from asset classes; symbols of other classes get no row."""
    ac = F.col("asset_class")
    split = (
        F.when(ac.isin(list(train)), F.lit("train"))
        .when(ac.isin(list(test)), F.lit("test"))
        .when(ac.isin(list(validate)), F.lit("validate"))
    )
    return instruments.select("symbol", split.alias("split")).where(F.col("split").isNotNull())


def split_by_symbol(examples: DataFrame, splits: DataFrame) -> DataFrame:
    """Examples of listed symbols with their ``split``; unlisted symbols are dropped."""
    return examples.join(checked_broadcast(splits), "symbol", "inner")


def monomial_terms(names: Sequence[str], degree: int) -> list[tuple[str, ...]]:
    """All monomials up to ``degree``: (), then single names, then sorted products, in order."""
    terms: list[tuple[str, ...]] = [()]
    for d in range(1, degree + 1):
        terms += list(combinations_with_replacement(list(names), d))
    return terms


def term_column(term: tuple[str, ...]) -> Column:
    if not term:
        return F.lit(1.0)
    expr = F.col(term[0])
    for n in term[1:]:
        expr = expr * F.col(n)
    return expr


def term_name(term: tuple[str, ...]) -> str:
    return "1" if not term else "*".join(term)


def polynomial_features(df: DataFrame, degree: int = 2, names: Sequence[str] = FEATURES) -> DataFrame:
    """``terms``: every monomial of the features up to ``degree``, constant first."""
    return df.withColumn("terms", F.array(*[term_column(t) for t in monomial_terms(names, degree)]))


def expand_terms(df: DataFrame, degree: int, names: Sequence[str] = FEATURES) -> tuple[DataFrame, list[str]]:
    """Polynomial terms as named columns ``t0 .. tk`` (for fitting); returns the names."""
    terms = monomial_terms(names, degree)
    cols = {f"t{i}": term_column(t) for i, t in enumerate(terms)}
    return df.withColumns(cols), list(cols)


# Vendor and legacy spellings of the bar and feature columns, mapped to ours.
LEGACY_NAMES = {
    "Datetime": "ts",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
    "ATR": "atr",
    "MACD_Line": "macd_line",
    "Signal_Line": "signal_line",
    "MACD_Histogram": "macd_hist",
    "Daily Return": "return_pct",
    "Daily_Return": "return_pct",
    "Upper Band": "upper_band",
    "Upper_Band": "upper_band",
    "Lower Band": "lower_band",
    "Lower_Band": "lower_band",
    "Simple Moving Avg": "sma",
    "Simple_Moving_Avg": "sma",
}


class UnknownColumn(ValueError):
    """A column name is neither a standard nor a known legacy spelling."""


def normalize_columns(df: DataFrame, standard: Sequence[str]) -> DataFrame:
    """Rename legacy spellings to standard names; any other unknown name fails."""
    allowed = set(standard)
    mapping = {}
    for c in df.columns:
        if c in allowed:
            continue
        if c in LEGACY_NAMES and LEGACY_NAMES[c] in allowed:
            mapping[c] = LEGACY_NAMES[c]
        else:
            raise UnknownColumn(f"unknown column {c!r}")
    out = df.withColumnsRenamed(mapping)
    missing = [c for c in standard if c not in out.columns]
    if missing:
        raise UnknownColumn(f"columns not found after renaming: {missing}")
    return out.select(*standard)
