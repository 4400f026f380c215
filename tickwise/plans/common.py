"""Shared inputs of the jobs: tables, the bar series, features, examples, the served model."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.config import FEATURES, SERVED_MODEL, SERVED_VERSION
from tickwise.functions.columns import linear_prediction
from tickwise.operators.bars import bar_series
from tickwise.operators.datasets import (
    checked_broadcast,
    drop_incomplete,
    next_bar_label,
    select_features,
    split_from_classes,
)
from tickwise.operators.indicators import indicator_features
from tickwise.sources.tables import read_bars, read_table


def utc(y: int, mo: int, d: int, h: int = 0, mi: int = 0) -> datetime:
    return datetime(y, mo, d, h, mi, tzinfo=timezone.utc)


def series(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The clean bar series: latest revision per (symbol, ts), NaN as NULL (optionally fewer columns)."""
    return bar_series(read_bars(spark, data_dir), columns=columns)


# Bar columns the features are computed from (open and volume are not needed).
FEATURE_INPUTS = ["high", "low", "close", "adj_close"]


def features(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """All eight features on every bar of the series (with all bar columns unless ``columns``)."""
    return indicator_features(series(spark, data_dir, columns))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with all eight features and the target present."""
    return drop_incomplete(select_features(features(spark, data_dir, FEATURE_INPUTS)))


def examples(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    """Complete feature rows with the next complete row's adjusted close as ``label``."""
    return next_bar_label(complete_rows(spark, data_dir), horizon)


def split_examples(
    spark: SparkSession,
    data_dir: str,
    train=("fx",),
    test=("equity",),
    validate=("crypto", "etf"),
) -> DataFrame:
    """Examples with ``split`` from the instruments' asset classes."""
    splits = split_from_classes(read_table(spark, data_dir, "instruments"), train, test, validate)
    return examples(spark, data_dir).join(checked_broadcast(splits), "symbol", "inner")


class UnscorableModel(ValueError):
    """The requested model version does not exist or has no linear coefficients."""


def linear_model_row(spark: SparkSession, data_dir: str, name: str = SERVED_MODEL,
                     version: int = SERVED_VERSION) -> tuple[list[float], float, list[str]]:
    """Coefficients, intercept and feature names of one registered linear version.

    Only that single model-sized row reaches the driver.
    """
    rows = (
        read_table(spark, data_dir, "model_versions")
        .where((F.col("name") == name) & (F.col("version") == version))
        .select("coefficients", "intercept", "features")
        .limit(2)
        .collect()
    )
    if not rows:
        raise UnscorableModel(f"no model version {name!r} {version}")
    row = rows[0]
    if row["coefficients"] is None or row["intercept"] is None:
        raise UnscorableModel(f"model {name!r} {version} has no linear coefficients")
    return list(row["coefficients"]), float(row["intercept"]), list(row["features"] or FEATURES)


def served_prediction(spark: SparkSession, data_dir: str, name: str = SERVED_MODEL,
                      version: int = SERVED_VERSION):
    coefs, intercept, names = linear_model_row(spark, data_dir, name, version)
    return linear_prediction(coefs, intercept, names)
