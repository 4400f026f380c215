"""Regression metrics as aggregates: MSE, RMSE, R2, prediction variance, bias score, diagnostics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import is_finite


def usable(df: DataFrame, label: str = "actual", prediction: str = "prediction") -> DataFrame:
    """Rows whose label and prediction are both present and finite."""
    return df.where(is_finite(label) & is_finite(prediction))


def r2_from(mse: Column, var_y: Column) -> Column:
    """1 - SSE/SST, with 1 for a perfect fit and 0 otherwise when the label is constant."""
    return F.when(var_y == 0, F.when(mse == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        F.lit(1.0) - mse / var_y
    )


def regression_metrics(
    df: DataFrame,
    groups: Sequence[str] = (),
    label: str = "actual",
    prediction: str = "prediction",
) -> DataFrame:
    """n, mse, rmse, r2, variance (of predictions) and bias per group, in one aggregate.

    bias = var_pop(label) + (mean label - mean prediction)^2 - var_pop(prediction),
    the mean squared gap between the mean prediction and the labels minus the
    prediction variance.
    """
    y, p = F.col(label), F.col(prediction)
    agg = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((y - p) * (y - p)).alias("mse"),
        F.var_pop(y).alias("_vy"),
        F.var_pop(p).alias("variance"),
        F.avg(y).alias("_my"),
        F.avg(p).alias("_mp"),
        F.avg(y - p).alias("mean_error"),
    )
    return agg.select(
        *groups,
        "n",
        "mse",
        F.sqrt("mse").alias("rmse"),
        r2_from(F.col("mse"), F.col("_vy")).alias("r2"),
        "variance",
        (F.col("_vy") + (F.col("_my") - F.col("_mp")) ** 2 - F.col("variance")).alias("bias"),
        "mean_error",
    )


def prediction_diagnostics(
    df: DataFrame,
    axis: str,
    buckets: int = 10,
    label: str = "actual",
    prediction: str = "prediction",
) -> DataFrame:
    """Counts and means of label, prediction and residual in equal-width buckets of ``axis``.

    The range (two numbers) comes from one aggregate; everything else stays in
    the executors.
    """
    v = F.col(axis)
    # the range is two numbers: fetched once, then used as literals
    lo, hi = df.agg(F.min(v), F.max(v)).first()
    if lo is None:
        return df.sparkSession.createDataFrame(
            [], "axis string, bucket int, lower_edge double, rows bigint, mean_actual double, "
                "mean_prediction double, mean_residual double")
    width = hi - lo
    if width == 0:
        bucket = F.lit(1)
    else:
        bucket = F.least(F.floor((v - F.lit(lo)) / F.lit(width) * F.lit(buckets)).cast("int") + 1, F.lit(buckets))
    out = df.withColumn("bucket", bucket).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(label).alias("mean_actual"),
        F.avg(prediction).alias("mean_prediction"),
        F.avg(F.col(label) - F.col(prediction)).alias("mean_residual"),
    )
    edge = F.lit(lo) + (F.col("bucket") - 1) * F.lit(width) / F.lit(buckets)
    return out.select(
        F.lit(axis).alias("axis"),
        F.col("bucket").cast("int").alias("bucket"),
        edge.alias("lower_edge"),
        "rows",
        "mean_actual",
        "mean_prediction",
        "mean_residual",
    )
