"""Monitoring jobs: accuracy of served predictions, drift against the saved baseline, dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.config import FEATURES, SERVED_MODEL, SERVED_VERSION, TARGET
from tickwise.functions.columns import is_finite, nan_to_null, utc_day, utc_day_start
from tickwise.operators import drift as dr
from tickwise.operators.datasets import checked_broadcast, complete_condition
from tickwise.operators.evaluation import prediction_diagnostics as diagnostics
from tickwise.operators.evaluation import regression_metrics, usable
from tickwise.plans.common import FEATURE_INPUTS, features, served_prediction, utc
from tickwise.session import materialize
from tickwise.sources.store import MetricsTable
from tickwise.sources.tables import read_table

LOG_KEYS = ["model_name", "model_version"]


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served predictions, a retried log_id counted once."""
    return read_table(spark, data_dir, "prediction_log").dropDuplicates(["log_id"])


def baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drift_baseline")


# --------------------------------------------------------------------------- accuracy

USABLE_LOG_SQL = """
WITH log AS (SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY logged_at) = 1),
u AS (SELECT * FROM log WHERE prediction IS NOT NULL AND actual IS NOT NULL AND isfinite(prediction) AND isfinite(actual))
"""

MSE_SQL = USABLE_LOG_SQL + """
SELECT model_name, model_version, count(*) AS n, avg((actual - prediction) * (actual - prediction)) AS mse
FROM u GROUP BY model_name, model_version"""

RMSE_SQL = USABLE_LOG_SQL + """
SELECT model_name, model_version, count(*) AS n, sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse
FROM u GROUP BY model_name, model_version"""

PREDICTION_VARIANCE_SQL = USABLE_LOG_SQL + """
SELECT model_name, model_version, count(*) AS n, var_pop(prediction) AS variance
FROM u GROUP BY model_name, model_version"""

BIAS_SCORE_SQL = USABLE_LOG_SQL + """
SELECT model_name, model_version, count(*) AS n,
       var_pop(actual) + (avg(actual) - avg(prediction)) ^ 2 - var_pop(prediction) AS bias
FROM u GROUP BY model_name, model_version"""

MISSING_SHARE_SQL = """
WITH log AS (SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY logged_at) = 1)
SELECT count(*) AS rows, count(*) * 10 AS cells,
       sum((atr IS NULL OR NOT isfinite(atr))::BIGINT + (macd_line IS NULL OR NOT isfinite(macd_line))::BIGINT
         + (signal_line IS NULL OR NOT isfinite(signal_line))::BIGINT + (macd_hist IS NULL OR NOT isfinite(macd_hist))::BIGINT
         + (return_pct IS NULL OR NOT isfinite(return_pct))::BIGINT + (upper_band IS NULL OR NOT isfinite(upper_band))::BIGINT
         + (lower_band IS NULL OR NOT isfinite(lower_band))::BIGINT + (sma IS NULL OR NOT isfinite(sma))::BIGINT
         + (prediction IS NULL OR NOT isfinite(prediction))::BIGINT + (actual IS NULL OR NOT isfinite(actual))::BIGINT
       ) AS missing_cells,
       missing_cells / (count(*) * 10.0) AS share
FROM log"""


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_metrics(usable(prediction_log(spark, data_dir)), LOG_KEYS)


def mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of served predictions per model version."""
    return _metrics(spark, data_dir).select(*LOG_KEYS, "n", "mse")


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error of served predictions per model version."""
    return _metrics(spark, data_dir).select(*LOG_KEYS, "n", "rmse")


def prediction_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance of served predictions per model version."""
    return _metrics(spark, data_dir).select(*LOG_KEYS, "n", "variance")


def bias_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias score per model version (can be negative)."""
    return _metrics(spark, data_dir).select(*LOG_KEYS, "n", "bias")


def live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily n, RMSE, R2, bias and pending predictions per model version."""
    log = prediction_log(spark, data_dir).withColumn("day", utc_day("ts"))
    return accuracy_by_day(log)


def accuracy_by_day(log: DataFrame) -> DataFrame:
    keys = [*LOG_KEYS, "day"]
    m = regression_metrics(usable(log), keys)
    pending = log.groupBy(*keys).agg(F.count_if(F.col("actual").isNull()).alias("pending"))
    return m.join(pending, keys, "left").select(*keys, "n", "rmse", "r2", "bias",
                                                F.coalesce("pending", F.lit(0)).cast("long").alias("pending"))


def prediction_diagnostics(spark: SparkSession, data_dir: str, buckets: int = 10) -> DataFrame:
    """Actual-versus-predicted data in 10 equal-width buckets of actual, sma and atr (served version)."""
    log = usable(prediction_log(spark, data_dir)).where(
        (F.col("model_name") == SERVED_MODEL) & (F.col("model_version") == SERVED_VERSION)
    )
    parts = [diagnostics(log.where(is_finite(axis)), axis, buckets) for axis in ("actual", "sma", "atr")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing cells (NULL, NaN, infinity) among features, prediction and actual."""
    return dr.missing_cells(prediction_log(spark, data_dir), [*FEATURES, "prediction", "actual"])


# --------------------------------------------------------------------------- drift


def _long_sides(spark: SparkSession, data_dir: str, current: DataFrame | None = None):
    cols = dr.monitored_columns()
    base = dr.unpivot_finite(baseline(spark, data_dir), [(n, b) for n, b, _ in cols])
    cur_df = current if current is not None else prediction_log(spark, data_dir)
    cur = dr.unpivot_finite(cur_df, [(n, c) for n, _, c in cols])
    return base, cur


def _all_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    base, cur = _long_sides(spark, data_dir)
    return dr.drift_statistics(base, cur)


def column_drift(spark: SparkSession, data_dir: str, **limits: float) -> DataFrame:
    """Chosen drift test, score, threshold and flag per monitored column.

    ``limits`` may set ``small_baseline``, ``p_value`` and ``distance``, which choose the test and decide on drift.
    """
    cols = dr.monitored_columns()
    return dr.column_drift(baseline(spark, data_dir), prediction_log(spark, data_dir), cols, **limits).select(
        "column_name", "test", "score", "threshold", "drifted"
    )


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic, p-value and flag per column."""
    s = _all_statistics(spark, data_dir)
    return s.select("column_name", F.col("ks_statistic").alias("statistic"), F.col("ks_p_value").alias("p_value"),
                    (F.col("ks_p_value") <= dr.STAT_P).alias("drifted"))


def wasserstein_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wasserstein distance, normalised score and flag per column."""
    s = _all_statistics(spark, data_dir)
    return s.select("column_name", F.col("wasserstein").alias("distance"), F.col("wasserstein_score").alias("score"),
                    (F.col("wasserstein_score") >= dr.DISTANCE).alias("drifted"))


def jensen_shannon_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jensen-Shannon distance of value frequencies and flag per column."""
    s = _all_statistics(spark, data_dir)
    return s.select("column_name", F.col("jensen_shannon").alias("score"),
                    (F.col("jensen_shannon") >= dr.DISTANCE).alias("drifted"))


def chi_square_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square goodness of fit of current counts to baseline shares per column."""
    s = _all_statistics(spark, data_dir)
    return s.select("column_name", F.col("chi_square").alias("statistic"), F.col("chi_square_p_value").alias("p_value"),
                    (F.col("chi_square_p_value") < dr.STAT_P).alias("drifted"))


def proportion_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-proportion z-test on the share of the smallest value, per column."""
    s = _all_statistics(spark, data_dir)
    return s.select("column_name", "z", F.col("z_p_value").alias("p_value"),
                    (F.col("z_p_value") < dr.STAT_P).alias("drifted"))


def dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the ten monitored columns drifted, and whether the dataset did."""
    per_col = dr.column_drift(baseline(spark, data_dir), prediction_log(spark, data_dir), dr.monitored_columns())
    return dr.dataset_drift(per_col)


def drift_report(spark: SparkSession, data_dir: str, start=None, end=None, as_of=None) -> DataFrame:
    """One monitoring row for served predictions with start <= ts < end."""
    start = start or utc(2026, 3, 2)
    end = end or utc(2026, 5, 1)
    as_of = as_of or utc(2026, 5, 1)
    cur = prediction_log(spark, data_dir).where(
        (F.col("ts") >= F.lit(start).cast("timestamp")) & (F.col("ts") < F.lit(end).cast("timestamp"))
    )
    per_col = dr.column_drift(baseline(spark, data_dir), cur, dr.monitored_columns())
    miss = dr.missing_cells(cur, [*FEATURES, "prediction", "actual"])
    # one tagged row per part, folded into a single report row by one aggregate
    parts = per_col.select(
        F.lit("col").alias("_part"), "column_name", "score", "test", "drifted", F.lit(None).cast("double").alias("share")
    ).unionByName(
        miss.select(F.lit("miss").alias("_part"), F.lit(None).cast("string").alias("column_name"),
                    F.lit(None).cast("double").alias("score"), F.lit(None).cast("string").alias("test"),
                    F.lit(None).cast("boolean").alias("drifted"), "share")
    )
    row = parts.agg(
        F.max(F.when(F.col("column_name") == "prediction", F.col("score"))).alias("prediction_drift"),
        F.sum(F.when(F.col("test").isNotNull() & F.col("drifted"), 1).otherwise(0)).alias("num_drifted_columns"),
        F.max("share").alias("share_missing_values"),
    )
    return row.select(
        F.lit(as_of).cast("timestamp").alias("metric_ts"),
        "prediction_drift",
        F.col("num_drifted_columns").cast("int"),
        "share_missing_values",
    )


def drift_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction drift of each symbol's served predictions against the whole baseline."""
    cur = prediction_log(spark, data_dir)
    cols = [("prediction", "prediction", "prediction")]
    per = dr.column_drift(baseline(spark, data_dir), cur, cols, groups=["symbol"])
    rows = cur.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    out = rows.join(per, "symbol", "left")
    return out.select("symbol", "test", "score", F.coalesce("drifted", F.lit(False)).alias("drifted"), "rows")


def drift_by_asset_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction drift of each asset class against the baseline rows of the same class.

    Both saved baselines count.  Symbols that are not in the instruments table are ignored.
    """
    classes = checked_broadcast(read_table(spark, data_dir, "instruments").select("symbol", "asset_class"))
    saved = baseline(spark, data_dir).unionByName(read_table(spark, data_dir, "drift_baseline_fx_crypto"))
    base, cur = (df.select("symbol", "prediction").join(classes, "symbol")
                 for df in (saved, prediction_log(spark, data_dir)))
    return class_drift(base, cur)


def class_drift(base: DataFrame, cur: DataFrame) -> DataFrame:
    """Drift of ``prediction`` per ``asset_class``; each class is tested as if it were a column of its own."""
    long = [df.where(is_finite("prediction")).select(F.col("asset_class").alias("column_name"),
                                                     F.col("prediction").alias("value")) for df in (base, cur)]
    tests = dr.choose_test(dr.drift_statistics(*long)).select(F.col("column_name").alias("asset_class"), "test",
                                                              "score", "drifted")
    rows = cur.groupBy("asset_class").agg(F.count(F.lit(1)).alias("rows"))
    saved = base.groupBy("asset_class").agg(F.count(F.lit(1)).alias("baseline_rows"))
    out = rows.join(saved, "asset_class", "left").join(tests, "asset_class", "left")
    return out.select("asset_class", "test", "score", F.coalesce("drifted", F.lit(False)).alias("drifted"),
                      F.coalesce("baseline_rows", F.lit(0)).cast("long").alias("baseline_rows"), "rows")


def approx_drift_quantile_grid(spark: SparkSession, data_dir: str, points: int = 1000) -> DataFrame:
    """KS statistic and Wasserstein score from 1,000-point quantile summaries of each side."""
    base, cur = _long_sides(spark, data_dir)
    return dr.quantile_grid_drift(base, cur, points)


def daily_drift(current: DataFrame, base: DataFrame | dr.BaselineIndex, target_current: str, day_col: str = "day") -> DataFrame:
    """Per day: prediction drift score, number of drifted columns, missing share, rows."""
    cols = dr.monitored_columns(target_current=target_current)
    per = dr.column_drift(base, current, cols, groups=[day_col])
    pred = per.where(F.col("column_name") == "prediction").select(day_col, F.col("score").alias("prediction_drift"))
    counts = dr.dataset_drift(per, [day_col]).select(day_col, F.col("drifted_columns").alias("num_drifted_columns"))
    return pred.join(counts, day_col, "full_outer")


def drift_monitoring_backfill(spark: SparkSession, data_dir: str, table_path: str | None = None,
                              recreate: bool = True, index_path: str | None = None) -> DataFrame:
    """One drift-metrics row per UTC day of bars, scored by the served model, written to the metrics table.

    ``index_path`` names the index that ``baseline_snapshot`` stored; without it the saved baseline is indexed here.
    """
    feats = materialize(features(spark, data_dir, FEATURE_INPUTS).withColumn("day", utc_day_start("ts")))
    complete = feats.where(complete_condition()).withColumn("prediction", served_prediction(spark, data_dir))
    columns = dr.monitored_columns(target_current=TARGET)
    index = dr.BaselineIndex.load(spark, index_path) if index_path else dr.monitored_index(baseline(spark, data_dir), columns)
    drift = daily_drift(complete, index, TARGET)
    days = complete.select("day").distinct()
    miss = dr.missing_cells(feats, [*FEATURES, TARGET], ["day"]).select("day", F.col("share").alias("share_missing_values"))
    rows = days.join(drift, "day", "left").join(miss, "day", "left").select(
        F.col("day").alias("metric_ts"),
        "prediction_drift",
        F.coalesce("num_drifted_columns", F.lit(0)).cast("int").alias("num_drifted_columns"),
        "share_missing_values",
    )
    table = MetricsTable.at(spark, table_path, "drift_metrics")
    if recreate:
        table.recreate()
    table.replace_periods(rows)
    return table.read()


# Dashboard panels: each stored metric with its timestamp, the 50 earliest rows per panel.
DRIFT_DASHBOARD_SQL = """
WITH m AS (SELECT DISTINCT * FROM monitor_metrics),
p AS (
  SELECT 'prediction_drift' AS panel, metric_ts, CASE WHEN isnan(prediction_drift) THEN NULL ELSE prediction_drift END AS value FROM m
  UNION ALL SELECT 'num_drifted_columns', metric_ts, num_drifted_columns::DOUBLE FROM m
  UNION ALL SELECT 'share_missing_values', metric_ts, CASE WHEN isnan(share_missing_values) THEN NULL ELSE share_missing_values END FROM m
),
r AS (SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY metric_ts, value NULLS LAST)::INT AS rank, metric_ts, value FROM p)
SELECT * FROM r WHERE rank <= 50"""


def drift_dashboard(spark: SparkSession, data_dir: str, rows: int = 50) -> DataFrame:
    """The three dashboard panels, 50 earliest rows each."""
    m = read_table(spark, data_dir, "monitor_metrics").distinct()
    panels = []
    for name in ("prediction_drift", "num_drifted_columns", "share_missing_values"):
        panels.append(m.select(F.lit(name).alias("panel"), "metric_ts",
                               nan_to_null(F.col(name).cast("double")).alias("value")))
    p = panels[0].unionByName(panels[1]).unionByName(panels[2])
    w = Window.partitionBy("panel").orderBy(F.col("metric_ts").asc(), F.col("value").asc_nulls_last())
    ranked = p.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= rows)
    return ranked.select("panel", F.col("rank").cast("int"), "metric_ts", "value")
