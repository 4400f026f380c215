"""Jobs compared with their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tickwise.plans import features, monitoring, quality, serving

from helpers import assert_same_rows

TABLES = ["bars", "ticks", "instruments", "forecast_requests", "model_versions", "experiment_runs",
          "drift_baseline", "prediction_log", "monitor_metrics"]

CASES = [
    ("pct_return", features.pct_return, features.PCT_RETURN_SQL, ["symbol", "ts"]),
    ("sma", features.sma, features.SMA_SQL, ["symbol", "ts"]),
    ("rolling_std", features.rolling_std, features.ROLLING_STD_SQL, ["symbol", "ts"]),
    ("bollinger_bands", features.bollinger_bands, features.BOLLINGER_BANDS_SQL, ["symbol", "ts"]),
    ("true_range", features.true_range, features.TRUE_RANGE_SQL, ["symbol", "ts"]),
    ("atr", features.atr, features.ATR_SQL, ["symbol", "ts"]),
    ("latest_bands_and_atr", features.latest_bands_and_atr, features.LATEST_BANDS_AND_ATR_SQL, ["symbol"]),
    ("recent_history", features.recent_history, features.RECENT_HISTORY_SQL, ["symbol", "ts"]),
    ("mse", monitoring.mse, monitoring.MSE_SQL, ["model_name", "model_version"]),
    ("rmse", monitoring.rmse, monitoring.RMSE_SQL, ["model_name", "model_version"]),
    ("prediction_variance", monitoring.prediction_variance, monitoring.PREDICTION_VARIANCE_SQL,
     ["model_name", "model_version"]),
    ("bias_score", monitoring.bias_score, monitoring.BIAS_SCORE_SQL, ["model_name", "model_version"]),
    ("missing_share", monitoring.missing_share, monitoring.MISSING_SHARE_SQL, ["rows"]),
    ("drift_dashboard", monitoring.drift_dashboard, monitoring.DRIFT_DASHBOARD_SQL, ["panel", "rank"]),
    ("latest_versions", serving.latest_versions, serving.LATEST_VERSIONS_SQL, ["name", "stage"]),
    ("top_runs", serving.top_runs, serving.TOP_RUNS_SQL, ["rank"]),
    ("daily_rmse_report", serving.daily_rmse_report, serving.DAILY_RMSE_REPORT_SQL, ["experiment", "day"]),
    ("null_counts", quality.null_counts, quality.NULL_COUNTS_SQL, ["column_name"]),
    ("reconcile_ticks_with_bars", quality.reconcile_ticks_with_bars, quality.RECONCILE_SQL, ["symbol"]),
    ("tick_quality_report", quality.tick_quality_report, quality.TICK_QUALITY_REPORT_SQL, ["symbol"]),
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name, job, sql, keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, scale, name, job, sql, keys):
    data_dir = os.path.join(data_root, scale)
    got = job(spark, data_dir).toPandas()
    want = duck(data_dir).execute(sql).fetchdf()
    want = want[list(got.columns)]
    assert_same_rows(got, want, keys, rel=1e-9, abs_tol=1e-9)


def test_odd_tables_match_sql(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    if not os.path.isdir(data_dir):
        pytest.skip("no odd tables next to the scale folders")
    for name, job, sql, keys in CASES:
        got = job(spark, data_dir).toPandas()
        want = duck(data_dir).execute(sql).fetchdf()[list(got.columns)]
        assert_same_rows(got, want, keys, rel=1e-9, abs_tol=1e-9)
