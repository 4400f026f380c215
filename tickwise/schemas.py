"""Explicit schemas of every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

from tickwise.config import FEATURES


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


D = T.DoubleType()
L = T.LongType()
INT = T.IntegerType()
S = T.StringType()
TS = T.TimestampType()

BARS = _struct(
    [
        ("symbol", S),
        ("ts", TS),
        ("open", D),
        ("high", D),
        ("low", D),
        ("close", D),
        ("adj_close", D),
        ("volume", L),
        ("received_at", TS),
    ]
)

TICKS = _struct(
    [
        ("tick_id", L),
        ("symbol", S),
        ("ts", TS),
        ("price", D),
        ("size", L),
        ("venue", S),
        ("trade_flag", S),
        ("received_at", TS),
    ]
)

INSTRUMENTS = _struct(
    [
        ("symbol", S),
        ("display_name", S),
        ("asset_class", S),
        ("quote_currency", S),
        ("exchange", S),
        ("session", S),
        ("tick_size", D),
        ("listed_on", T.DateType()),
        ("delisted_on", T.DateType()),
    ]
)

FORECAST_REQUESTS = _struct([("request_id", L), ("received_at", TS), ("body", S)])

MODEL_VERSIONS = _struct(
    [
        ("name", S),
        ("version", INT),
        ("stage", S),
        ("family", S),
        ("run_id", S),
        ("features", T.ArrayType(S)),
        ("coefficients", T.ArrayType(D)),
        ("intercept", D),
        ("created_at", TS),
        ("path", S),
    ]
)

EXPERIMENT_RUNS = _struct(
    [
        ("run_id", S),
        ("experiment", S),
        ("started_at", TS),
        ("lifecycle", S),
        ("status", S),
        ("family", S),
        ("train_symbol", S),
        ("test_symbol", S),
        ("params", T.MapType(S, S)),
        ("rmse", D),
        ("r2", D),
    ]
)

DRIFT_BASELINE = _struct(
    [("row_id", L), ("symbol", S), ("ts", TS)]
    + [(f, D) for f in FEATURES]
    + [("adj_close", D), ("prediction", D)]
)

PREDICTION_LOG = _struct(
    [
        ("log_id", L),
        ("model_name", S),
        ("model_version", INT),
        ("symbol", S),
        ("ts", TS),
        ("logged_at", TS),
    ]
    + [(f, D) for f in FEATURES]
    + [("prediction", D), ("actual", D)]
)

MONITOR_METRICS = _struct(
    [
        ("metric_ts", TS),
        ("prediction_drift", D),
        ("num_drifted_columns", INT),
        ("share_missing_values", D),
    ]
)

TABLES: dict[str, T.StructType] = {
    "bars": BARS,
    "ticks": TICKS,
    "instruments": INSTRUMENTS,
    "forecast_requests": FORECAST_REQUESTS,
    "model_versions": MODEL_VERSIONS,
    "experiment_runs": EXPERIMENT_RUNS,
    "drift_baseline": DRIFT_BASELINE,
    "drift_baseline_fx_crypto": DRIFT_BASELINE,
    "prediction_log": PREDICTION_LOG,
    "monitor_metrics": MONITOR_METRICS,
}
