"""Serving and model-selection jobs: scoring, forecasts, requests, registry queries, promotion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.config import SERVED_MODEL, SERVED_VERSION
from tickwise.functions.columns import is_finite, is_missing, linear_prediction, nan_to_null, utc_day
from tickwise.operators.datasets import checked_broadcast
from tickwise.operators.evaluation import regression_metrics, usable
from tickwise.operators.indicators import latest_row
from tickwise.operators.ordering import latest_by
from tickwise.operators.requests import requests_over_bars, response_json
from tickwise.plans.common import complete_rows, examples, served_prediction
from tickwise.plans.monitoring import prediction_log
from tickwise.session import materialize, scratch_path
from tickwise.sources.store import append_runs
from tickwise.sources.tables import read_table

LATEST_VERSIONS_SQL = """
SELECT name, stage, version, run_id, family, created_at FROM model_versions
QUALIFY row_number() OVER (PARTITION BY name, stage ORDER BY version DESC) = 1"""

TOP_RUNS_SQL = """
SELECT row_number() OVER (ORDER BY CASE WHEN rmse IS NULL OR isnan(rmse) THEN 1 ELSE 0 END,
                                   CASE WHEN isnan(rmse) THEN NULL ELSE rmse END, run_id)::INT AS rank,
       run_id, rmse, family
FROM experiment_runs WHERE experiment = 'next_bar_price_exp' AND lifecycle = 'active'
ORDER BY rank LIMIT 5"""

DAILY_RMSE_REPORT_SQL = """
WITH r AS (SELECT *, CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day FROM experiment_runs),
best AS (
  SELECT experiment, day, run_id, rmse FROM r
  WHERE lifecycle = 'active' AND status = 'FINISHED' AND rmse IS NOT NULL AND NOT isnan(rmse)
  QUALIFY row_number() OVER (PARTITION BY experiment, day ORDER BY rmse, run_id) = 1
),
agg AS (SELECT experiment, day, count(*) AS runs, count(*) FILTER (WHERE status = 'FINISHED') AS finished
        FROM r GROUP BY experiment, day)
SELECT a.experiment, a.day, a.runs, a.finished, b.run_id AS best_run_id, b.rmse AS best_rmse,
       printf('%.2f', round(b.rmse, 2)) AS best_rmse_text
FROM agg a LEFT JOIN best b USING (experiment, day)"""


def score(spark: SparkSession, data_dir: str, name: str = SERVED_MODEL, version: int = SERVED_VERSION) -> DataFrame:
    """Prediction of a registered linear version for every complete feature row."""
    pred = served_prediction(spark, data_dir, name, version)
    return complete_rows(spark, data_dir).select("symbol", "ts", pred.alias("prediction"))


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's forecast from its newest complete bar, rounded to 5 decimals."""
    scored = score(spark, data_dir)
    latest = latest_row(scored, ["prediction"])
    return latest.select("symbol", "ts", F.round("prediction", 5).alias("price"))


def answer_forecast_requests(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every forecast request answered from bars known at its arrival.

    Writes the replies as JSON to ``responses`` and invalid requests with their reason to
    ``quarantine`` under ``path``.
    """
    root = path or scratch_path(spark, "forecast_answers")
    requests = read_table(spark, data_dir, "forecast_requests")
    bars = read_table(spark, data_dir, "bars")
    pred = served_prediction(spark, data_dir)
    out = materialize(requests_over_bars(requests, bars, pred, SERVED_VERSION), "answers")
    response_json(out).write.mode("overwrite").parquet(f"{root}/responses")
    invalid = out.where(F.col("status") == "invalid")
    invalid.select("request_id", "received_at", F.col("rejected_body").alias("body"), "reason").write.mode(
        "overwrite").parquet(f"{root}/quarantine")
    return out.select("request_id", "symbol", "price", "model_version", "status")


def request_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of requests by status and distinct symbols asked for."""
    requests = read_table(spark, data_dir, "forecast_requests")
    bars = read_table(spark, data_dir, "bars")
    out = requests_over_bars(requests, bars, served_prediction(spark, data_dir), SERVED_VERSION)
    d = out.withColumn("day", utc_day("received_at"))
    return d.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "invalid").alias("invalid"),
        F.count_if(F.col("status") == "unknown").alias("unknown"),
        F.countDistinct(F.when(F.col("status") != "invalid", F.col("symbol"))).alias("symbols"),
    )


def linear_versions(spark: SparkSession, data_dir: str, name: str | None = SERVED_MODEL) -> list:
    """Registered versions with coefficients (a handful of model-sized rows)."""
    mv = read_table(spark, data_dir, "model_versions").where(F.col("coefficients").isNotNull())
    if name is not None:
        mv = mv.where(F.col("name") == name)
    return mv.orderBy("name", "version").collect()


def holdout_rmse(spark: SparkSession, data_dir: str, name: str = SERVED_MODEL, holdout_class: str = "etf") -> DataFrame:
    """(name, version, examples, rmse) of every linear version on the holdout symbols' examples.

    All versions are scored in the same single pass: one aggregate column per version.
    """
    inst = read_table(spark, data_dir, "instruments").where(F.col("asset_class") == holdout_class).select("symbol")
    ex = examples(spark, data_dir).join(checked_broadcast(inst), "symbol", "left_semi")
    versions = linear_versions(spark, data_dir, name)
    if not versions:
        return spark.createDataFrame([], "name string, version int, examples bigint, rmse double")
    aggs = [F.count(F.lit(1)).alias("examples")]
    for i, v in enumerate(versions):
        pred = linear_prediction(v["coefficients"], v["intercept"], v["features"])
        aggs.append(F.avg((F.col("label") - pred) ** 2).alias(f"mse_{i}"))
    one = ex.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(v["name"]).alias("name"), F.lit(v["version"]).cast("int").alias("version"),
                 F.sqrt(F.col(f"mse_{i}")).alias("rmse"))
        for i, v in enumerate(versions)
    ]))
    return one.select("examples", rows.alias("_v")).select("_v.name", "_v.version", "examples", "_v.rmse")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of every saved linear version of the served model on the etf holdout."""
    return holdout_rmse(spark, data_dir)


def promote_champion(spark: SparkSession, data_dir: str, name: str = SERVED_MODEL,
                     registry_path: str | None = None) -> DataFrame:
    """Lowest finite holdout RMSE becomes Production, the previous Production is archived; written back.

    Without any finite RMSE no stage changes.
    """
    # a row for each version, stored so that the winner, the registry and the result don't each score them again
    scored = materialize(holdout_rmse(spark, data_dir, name), "holdout-rmse")
    mv = read_table(spark, data_dir, "model_versions")
    winner = latest_by(scored.where(is_finite("rmse")).withColumn("_k", F.struct(-F.col("rmse"), F.col("version"))), ["name"], "_k",
                       ["version"]).withColumnRenamed("version", "_winner")
    d = scored.join(mv.select("name", "version", F.col("stage").alias("old_stage")), ["name", "version"], "left")
    d = d.join(winner, "name", "left")
    new_stage = (
        F.when(F.col("version") == F.col("_winner"), F.lit("Production"))
        .when(F.col("_winner").isNotNull() & (F.col("old_stage") == "Production"), F.lit("Archived"))
        .otherwise(F.col("old_stage"))
    )
    result = d.select("name", "version", "rmse", "old_stage", new_stage.alias("new_stage"))
    updates = result.select("name", "version", F.col("new_stage").alias("_new"))
    registry = mv.join(updates, ["name", "version"], "left").withColumn(
        "stage", F.coalesce(F.col("_new"), F.col("stage"))
    ).drop("_new")
    registry.write.mode("overwrite").parquet(registry_path or scratch_path(spark, "model_versions"))
    return result


def served_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-bar forecast error of the served model per symbol and day."""
    ex = examples(spark, data_dir).withColumn("prediction", served_prediction(spark, data_dir))
    ex = ex.withColumn("day", utc_day("ts"))
    err = F.col("label") - F.col("prediction")
    hit = F.signum(F.col("label") - F.col("adj_close")) == F.signum(F.col("prediction") - F.col("adj_close"))
    return ex.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("examples"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("mean_error"),
        F.avg(hit.cast("double")).alias("hit_rate"),
    )


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each model in each stage."""
    mv = read_table(spark, data_dir, "model_versions")
    return latest_by(mv, ["name", "stage"], "version", ["version", "run_id", "family", "created_at"])


def top_runs(spark: SparkSession, data_dir: str, experiment: str = "next_bar_price_exp", k: int = 5) -> DataFrame:
    """The k active runs of an experiment with the lowest RMSE (missing RMSE last, ties by run_id)."""
    runs = read_table(spark, data_dir, "experiment_runs").where(
        (F.col("experiment") == experiment) & (F.col("lifecycle") == "active")
    )
    ordered = runs.select("run_id", "rmse", "family", nan_to_null("rmse").alias("_r")).orderBy(
        F.col("_r").asc_nulls_last(), F.col("run_id").asc()
    ).limit(k)
    w = Window.orderBy(F.col("_r").asc_nulls_last(), F.col("run_id").asc())
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"), "run_id", "rmse", "family")


def daily_rmse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs started and finished per experiment and day, with the best active finished run."""
    runs = read_table(spark, data_dir, "experiment_runs").withColumn("day", utc_day("started_at"))
    eligible = (F.col("lifecycle") == "active") & (F.col("status") == "FINISHED") & ~is_missing("rmse")
    agg = runs.groupBy("experiment", "day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "FINISHED").alias("finished"),
        F.min(F.when(eligible, F.struct(F.col("rmse"), F.col("run_id")))).alias("_best"),
    )
    return agg.select(
        "experiment", "day", "runs", "finished",
        F.col("_best.run_id").alias("best_run_id"),
        F.col("_best.rmse").alias("best_rmse"),
        F.when(F.col("_best.rmse").isNotNull(), F.format_string("%.2f", F.round(F.col("_best.rmse"), 2)))
        .alias("best_rmse_text"),
    )


def run_metrics(spark: SparkSession, data_dir: str, run_date: date = date(2026, 5, 1),
                history_path: str | None = None) -> DataFrame:
    """One dated run record per served model version with RMSE and R2, appended to the run history."""
    m = regression_metrics(usable(prediction_log(spark, data_dir)), ["model_name", "model_version"])
    mv = read_table(spark, data_dir, "model_versions").select(
        F.col("name").alias("model_name"), F.col("version").alias("model_version"), "run_id", "family"
    )
    d = m.join(mv, ["model_name", "model_version"], "inner")
    params = F.create_map(F.lit("model_name"), F.col("model_name"),
                          F.lit("model_version"), F.col("model_version").cast("string"))
    out = d.select(F.lit(run_date).alias("run_date"), "model_name", "model_version", "run_id", "family",
                   params.alias("params"), "rmse", "r2")
    append_runs(out, history_path or scratch_path(spark, "run_history"), f"served-{run_date.isoformat()}")
    return out

