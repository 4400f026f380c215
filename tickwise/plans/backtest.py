"""Walk-forward jobs: the served model family retrained every week, and a strategy that trades on it."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.config import FEATURES, TARGET
from tickwise.functions.columns import is_finite, utc_day
from tickwise.operators.datasets import next_bar_label
from tickwise.operators.linear import Moments, feature_moments, merge_moments, predict_with_array, solve_ridge
from tickwise.plans.common import complete_rows, served_prediction
from tickwise.plans.training import RIDGE_ALPHA
from tickwise.session import materialize, scratch_path
from tickwise.sources.store import LinearModelStore, append_runs

WEEKLY_MODEL = "next_bar_price_weekly"


def week_of(ts: str | Column) -> Column:
    """Monday of the timestamp's week, in UTC."""
    return F.trunc(utc_day(ts), "week")


def version_of(week) -> int:
    """The number under which a week's model is stored, such as 20260302."""
    return int(week.strftime("%Y%m%d"))


def weekly_examples(complete: DataFrame) -> DataFrame:
    """Labelled rows with only finite values, their week, and the first week whose model may learn from them.

    An example is known once the bar that gives its label is, so it counts as training data
    from the week after that bar.
    """
    labelled = next_bar_label(complete.withColumn("_bar", F.struct("ts", TARGET)), price="_bar")
    rows = labelled.select(
        "symbol", "ts", *FEATURES, TARGET, F.col(f"label.{TARGET}").alias("label"),
        week_of("ts").alias("week"), F.date_add(week_of("label.ts"), 7).alias("usable_from"),
    )
    for c in (*FEATURES, TARGET, "label"):
        rows = rows.where(is_finite(c))
    return rows


def weekly_models(examples: DataFrame, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """One ridge model for each week with examples, fitted on all examples known before it.

    Examples are reduced to moments by week, and each week's fit merges the moments up to it:
    every row is read once, however many weeks there are.
    """
    spark = examples.sparkSession
    parts = feature_moments(examples, [*FEATURES, "label"], ["usable_from"]).orderBy("usable_from").collect()
    totals = list(accumulate((Moments.from_row(r["n"], r["means"], r["covariance"]) for r in parts), merge_moments))
    rows = []
    for (week,) in examples.select("week").distinct().orderBy("week").collect():
        known = sum(r["usable_from"] <= week for r in parts)
        if known:
            model = solve_ridge(totals[known - 1], FEATURES, alpha)
            rows.append((week, totals[known - 1].n, version_of(week), model.coefficients.tolist(), float(model.intercept)))
    return spark.createDataFrame(
        rows, "week date, train_examples bigint, version int, coefficients array<double>, intercept double"
    )


def weekly_predictions(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Each example with the prediction of its own week's model; weeks without a model are left out."""
    scored = examples.join(F.broadcast(models), "week")  # one small row for each week of history
    return scored.withColumn("prediction", predict_with_array(F.col("coefficients"), F.col("intercept")))


def walk_forward_retraining(spark: SparkSession, data_dir: str, store_path: str | None = None,
                            history_path: str | None = None) -> DataFrame:
    """Error of each week's retrained model on that week, beside the served model and a no-change forecast.

    The models are stored by week, and each week appends one record to the run history.
    """
    examples = materialize(weekly_examples(complete_rows(spark, data_dir)), "weekly-examples")
    models = weekly_models(examples)
    LinearModelStore(spark, store_path or scratch_path(spark, "weekly_models")).save(models.select(
        F.lit(WEEKLY_MODEL).alias("name"), "version", F.lit("ridge").alias("family"),
        F.concat_ws("-", F.lit(WEEKLY_MODEL), "week").alias("run_id"),
        F.lit(FEATURES).alias("features"), "coefficients", "intercept",
    ))

    def rmse(forecast: Column) -> Column:
        return F.sqrt(F.avg((F.col("label") - forecast) ** 2))

    report = materialize(weekly_predictions(examples, models).groupBy("week", "train_examples").agg(
        F.count(F.lit(1)).alias("test_examples"),
        rmse(F.col("prediction")).alias("rmse"),
        rmse(served_prediction(spark, data_dir)).alias("served_rmse"),
        rmse(F.col(TARGET)).alias("naive_rmse"),
    ), "weekly-report")
    runs = report.select(F.col("week").alias("run_date"), F.lit("ridge").alias("family"), F.lit(RIDGE_ALPHA).alias("alpha"), "rmse")
    append_runs(runs, history_path or scratch_path(spark, "run_history"), WEEKLY_MODEL)
    return report


def strategy_results(predicted: DataFrame) -> DataFrame:
    """Per symbol: trades, total gain, gain of holding, and the largest fall of the running gain.

    ``predicted`` has symbol, ts, week, adj_close, label and prediction.  The position is long,
    short or none as the prediction lies above, below or at the price, with a constant stake.
    Rows with a price or label of zero or less are left out.  Each week of a symbol is summed
    up on its own, and the weeks are then joined in order, so a long history needs no single task.
    """
    price = F.col(TARGET)
    rows = predicted.where((price > 0) & (F.col("label") > 0)).select(
        "symbol", "ts", "week", (F.col("label") / price - 1).alias("move"),
        F.signum(F.col("prediction") - price).alias("position"),
    )
    inside = Window.partitionBy("symbol", "week").orderBy("ts")
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({
        "gained": F.sum(F.col("position") * F.col("move")).over(running),
        "changed": F.coalesce(F.col("position") != F.lag("position").over(inside), F.lit(False)),
    })
    rows = rows.withColumn("peak", F.greatest(F.lit(0.0), F.max("gained").over(running)))
    weeks = rows.groupBy("symbol", "week").agg(
        F.count(F.lit(1)).alias("examples"),
        F.count_if("changed").alias("trades"),
        F.max_by("gained", "ts").alias("gain"),
        F.sum("move").alias("hold"),
        F.max("peak").alias("top"),
        F.min("gained").alias("bottom"),
        F.max(F.col("peak") - F.col("gained")).alias("fall"),
        F.min_by("position", "ts").alias("first"),
        F.max_by("position", "ts").alias("last"),
    )
    order = Window.partitionBy("symbol").orderBy("week")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    weeks = weeks.withColumns({
        "start": F.coalesce(F.sum("gain").over(before), F.lit(0.0)),
        "turned": F.coalesce(F.col("first") != F.lag("last").over(order), F.lit(False)),
    })
    weeks = weeks.withColumn("top_before", F.coalesce(F.max(F.col("start") + F.col("top")).over(before), F.lit(0.0)))
    return weeks.groupBy("symbol").agg(
        F.sum("examples").alias("examples"),
        (F.sum("trades") + F.count_if("turned")).alias("trades"),
        F.sum("gain").alias("total_gain"),
        F.sum("hold").alias("hold_gain"),
        F.max(F.greatest("fall", F.col("top_before") - F.col("start") - F.col("bottom"))).alias("max_drawdown"),
    )


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What trading on the weekly retrained forecasts would have earned per symbol, against holding."""
    examples = materialize(weekly_examples(complete_rows(spark, data_dir)), "weekly-examples")
    return strategy_results(weekly_predictions(examples, weekly_models(examples)))
