"""Training jobs: standardisation, linear fits, per-symbol models, studies, trees and search."""

from __future__ import annotations

import uuid
from dataclasses import asdict
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.config import FEATURES
from tickwise.functions.columns import is_finite
from tickwise.operators.boosting import TreeSettings, fit_boosted, tree_predictions
from tickwise.operators.datasets import expand_terms, monomial_terms, next_bar_label, term_name
from tickwise.operators.evaluation import regression_metrics
from tickwise.operators.linear import (
    LinearModel,
    collect_moments,
    feature_moments,
    predict_with_array,
    ridge_per_group,
    solve_gradient,
    solve_lasso,
    solve_ridge,
)
from tickwise.operators.search import Range, search
from tickwise.plans.common import complete_rows, examples, split_examples
from tickwise.session import materialize, scratch_path
from tickwise.sources.store import LinearModelStore, TreeModelStore, append_runs
from tickwise.sources.tables import read_table

RIDGE_ALPHA = 0.1
LASSO_ALPHA = 0.00001
SGD_ALPHA = 0.002


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled examples with their split, stored once: every fit and evaluation reads the copy."""
    return materialize(split_examples(spark, data_dir))


def _train(ex: DataFrame) -> DataFrame:
    return ex.where(F.col("split") == "train")


def _test_predictions(ex: DataFrame, model: LinearModel) -> DataFrame:
    return model.score(ex.where(F.col("split") == "test")).select("symbol", "ts", "label", "prediction")


def training_scales(train: DataFrame) -> DataFrame:
    """Mean and population deviation (1 when 0) of each feature, with the number of rows."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    stats = train.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"),
                 F.when(F.col(f"s_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{f}")).alias("scale"))
        for f in FEATURES
    ]))
    return stats.select("rows", rows.alias("_r")).select("_r.feature", "_r.mean", "_r.scale", "rows")


def standardized(df: DataFrame, scales: DataFrame) -> DataFrame:
    """``df`` with each feature replaced by its distance from the training mean, in training deviations."""
    rows = scales.collect()
    if not rows or not rows[0]["rows"]:
        raise ValueError("no training examples to standardise with")
    return df.withColumns({r["feature"]: (F.col(r["feature"]) - F.lit(r["mean"])) / F.lit(r["scale"]) for r in rows})


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and population deviation (1 when 0) of each feature, from fx examples."""
    return training_scales(_train(split_examples(spark, data_dir)))


def export_training_set(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """All examples with standardised features and their split, stored by split together with the scales."""
    root = path or scratch_path(spark, "training_set")
    ex = _split(spark, data_dir)
    training_scales(_train(ex)).write.mode("overwrite").parquet(f"{root}/scales")
    columns = ["symbol", "ts", "split", *FEATURES, "label"]
    rows = standardized(ex.where(F.col("split").isNotNull()), spark.read.parquet(f"{root}/scales")).select(*columns)
    rows.write.mode("overwrite").partitionBy("split").parquet(f"{root}/examples")
    return spark.read.parquet(f"{root}/examples").select(*columns)


def fit_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised least squares on fx examples; predictions for equity examples."""
    ex = _split(spark, data_dir)
    model = solve_ridge(collect_moments(_train(ex), FEATURES, "label"), FEATURES, 0.0)
    return _test_predictions(ex, model)


def fit_lasso(spark: SparkSession, data_dir: str, alpha: float = LASSO_ALPHA) -> DataFrame:
    """Standardised lasso (alpha 1e-5) on fx examples; predictions for equity examples."""
    ex = _split(spark, data_dir)
    model = solve_lasso(collect_moments(_train(ex), FEATURES, "label"), FEATURES, alpha)
    return _test_predictions(ex, model)


def fit_sgd(spark: SparkSession, data_dir: str, alpha: float = SGD_ALPHA) -> DataFrame:
    """L2 regression by at most 115 exact gradient passes; predictions for equity examples."""
    ex = _split(spark, data_dir)
    model = solve_gradient(collect_moments(_train(ex), FEATURES, "label"), FEATURES, alpha)
    return _test_predictions(ex, model)


def _rmse_by_split(ex: DataFrame, model: LinearModel) -> dict[str, float]:
    rows = regression_metrics(model.score(ex), ["split"], label="label").select("split", "rmse").collect()
    return {r["split"]: r["rmse"] for r in rows}


def fit_ridge(spark: SparkSession, data_dir: str, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Ridge (alpha 0.1) on fx examples, coefficients in raw units, train and test RMSE."""
    ex = _split(spark, data_dir)
    m = collect_moments(_train(ex), FEATURES, "label")
    model = solve_ridge(m, FEATURES, alpha)
    rmse = _rmse_by_split(ex, model)
    return spark.createDataFrame(
        [(m.n, [float(c) for c in model.coefficients], float(model.intercept), rmse.get("train"), rmse.get("test"))],
        "train_examples bigint, coefficients array<double>, intercept double, train_rmse double, test_rmse double",
    )


def fit_polynomial_ridge(train: DataFrame, degree: int, alpha: float) -> LinearModel:
    """Ridge on the features, or on all their products of up to ``degree`` factors; scores plain feature rows."""
    if degree == 1:
        return solve_ridge(collect_moments(train, FEATURES, "label"), FEATURES, alpha)
    expanded, columns = expand_terms(train, degree)
    terms = [term_name(t) for t in monomial_terms(FEATURES, degree)]
    return solve_ridge(collect_moments(expanded, columns, "label"), terms, alpha)


def train_next_bar_model(spark: SparkSession, data_dir: str, alpha: float = RIDGE_ALPHA, degree: int = 1,
                         run_date: date = date(2026, 5, 1), store_path: str | None = None,
                         history_path: str | None = None) -> DataFrame:
    """End to end: features, labels, ridge on fx, evaluation on equity, run record and saved model.

    With a ``degree`` above 1 the model is fitted on all products of up to that many features.
    """
    ex = _split(spark, data_dir).where(F.col("split").isin("train", "test"))
    model = fit_polynomial_ridge(_train(ex), degree, alpha)
    metrics = materialize(regression_metrics(model.score(ex), ["split"], label="label").select(
        "split", F.col("n").alias("examples"), "rmse", "r2"
    ))
    run_id = uuid.uuid4().hex
    store = LinearModelStore(spark, store_path or scratch_path(spark, "models"))
    store.save(spark.createDataFrame(
        [("next_bar_price_trained", 1, "ridge", run_id, model.features, [float(c) for c in model.coefficients],
          float(model.intercept))],
        "name string, version int, family string, run_id string, features array<string>, "
        "coefficients array<double>, intercept double",
    ))
    test = metrics.where(F.col("split") == "test")
    run = test.select(
        F.lit(run_date).alias("run_date"), F.lit(run_id).alias("run_id"), F.lit("ridge").alias("family"),
        F.create_map(F.lit("alpha"), F.lit(repr(alpha)), F.lit("degree"), F.lit(str(degree))).alias("params"),
        F.col("rmse"), F.col("r2"), F.format_string("%.2f", F.round("rmse", 2)).alias("rmse_text"),
    )
    append_runs(run, history_path or scratch_path(spark, "run_history"), run_id)
    return metrics


def train_models_per_symbol(spark: SparkSession, data_dir: str, alpha: float = RIDGE_ALPHA,
                            store_path: str | None = None) -> DataFrame:
    """One ridge model per symbol from per-symbol moments, with in-sample RMSE and R2; models saved."""
    ex = materialize(examples(spark, data_dir))
    moments = feature_moments(ex, [*FEATURES, "label"], ["symbol"])
    models = materialize(ridge_per_group(moments, "symbol", FEATURES, alpha))
    scored = ex.join(models.select("symbol", "coefficients", "intercept"), "symbol", "inner").withColumn(
        "prediction", predict_with_array(F.col("coefficients"), F.col("intercept"))
    )
    fit = regression_metrics(scored, ["symbol"], label="label").select("symbol", "rmse", "r2")
    out = models.join(fit, "symbol", "inner").select("symbol", "examples", "coefficients", "intercept", "rmse", "r2")
    store = LinearModelStore(spark, store_path or scratch_path(spark, "symbol_models"))
    store.save(models.select(F.col("symbol").alias("name"), F.lit(1).alias("version"), F.lit("ridge").alias("family"),
                             F.lit(None).cast("string").alias("run_id"), F.lit(FEATURES).alias("features"),
                             "coefficients", "intercept"))
    return out


def ridge_alpha_path(spark: SparkSession, data_dir: str, alphas=(0.01, 0.1, 1.0, 10.0, 100.0)) -> DataFrame:
    """Train and test RMSE and weight norm of ridge for several alphas, all scored in one pass."""
    ex = _split(spark, data_dir).where(F.col("split").isin("train", "test"))
    m = collect_moments(_train(ex), FEATURES, "label")
    models = [solve_ridge(m, FEATURES, a) for a in alphas]
    aggs = [F.avg((F.col("label") - mod.predict_column()) ** 2).alias(f"mse_{i}") for i, mod in enumerate(models)]
    res = {r["split"]: r for r in ex.groupBy("split").agg(*aggs).collect()}
    rows = []
    for i, (a, mod) in enumerate(zip(alphas, models)):
        tr = res.get("train")
        te = res.get("test")
        rows.append((float(a), float(np.sqrt(tr[f"mse_{i}"])) if tr else None,
                     float(np.sqrt(te[f"mse_{i}"])) if te else None,
                     float(np.linalg.norm(mod.standardized_weights))))
    return spark.createDataFrame(rows, "alpha double, train_rmse double, test_rmse double, coef_norm double")


def polynomial_degree_study(spark: SparkSession, data_dir: str, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Ridge on degree-1 and degree-2 polynomial terms, compared by train and test RMSE."""
    ex = _split(spark, data_dir).where(F.col("split").isin("train", "test"))
    rows = []
    for degree in (1, 2):
        expanded, names = expand_terms(ex, degree)
        expanded = materialize(expanded.select("split", "label", *names))
        m = collect_moments(expanded.where(F.col("split") == "train"), names, "label")
        model = solve_ridge(m, names, alpha)
        rmse = _rmse_by_split(expanded, model)
        rows.append((degree, len(names), rmse.get("train"), rmse.get("test")))
    return spark.createDataFrame(rows, "degree int, terms int, train_rmse double, test_rmse double")


def bias_variance_report(spark: SparkSession, data_dir: str, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Ridge trained on fx: MSE, RMSE, R2, prediction variance and bias on every split."""
    ex = _split(spark, data_dir)
    model = solve_ridge(collect_moments(_train(ex), FEATURES, "label"), FEATURES, alpha)
    m = regression_metrics(model.score(ex), ["split"], label="label")
    return m.select("split", F.col("n").alias("examples"), "mse", "rmse", "r2", "variance", "bias")


# --------------------------------------------------------------------------- trees

BOOSTED = TreeSettings(max_depth=5, learning_rate=0.1)
STAND_IN = TreeSettings(max_depth=6, learning_rate=0.3)
STAND_IN_ROUNDS = 40

# What the search draws from; bounds of logarithms where marked.
TREE_SPACE = {
    "max_depth": Range(4, 100, whole=True),
    "learning_rate": Range(-3, 0, log=True),
    "l1": Range(-5, -1, log=True),
    "l2": Range(-6, -1, log=True),
    "min_child_weight": Range(-1, 3, log=True),
}


def _tree_rows(ex: DataFrame) -> DataFrame:
    """Training and validation examples as the boosting takes them."""
    return ex.where(F.col("split").isin("train", "validate")).select(*FEATURES, "label", (F.col("split") == "validate").alias("validates"))


def fit_boosted_trees(spark: SparkSession, data_dir: str, max_iter: int = 1000, store_path: str | None = None) -> DataFrame:
    """Boosted trees on fx, cut at the best round on the validation symbols after 50 rounds without gain; equity predictions."""
    ex = _split(spark, data_dir)
    model = fit_boosted(_tree_rows(ex), FEATURES, [BOOSTED], max_iter)[0]
    TreeModelStore(spark, store_path or scratch_path(spark, "tree_models")).save("next_bar_price_trees", 1, model)
    test = ex.where(F.col("split") == "test")
    return test.select("symbol", "ts", "label", tree_predictions([model])[0].alias("prediction"), F.lit(len(model.trees)).alias("rounds"))


def tree_version_forecasts(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Forecasts of every registered tree version for all complete rows, by ensembles loaded from the model store.

    The registry names tree versions whose model files are not kept.  Each is fitted anew on
    all examples with finite values, with the features that its entry names, and saved under
    its name and version.
    """
    store = TreeModelStore(spark, store_path or scratch_path(spark, "tree_models"))
    versions = read_table(spark, data_dir, "model_versions").where("family = 'boosted_trees'").select("name", "version", "features").distinct().collect()
    rows = materialize(complete_rows(spark, data_dir), "complete-rows")
    ex = next_bar_label(rows)
    for c in [*FEATURES, "label"]:
        ex = ex.where(is_finite(c))
    ex = materialize(ex.select(*FEATURES, "label", F.lit(False).alias("validates")), "examples")
    for features in sorted({tuple(v["features"]) for v in versions}):
        same = sorted((v["name"], v["version"]) for v in versions if tuple(v["features"]) == features)
        for (name, version), model in zip(same, fit_boosted(ex, features, [STAND_IN] * len(same), STAND_IN_ROUNDS), strict=True):
            store.save(name, version, model)
    keys = sorted((v["name"], v["version"]) for v in versions)
    if not keys:
        return spark.createDataFrame([], "name string, version int, symbol string, ts timestamp, prediction double")
    scored = rows.select("symbol", "ts", tree_predictions([store.load(*key) for key in keys]).alias("predictions"))
    named = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(v).alias("version"), F.col("predictions")[k].alias("prediction"))
                                for k, (n, v) in enumerate(keys)]))
    return scored.select("symbol", "ts", named.alias("x")).select("x.name", "x.version", "symbol", "ts", "x.prediction")


def tune(spark: SparkSession, data_dir: str, trials: int = 50, seed: int = 42, max_iter: int = 1000, batch: int = 10) -> DataFrame:
    """Search of boosted-tree settings: trial, params, and RMSE and R2 on the validation symbols.

    Batches of trials are fitted side by side, and each batch after the first is drawn from
    what the earlier ones taught.  The worse half of a batch ends after 25 rounds, the rest
    after 50 rounds without gain.
    """
    rows = materialize(_tree_rows(_split(spark, data_dir)), "tree-rows")
    spread = rows.where("validates").agg(F.var_pop("label")).first()[0]
    used: list[int] = []

    def losses(settings: list[dict]) -> list[float]:
        found = fit_boosted(rows, FEATURES, [TreeSettings(**s) for s in settings], max_iter, weak_after=25)
        used.extend(len(f.trees) for f in found)
        return [min(f.errors, default=float("nan")) for f in found]

    out = []
    for k, (settings, rmse) in enumerate(search(TREE_SPACE, losses, trials, batch, seed)):
        params = {name: str(value) for name, value in settings.items()} | {"rounds": str(used[k])}
        out.append((k, params, None if np.isnan(rmse) else rmse, 1 - rmse**2 / spread if spread else None))
    return spark.createDataFrame(out, "trial int, params map<string,string>, rmse double, r2 double")


def compare_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares, ridge, lasso, gradient-pass and boosted-tree fits on one split: test RMSE and R2."""
    ex = _split(spark, data_dir)
    m = collect_moments(_train(ex), FEATURES, "label")
    linear = [solve_ridge(m, FEATURES, 0.0), solve_ridge(m, FEATURES, RIDGE_ALPHA),
              solve_lasso(m, FEATURES, LASSO_ALPHA), solve_gradient(m, FEATURES, SGD_ALPHA)]
    test = ex.where(F.col("split") == "test")
    parts = []
    for mod in linear:
        r = regression_metrics(mod.score(test), label="label").first()
        parts.append((mod.family, uuid.uuid4().hex, mod.params, r["rmse"], r["r2"]))
    trees = fit_boosted(_tree_rows(ex), FEATURES, [BOOSTED])[0]
    r = regression_metrics(test.withColumn("prediction", tree_predictions([trees])[0]), label="label").first()
    params = {name: str(value) for name, value in asdict(BOOSTED).items()} | {"rounds": str(len(trees.trees))}
    parts.append(("boosted_trees", uuid.uuid4().hex, params, r["rmse"], r["r2"]))
    return spark.createDataFrame(parts, "family string, run_id string, params map<string,string>, rmse double, r2 double")
