"""Metric golden values and linear solvers against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from tickwise.operators.evaluation import prediction_diagnostics, regression_metrics, usable
from tickwise.operators.linear import (
    Moments,
    collect_moments,
    feature_moments,
    solve_gradient,
    solve_lasso,
    solve_ridge,
)
from tickwise.plans.features import correlation_pairs


def test_metric_golden(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 6.0)], "actual double, prediction double")
    r = regression_metrics(df).first()
    assert r["n"] == 4
    assert r["mse"] == pytest.approx(1.0)
    assert r["rmse"] == pytest.approx(1.0)
    assert r["r2"] == pytest.approx(0.2)
    assert r["variance"] == pytest.approx(3.5)
    assert r["bias"] == pytest.approx(-2.0)


def test_constant_label_r2(spark):
    df = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "actual double, prediction double")
    assert regression_metrics(df).first()["r2"] == 1.0
    df = spark.createDataFrame([(2.0, 2.0), (2.0, 3.0)], "actual double, prediction double")
    assert regression_metrics(df).first()["r2"] == 0.0


def test_usable_rows_drop_nan_and_infinity(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0), (float("nan"), 1.0), (1.0, float("inf")), (None, 2.0), (3.0, 3.5)],
        "actual double, prediction double",
    )
    assert usable(df).count() == 2


def test_ridge_golden(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (4.0, 8.0)], "x double, y double")
    model = solve_ridge(collect_moments(df, ["x"], "y"), ["x"], 1.0)
    assert model.coefficients[0] == pytest.approx(1.6)
    assert model.intercept == pytest.approx(1.0)


def _random_problem(seed=3, n=400):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [1.0, 5.0, 0.2] + [10.0, -3.0, 1.0]
    x = np.column_stack([x, x[:, 0] - x[:, 1]])  # collinear column, as in the real features
    y = x[:, :3] @ [0.5, -1.0, 2.0] + rng.normal(scale=0.1, size=n) + 4.0
    return x, y


def _moments(x, y):
    data = np.column_stack([x, y])
    return Moments.from_row(len(y), data.mean(axis=0), np.cov(data, rowvar=False, bias=True).ravel())


def test_ols_predictions_match_numpy():
    x, y = _random_problem()
    names = ["a", "b", "c", "d"]
    model = solve_ridge(_moments(x, y), names, 0.0)
    design = np.column_stack([np.ones(len(y)), x])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    np.testing.assert_allclose(model.intercept + x @ model.coefficients, design @ beta, rtol=1e-9)


def test_ridge_matches_closed_form():
    x, y = _random_problem(5)
    alpha = 0.1
    model = solve_ridge(_moments(x, y), list("abcd"), alpha)
    mu, sd = x.mean(axis=0), x.std(axis=0)
    z = (x - mu) / sd
    w = np.linalg.solve(z.T @ z + alpha * np.eye(4), z.T @ (y - y.mean()))
    np.testing.assert_allclose(model.standardized_weights, w, rtol=1e-9)


def test_gradient_fit_reaches_ridge_with_n_alpha():
    x, y = _random_problem(9)
    alpha = 0.002
    m = _moments(x, y)
    grad = solve_gradient(m, list("abcd"), alpha)
    ridge = solve_ridge(m, list("abcd"), alpha * len(y))
    np.testing.assert_allclose(grad.intercept + x @ grad.coefficients, ridge.intercept + x @ ridge.coefficients,
                               rtol=1e-6)
    assert int(grad.params["passes"]) <= 115


def test_lasso_optimality_conditions():
    x, y = _random_problem(11)
    alpha = 0.01
    model = solve_lasso(_moments(x, y), list("abcd"), alpha)
    mu, sd = x.mean(axis=0), x.std(axis=0)
    z = (x - mu) / sd
    r = y - y.mean() - z @ model.standardized_weights
    grad = z.T @ r / len(y)
    for g, w in zip(grad, model.standardized_weights):
        if w != 0:
            assert g == pytest.approx(alpha * np.sign(w), abs=1e-7)
        else:
            assert abs(g) <= alpha + 1e-7


def test_lasso_on_features_that_depend_on_each_other():
    rng = np.random.default_rng(3)
    price = np.cumsum(rng.normal(size=5000)) * 0.01
    width, fast, slow = np.abs(rng.normal(size=5000)) * 0.002, rng.normal(size=5000), rng.normal(size=5000)
    x = np.column_stack([fast, slow, fast - slow, price + width, price - width, price])
    y = price + 0.001 * fast + 0.002 * rng.normal(size=5000)
    weights = solve_lasso(_moments(x, y), list("abcdef"), 1e-5).standardized_weights
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    pull = z.T @ (y - y.mean() - z @ weights) / len(y)
    assert np.abs(pull).max() <= 1e-5 + 1e-12
    np.testing.assert_allclose(pull[weights != 0], 1e-5 * np.sign(weights[weights != 0]), atol=1e-12)


def test_diagnostics_buckets(spark):
    rows = [(float(v), float(v) + 0.5, float(v)) for v in range(11)]
    df = spark.createDataFrame(rows, "actual double, prediction double, sma double")
    out = {r["bucket"]: r for r in prediction_diagnostics(df, "actual", 10).collect()}
    assert sorted(out) == list(range(1, 11))
    assert out[10]["rows"] == 2  # the maximum falls into the last bucket
    assert out[1]["lower_edge"] == 0.0
    assert out[3]["mean_residual"] == pytest.approx(-0.5)
    flat = spark.createDataFrame([(1.0, 1.0, 1.0)] * 3, "actual double, prediction double, sma double")
    assert [r["bucket"] for r in prediction_diagnostics(flat, "actual").collect()] == [1]


def test_moments_array_layout(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 5.0), (5.0, 11.0)], "a double, b double")
    r = feature_moments(df, ["a", "b"]).first()
    data = np.array([[1, 2], [3, 5], [5, 11]], dtype=float)
    np.testing.assert_allclose(r["covariance"], np.cov(data, rowvar=False, bias=True).ravel())
    np.testing.assert_allclose(r["means"], data.mean(axis=0))


def test_wide_moments_match_numpy(spark):
    rng = np.random.default_rng(21)
    data = rng.normal(size=(300, 14)) * 50 + 1000
    names = [f"c{i}" for i in range(14)]
    df = spark.createDataFrame([tuple(map(float, r)) for r in data], ", ".join(f"{c} double" for c in names))
    m = collect_moments(df, names[:-1], names[-1])
    np.testing.assert_allclose(m.means, data.mean(axis=0), rtol=1e-12)
    np.testing.assert_allclose(m.cov, np.cov(data, rowvar=False, bias=True), rtol=1e-9)


def test_correlation_pairs_match_numpy(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(200, 3))
    data[:, 2] = 2 * data[:, 0] + 0.1 * data[:, 2]
    df = spark.createDataFrame([("S",) + tuple(map(float, r)) for r in data], "symbol string, a double, b double, c double")
    pairs = {(r["feature_a"], r["feature_b"]): r["correlation"]
             for r in correlation_pairs(feature_moments(df, ["a", "b", "c"], ["symbol"]), ["a", "b", "c"]).collect()}
    expect = np.corrcoef(data, rowvar=False)
    assert pairs[("a", "b")] == pytest.approx(expect[0, 1], rel=1e-9)
    assert pairs[("a", "c")] == pytest.approx(expect[0, 2], rel=1e-9)
    assert len(pairs) == 3
