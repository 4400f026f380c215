"""Weekly retraining, the strategy that trades on it, and boosting with patience."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from tickwise.config import FEATURES
from tickwise.operators.linear import Moments, collect_moments, merge_moments, solve_ridge
from tickwise.plans import backtest, monitoring
from tickwise.plans.common import complete_rows, examples
from tickwise.plans.training import fit_polynomial_ridge

MONDAY = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_merged_moments_equal_those_of_all_rows():
    data = np.random.default_rng(4).normal(size=(90, 3)) * 7 + 100

    def moments(x):
        return Moments(len(x), x.mean(axis=0), np.cov(x, rowvar=False, bias=True))

    merged = merge_moments(moments(data[:20]), moments(data[20:]))
    np.testing.assert_allclose(merged.means, data.mean(axis=0))
    np.testing.assert_allclose(merged.cov, np.cov(data, rowvar=False, bias=True))


def test_each_week_learns_only_from_earlier_bars(spark, mid_dir):
    ex = backtest.weekly_examples(complete_rows(spark, mid_dir)).toPandas()
    assert len(ex) == examples(spark, mid_dir).count()
    got = backtest.walk_forward_retraining(spark, mid_dir).toPandas().sort_values("week")
    assert len(got) > 1
    row = got.iloc[-1]
    train = ex[ex["usable_from"] <= row["week"]]
    test = ex[ex["week"] == row["week"]]
    assert train["ts"].max() < test["ts"].min()
    assert (row["train_examples"], row["test_examples"]) == (len(train), len(test))
    data = train[[*FEATURES, "label"]].to_numpy()
    model = solve_ridge(Moments(len(data), data.mean(axis=0), np.cov(data, rowvar=False, bias=True)), FEATURES, 0.1)
    error = test["label"] - model.intercept - test[FEATURES].to_numpy() @ model.coefficients
    assert row["rmse"] == pytest.approx(np.sqrt((error**2).mean()), rel=1e-5)
    assert row["naive_rmse"] == pytest.approx(np.sqrt(((test["label"] - test["adj_close"]) ** 2).mean()), rel=1e-9)


def test_strategy_matches_a_plain_loop(spark):
    rng = np.random.default_rng(8)
    rows, want = [], {}
    for symbol in ("AAA", "BBB"):
        position, trades, gain, peak, fall, hold, last = 0, 0, 0.0, 0.0, 0.0, 0.0, None
        for i in range(60):
            ts = MONDAY + timedelta(hours=9 * i)
            price, label = rng.uniform(90, 110, 2)
            prediction = price + rng.integers(-1, 2)
            rows.append((symbol, ts, (MONDAY + timedelta(days=(ts - MONDAY).days // 7 * 7)).date(), price, label, prediction))
            position = np.sign(prediction - price)
            trades += last is not None and position != last
            last = position
            gain += position * (label / price - 1)
            hold += label / price - 1
            peak = max(peak, gain)
            fall = max(fall, peak - gain)
        want[symbol] = (60, trades, gain, hold, fall)
    rows.append(("AAA", MONDAY - timedelta(hours=1), MONDAY.date(), 0.0, 1.0, 5.0))  # no price, so left out
    df = spark.createDataFrame([tuple(float(v) if isinstance(v, np.floating) else v for v in r) for r in rows],
                               "symbol string, ts timestamp, week date, adj_close double, label double, prediction double")
    for r in backtest.strategy_results(df).collect():
        got = (r["examples"], r["trades"], r["total_gain"], r["hold_gain"], r["max_drawdown"])
        assert got == pytest.approx(want[r["symbol"]])


def test_strategy_trades_every_tested_example_with_a_price(spark, small_dir):
    ex = backtest.weekly_examples(complete_rows(spark, small_dir)).toPandas()
    tested = ex[ex["week"].isin(backtest.walk_forward_retraining(spark, small_dir).toPandas()["week"])]
    priced = tested[(tested["adj_close"] > 0) & (tested["label"] > 0)]
    got = backtest.strategy_backtest(spark, small_dir).toPandas().set_index("symbol")["examples"]
    assert got.to_dict() == priced.groupby("symbol").size().to_dict()


def test_polynomial_model_scores_plain_feature_rows(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 8))
    y = 1 + 2 * x[:, 0] * x[:, 1]
    df = spark.createDataFrame([tuple(map(float, r)) for r in np.column_stack([x, y])],
                               ", ".join(f"{c} double" for c in [*FEATURES, "label"]))
    model = fit_polynomial_ridge(df, 2, 1e-6)
    scored = model.score(df).toPandas()
    np.testing.assert_allclose(scored["prediction"], y, atol=1e-4)
    assert np.abs(fit_polynomial_ridge(df, 1, 1e-6).score(df).toPandas()["prediction"] - y).max() > 1


def test_a_class_is_tested_on_its_own_rows(spark):
    rows = [("fx", float(i % 50)) for i in range(400)] + [("etf", 5.0), ("crypto", float("nan"))]
    schema = "asset_class string, prediction double"
    base = spark.createDataFrame(rows, schema)
    cur = spark.createDataFrame([("fx", float(i % 50)) for i in range(300)] + [("crypto", 1.0), ("equity", 1.0)], schema)
    out = {r["asset_class"]: r for r in monitoring.class_drift(base, cur).collect()}
    assert sorted(out) == ["crypto", "equity", "fx"]
    assert out["fx"]["test"] == "ks" and out["fx"]["score"] > 0.99 and not out["fx"]["drifted"]
    assert (out["fx"]["baseline_rows"], out["fx"]["rows"]) == (400, 300)
    assert out["crypto"]["test"] is None and out["crypto"]["baseline_rows"] == 1
    assert out["equity"]["baseline_rows"] == 0 and not out["equity"]["drifted"]


def test_wide_moments_of_many_partitions(spark):
    data = np.random.default_rng(1).normal(size=(200, 14))
    names = [f"c{i}" for i in range(14)]
    df = spark.createDataFrame([tuple(map(float, r)) for r in data], ", ".join(f"{c} double" for c in names))
    m = collect_moments(df.repartition(40), names[:-1], names[-1])
    np.testing.assert_allclose(m.cov, np.cov(data, rowvar=False, bias=True), atol=1e-12)
