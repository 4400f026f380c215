"""Jobs on small made-up tables with results worked out by hand, or in NumPy from the same examples."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.config import FEATURES
from tickwise.functions.columns import utc_day_start
from tickwise.operators import drift
from tickwise.operators.bars import resample_bars
from tickwise.operators.datasets import (
    UnknownColumn,
    join_target,
    normalize_columns,
    polynomial_features,
    split_by_symbol,
    split_from_classes,
)
from tickwise.plans import common, quality, serving, storage, training
from tickwise.plans.common import complete_rows, examples, split_examples
from tickwise.schemas import BARS, MODEL_VERSIONS, PREDICTION_LOG, TABLES
from tickwise.streaming import jobs

T0 = datetime(2026, 3, 2, 14, 30, tzinfo=timezone.utc)
NAN = float("nan")


def after(seconds):
    return T0 + timedelta(seconds=seconds)


def test_ticks_make_bars(spark):
    rows = [  # tick_id, symbol, second, price, size, flag
        (3, "A", 10, 7.0, 1, None), (1, "A", 10, 5.0, 2, None), (2, "A", 299, 6.0, None, "odd_lot"),
        (2, "A", 299, 6.0, None, "odd_lot"),  # a replay
        (4, "A", 20, 99.0, 9, "cancel"), (5, "A", 30, None, 9, None), (6, "A", 31, NAN, 9, None),
        (7, "A", 300, 8.0, 3, None), (8, "B", 0, 1.0, 4, None),
    ]
    ticks = spark.createDataFrame([(i, s, after(t), p, n, "X", f, after(t)) for i, s, t, p, n, f in rows], TABLES["ticks"])
    found = {(r["symbol"], r["ts"].timestamp() - T0.timestamp()): tuple(r)[2:] for r in resample_bars(ticks).collect()}
    assert found == {
        ("A", 0.0): (5.0, 7.0, 5.0, 6.0, 6.0, 3, 3),
        ("A", 300.0): (8.0, 8.0, 8.0, 8.0, 8.0, 3, 1),
        ("B", 0.0): (1.0, 1.0, 1.0, 1.0, 1.0, 4, 1),
    }


def test_legacy_column_names(spark):
    row = spark.createDataFrame([(1.0, 2.0, 3.0)], "`Adj Close` double, sma double, `Daily Return` double")
    assert normalize_columns(row, ["sma", "return_pct", "adj_close"]).first().asDict() == {"sma": 2.0, "return_pct": 3.0, "adj_close": 1.0}
    for wanted in (["sma"], ["sma", "return_pct", "adj_close", "ts"]):
        with pytest.raises(UnknownColumn):
            normalize_columns(row, wanted)


def test_polynomial_terms(spark):
    row = spark.createDataFrame([(2.0, 3.0)], "a double, b double")
    assert polynomial_features(row, 2, ["a", "b"]).first()["terms"] == [1, 2, 3, 4, 6, 9]
    assert polynomial_features(row, 3, ["a", "b"]).first()["terms"] == [1, 2, 3, 4, 6, 9, 8, 12, 18, 27]


def test_targets_and_splits_follow_symbols(spark):
    rows = spark.createDataFrame([("A", 1, 0.5), ("A", 2, 0.6), ("B", 1, 0.7), ("D", 1, 0.8)], "symbol string, ts int, sma double")
    prices = spark.createDataFrame([("A", 1, 10.0), ("B", 1, None), ("B", 2, 12.0), ("D", 1, 13.0)], "symbol string, ts int, adj_close double")
    joined = join_target(rows, prices)
    assert {tuple(r) for r in joined.collect()} == {("A", 1, 0.5, 10.0), ("B", 1, 0.7, None), ("D", 1, 0.8, 13.0)}
    classes = spark.createDataFrame([("A", "fx"), ("B", "etf"), ("C", "equity"), ("D", "bond")], "symbol string, asset_class string")
    found = split_by_symbol(joined, split_from_classes(classes)).select("symbol", "split").collect()
    assert {tuple(r) for r in found} == {("A", "train"), ("B", "validate")}


def test_daily_bar_coverage(spark, scratch):
    def bar(minutes, close, low=1.0, high=3.0, received=0):
        ts = after(60 * minutes)
        return ("A", ts, 2.0, high, low, close, 2.0, 5, ts + timedelta(hours=received))

    rows = [
        bar(0, 2.0), bar(0, 2.0),  # a copy
        bar(5, 2.0), bar(5, NAN, received=30),  # a late revision without a close
        bar(10, 2.0, low=4.0),  # high below low
        bar(15, 2.0, low=4.0), bar(15, 2.0, received=1),  # mended by its revision
        bar(20, 0.0), bar(25, 2.0, low=NAN), bar(25, 2.0, low=NAN),
        bar(24 * 60, None),
    ]
    spark.createDataFrame(rows, BARS).write.parquet(f"{scratch}/bars.parquet")
    found = {r["day"]: tuple(r)[2:] for r in quality.bar_coverage(spark, scratch).collect()}
    # rows, bars, duplicates, revisions, missing closes, late, invalid
    assert found == {date(2026, 3, 2): (10, 6, 2, 2, 1, 1, 2), date(2026, 3, 3): (1, 1, 0, 0, 1, 0, 0)}


def test_run_records_of_served_versions(spark, scratch):
    def served(i, version, predicted, actual):
        return (i, "m", version, "A", T0, T0, *[1.0] * 8, predicted, actual)

    log = [served(1, 1, 1.0, 2.0), served(1, 1, 1.0, 2.0), served(2, 1, 5.0, 2.0), served(3, 1, 9.0, None),
           served(4, 2, None, 1.0), served(5, 3, 1.0, 1.0)]
    spark.createDataFrame(log, PREDICTION_LOG).write.parquet(f"{scratch}/prediction_log.parquet")
    versions = [("m", v, "None", "ridge", f"run{v}", FEATURES, [0.0] * 8, 0.0, T0, None) for v in (1, 2)]
    spark.createDataFrame(versions, MODEL_VERSIONS).write.parquet(f"{scratch}/model_versions.parquet")
    for _ in range(2):  # a rerun of the day stores its records once
        (run,) = serving.run_metrics(spark, scratch, history_path=f"{scratch}/history").collect()
    assert (run["model_version"], run["run_id"], run["run_date"]) == (1, "run1", date(2026, 5, 1))
    assert run["rmse"] == pytest.approx(np.sqrt(5)) and run["params"] == {"model_name": "m", "model_version": "1"}
    assert spark.read.parquet(f"{scratch}/history").count() == 1


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    """Examples of the small tables, with their split."""
    return split_examples(spark, small_dir).toPandas()


def ridge(rows, alpha=0.1):
    """Weights and intercept in raw units, from the normal equations of standardised features."""
    x, y = rows[FEATURES].to_numpy(), rows["label"].to_numpy()
    scale = np.where(x.std(axis=0) == 0, 1, x.std(axis=0))
    z = (x - x.mean(axis=0)) / scale
    w = np.linalg.solve(z.T @ z + alpha * np.eye(len(FEATURES)), z.T @ (y - y.mean())) / scale
    return w, y.mean() - x.mean(axis=0) @ w


def fit_of(rows, weights, intercept):
    error = rows["label"] - rows[FEATURES].to_numpy() @ weights - intercept
    return np.sqrt((error**2).mean()), 1 - (error**2).sum() / ((rows["label"] - rows["label"].mean()) ** 2).sum()


def test_training_scales(spark, small_dir, labelled):
    train = labelled[labelled["split"] == "train"]
    for r in training.standardize(spark, small_dir).collect():
        assert (r["mean"], r["scale"], r["rows"]) == pytest.approx((train[r["feature"]].mean(), train[r["feature"]].std(ddof=0), len(train)))


def test_the_trained_model_is_scored_and_saved(spark, small_dir, labelled, scratch):
    found = {r["split"]: tuple(r)[1:] for r in training.train_next_bar_model(
        spark, small_dir, store_path=f"{scratch}/models", history_path=f"{scratch}/runs").collect()}
    weights, intercept = ridge(labelled[labelled["split"] == "train"])
    assert sorted(found) == ["test", "train"]
    for split, result in found.items():
        rows = labelled[labelled["split"] == split]
        assert result == pytest.approx((len(rows), *fit_of(rows, weights, intercept)), rel=1e-6)
    (saved,) = spark.read.parquet(f"{scratch}/models").collect()
    assert saved["coefficients"] == pytest.approx(weights, rel=1e-6)
    assert spark.read.parquet(f"{scratch}/runs").first()["rmse"] == pytest.approx(found["test"][1])


def test_each_symbol_gets_its_own_model(spark, small_dir, scratch):
    rows = examples(spark, small_dir).toPandas()
    found = {r["symbol"]: r for r in training.train_models_per_symbol(spark, small_dir, store_path=scratch).collect()}
    sizes = rows.groupby("symbol").size()
    assert {s: r["examples"] for s, r in found.items()} == sizes[sizes >= 2].to_dict()
    for symbol, r in found.items():
        own = rows[rows["symbol"] == symbol]
        if len(own) > 20:
            assert (r["rmse"], r["r2"]) == pytest.approx(fit_of(own, *ridge(own)), rel=1e-5)


def test_saved_versions_are_compared_on_the_holdout(spark, small_dir):
    rows = examples(spark, small_dir)
    funds = spark.read.parquet(f"{small_dir}/instruments.parquet").where("asset_class = 'etf'").select("symbol")
    rows = rows.join(funds, "symbol").toPandas()
    models = spark.read.parquet(f"{small_dir}/model_versions.parquet").where("name = 'next_bar_price' and coefficients is not null")
    want = {m["version"]: (len(rows), np.sqrt(((rows["label"] - rows[m["features"]] @ m["coefficients"] - m["intercept"]) ** 2).mean()))
            for m in models.collect()}
    found = {r["version"]: (r["examples"], r["rmse"]) for r in serving.compare_models(spark, small_dir).collect()}
    assert sorted(found) == sorted(want) and all(found[v] == pytest.approx(want[v]) for v in want)


def test_versions_are_scored_once_for_a_promotion(spark, small_dir, scratch):
    promoted = serving.promote_champion(spark, small_dir, registry_path=f"{scratch}/registry")
    assert not any("/bars.parquet" in file for file in promoted.inputFiles())
    stages = {r["version"]: r["stage"] for r in spark.read.parquet(f"{scratch}/registry").where("name = 'next_bar_price'").collect()}
    rows = promoted.collect()
    assert all(stages[r["version"]] == r["new_stage"] for r in rows)
    assert [r["version"] for r in rows if r["new_stage"] == "Production"] == [min(rows, key=lambda r: (r["rmse"], -r["version"]))["version"]]


def test_the_saved_baseline_is_the_scored_period(spark, small_dir, scratch):
    found = storage.baseline_snapshot(spark, small_dir, path=scratch)
    week = complete_rows(spark, small_dir).where("ts >= '2026-03-02' and ts < '2026-03-09'")
    scored = serving.score(spark, small_dir)
    want = week.join(scored, ["symbol", "ts"]).select(found.columns)
    assert want.count() > 0
    assert found.exceptAll(want).count() == want.exceptAll(found).count() == 0


def test_daily_drift_of_the_stream_equals_a_test_of_each_day_alone(spark, small_dir, scratch):
    found = {r["metric_ts"]: r for r in jobs.stream_drift(spark, small_dir, root=scratch).collect()}
    log = spark.read.parquet(f"{small_dir}/prediction_log.parquet").dropDuplicates(["log_id"]).withColumn("day", utc_day_start("ts"))
    log = log.where("logged_at <= day + interval 2 days")
    saved = spark.read.parquet(f"{small_dir}/drift_baseline.parquet")
    busiest = max(found.values(), key=lambda r: r["rows"])["metric_ts"]
    for day in (busiest, max(found)):
        today = log.where(F.col("day") == F.lit(day))
        alone = {r["column_name"]: r for r in drift.column_drift(saved, today, drift.monitored_columns()).collect()}
        assert found[day]["rows"] == today.count()
        assert found[day]["prediction_drift"] == pytest.approx(alone["prediction"]["score"], rel=1e-9)
        assert found[day]["num_drifted_columns"] == sum(r["drifted"] for r in alone.values())


def test_all_families_fit_features_that_determine_each_other(spark, monkeypatch):
    """A band follows from the average and the other band, and the histogram from its lines; the examples are made up."""
    rng = np.random.default_rng(3)
    price = np.cumsum(rng.normal(size=5000)) * 0.01
    width, line, signal = np.abs(rng.normal(size=5000)) * 0.002, rng.normal(size=5000), rng.normal(size=5000)
    known = {"atr": width * 3, "macd_line": line, "signal_line": signal, "macd_hist": line - signal, "return_pct": rng.normal(size=5000),
             "upper_band": price + width, "lower_band": price - width, "sma": price, "label": price + 0.001 * line + 0.002 * rng.normal(size=5000)}
    rows = [(*map(float, r), ("train", "test", "validate")[k % 3]) for k, r in enumerate(zip(*(known[c] for c in [*FEATURES, "label"]), strict=True))]
    ex = spark.createDataFrame(rows, [*FEATURES, "label", "split"])
    fit = training.fit_boosted
    monkeypatch.setattr(training, "_split", lambda *_: ex)
    monkeypatch.setattr(training, "fit_boosted", lambda *a: fit(*a, rounds=40))
    found = {r["family"]: r for r in training.compare_model_families(spark, "unused").collect()}
    assert list(found) == ["ols", "ridge", "lasso", "sgd", "boosted_trees"] and found["boosted_trees"]["params"]["rounds"] == "40"
    assert all(found[f]["rmse"] == pytest.approx(0.002, rel=0.1) for f in ("ols", "ridge", "lasso")) and all(r["r2"] > 0.98 for r in found.values())
