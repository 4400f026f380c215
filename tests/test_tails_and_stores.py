from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.config import FEATURES
from tickwise.operators.linear import Moments, solve_lasso
from tickwise.plans.storage import create_ledger, ledger_store, upsert_bars
from tickwise.plans.training import export_training_set, standardized, training_scales
from tickwise.schemas import BARS
from tickwise.sources.store import read_bar_store, write_bar_store
from tickwise.streaming.jobs import stream_ticks_to_bars


def test_an_unfinished_lasso_fails():
    cov = np.array([[1, 0.99, 1], [0.99, 1, 0.9], [1, 0.9, 2.0]])
    with pytest.raises(RuntimeError, match="did not converge"):
        solve_lasso(Moments(100, np.zeros(3), cov), ["a", "b"], 1e-5, max_sweeps=2)


def bars(spark, symbols):
    rows = [(s, k) for s in symbols for k in range(3)]
    prices = [F.lit(1.5).alias(c) for c in ("open", "high", "low", "close", "adj_close")]
    ts = (F.lit("2026-03-02 14:30:00").cast("timestamp") + F.make_interval(mins=F.col("k") * 5))
    found = spark.createDataFrame(rows, "symbol string, k int").select(
        "symbol", ts.alias("ts"), *prices, F.lit(10).cast("long").alias("volume"), ts.alias("received_at"))
    return found.select(*[F.col(f.name).cast(f.dataType) for f in BARS.fields])


def test_symbols_made_of_digits_stay_text(spark, scratch):
    write_bar_store(bars(spark, ["005930", "7203"]), f"{scratch}/store")
    assert {r["symbol"] for r in read_bar_store(spark, f"{scratch}/store").collect()} == {"005930", "7203"}


def test_a_restart_keeps_the_ledger(spark, scratch):
    create_ledger(spark, f"{scratch}/ledger")
    upsert_bars(spark, bars(spark, ["AAAAA"]), f"{scratch}/ledger")
    create_ledger(spark, f"{scratch}/ledger")
    assert ledger_store(spark, f"{scratch}/ledger").count() == 3


def test_standardised_features_of_the_training_rows(spark):
    rows = spark.createDataFrame([tuple(float(x) for x in [1] * 7 + [k]) for k in (1, 3)], ", ".join(f"{f} double" for f in FEATURES))
    out = standardized(rows, training_scales(rows)).orderBy(FEATURES[-1]).collect()
    assert [r[FEATURES[-1]] for r in out] == [-1.0, 1.0] and out[0][FEATURES[0]] == 0.0
    with pytest.raises(ValueError):
        standardized(rows, training_scales(rows.limit(0)))


def test_the_exported_training_set_is_centred_and_replaced_by_a_rerun(spark, small_dir, scratch):
    first = export_training_set(spark, small_dir, scratch).count()
    stored = export_training_set(spark, small_dir, scratch)
    assert stored.count() == first
    train = stored.where("split = 'train'").agg(*[F.avg(f) for f in FEATURES], *[F.stddev_pop(f) for f in FEATURES]).first()
    assert np.allclose(train[:8], 0, atol=1e-8) and np.allclose(train[8:], 1)


def test_a_restart_without_new_ticks_adds_no_bars(spark, small_dir, scratch):
    first = stream_ticks_to_bars(spark, small_dir, root=scratch).count()
    again = stream_ticks_to_bars(spark, small_dir, root=scratch)
    assert again.count() == first == again.select("symbol", "ts").distinct().count()
