"""Indicator golden cases, gap rules and invariants."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.functions.columns import nan_to_null
from tickwise.operators import indicators as ind
from tickwise.operators.datasets import drop_incomplete, next_bar_label, select_features
from tickwise.operators.indicators import affine_prefix, ema_path

from helpers import bars_frame

GOLDEN = [(11, 9, 10), (13, 11, 12), (12, 10, 11), (16, 14, 15), (15, 12, 13), (18, 15, 17)]


def golden_bars(spark, symbol="S"):
    return bars_frame(spark, [(symbol, i, h, lo, c, c / 2) for i, (h, lo, c) in enumerate(GOLDEN)])


def test_golden_indicators(spark):
    out = ind.indicator_features(golden_bars(spark), window=3, period=3, spans=(3, 7, 3), chunk_rows=2)
    rows = out.orderBy("ts").collect()
    expect = {
        "return_pct": [None, 20, -8.333333, 36.363636, -13.333333, 30.769231],
        "sma": [5, 5.5, 5.5, 6.333333, 6.5, 7.5],
        "upper_band": [None, 6.914214, 6.5, 8.414999, 8.5, 9.5],
        "lower_band": [None, 4.085786, 4.5, 4.251667, 4.5, 5.5],
        "atr": [None, None, 2.333333, 3.333333, 3.333333, 4.333333],
        "macd_line": [0, 0.25, 0.1875, 0.640625, 0.480469, 0.860352],
        "signal_line": [0, 0.125, 0.15625, 0.398438, 0.439453, 0.649902],
        "macd_hist": [0, 0.125, 0.03125, 0.242188, 0.041016, 0.210449],
    }
    for col, values in expect.items():
        got = [r[col] for r in rows]
        for g, e in zip(got, values):
            if e is None:
                assert g is None, (col, got)
            else:
                assert g == pytest.approx(e, abs=1e-6), (col, got)


def test_true_range_golden(spark):
    out = ind.rolling_features(golden_bars(spark), window=3, period=3).orderBy("ts").collect()
    assert [r["true_range"] for r in out[:3]] == [2.0, 3.0, 2.0]


def test_labels_and_forecast_row(spark):
    feats = ind.indicator_features(golden_bars(spark), window=3, period=3, spans=(3, 7, 3))
    complete = drop_incomplete(select_features(feats))
    labelled = next_bar_label(complete, chunk_rows=1).orderBy("ts").collect()
    assert [r["label"] for r in labelled] == [7.5, 6.5, 8.5]
    assert len(complete.collect()) == 4


def test_ema_gap_rule():
    x = np.array([np.nan, 10.0, np.nan, 20.0])
    out = ema_path(x, np.arange(1, 5), 7)
    assert math.isnan(out[0])
    assert out[1:] == pytest.approx([10.0, 10.0, 13.076923], abs=1e-6)


def test_affine_prefix_matches_loop():
    rng = np.random.default_rng(7)
    c = rng.uniform(0, 1, 1000)
    d = rng.normal(size=1000)
    e, expect = 0.0, []
    for ci, di in zip(c, d):
        e = ci * e + di
        expect.append(e)
    assert affine_prefix(c, d) == pytest.approx(np.array(expect), rel=1e-12, abs=1e-12)


def test_ema_long_series_finite_and_chunk_invariant(spark):
    n = 30_000
    rows = [("L", i, 101.0, 99.0, 100.0 + math.sin(i / 50), 100.0 + math.sin(i / 50)) for i in range(n)]
    bars = bars_frame(spark, rows)
    whole = ind.macd(bars, chunk_rows=1_000_000).orderBy("ts").toPandas()
    chunked = ind.macd(bars, chunk_rows=7_000).orderBy("ts").toPandas()
    assert np.isfinite(whole["signal_line"]).all()
    np.testing.assert_allclose(whole["signal_line"], chunked["signal_line"], rtol=1e-12, atol=1e-12)
    np.testing.assert_allclose(whole["macd_line"], chunked["macd_line"], rtol=1e-12, atol=1e-12)


@pytest.mark.parametrize("n, features, examples", [(13, 0, 0), (14, 1, 0), (15, 2, 1)])
def test_warm_up_counts(spark, n, features, examples):
    rows = [("W", i, 11.0 + i % 3, 9.0, 10.0 + i % 2, 5.0 + i % 4) for i in range(n)]
    feats = ind.indicator_features(bars_frame(spark, rows))
    complete = drop_incomplete(select_features(feats))
    assert complete.count() == features
    assert next_bar_label(complete).count() == examples


def test_symbols_do_not_mix_and_order_does_not_matter(spark):
    a = [("A", i, 11.0 + i % 5, 9.0, 10.0 + i % 7, 5.0 + i % 3) for i in range(60)]
    b = [("B=X", i, 2.0 + i % 2, 1.0, 1.5 + i % 4 / 10, 1.5 + i % 4 / 10) for i in range(60)]
    both = bars_frame(spark, a + b).orderBy(F.rand(3))
    alone = bars_frame(spark, a)
    left = ind.indicator_features(both, chunk_rows=9).where(F.col("symbol") == "A").orderBy("ts").toPandas()
    right = ind.indicator_features(alone).orderBy("ts").toPandas()
    for col in ("atr", "macd_line", "signal_line", "return_pct", "sma", "upper_band"):
        np.testing.assert_allclose(left[col].astype(float), right[col].astype(float), rtol=1e-12, equal_nan=True)


def test_constant_price(spark):
    rows = [("C", i, 10.0, 10.0, 10.0, 10.0) for i in range(30)]
    out = ind.indicator_features(bars_frame(spark, rows)).orderBy("ts").collect()
    assert all(r["macd_line"] == 0 and r["signal_line"] == 0 for r in out)
    assert all(r["return_pct"] == 0 for r in out[1:])
    assert all(r["upper_band"] == r["sma"] == r["lower_band"] for r in out[1:])


def test_nan_same_as_null_and_zero_previous_price(spark):
    rows = [("Z", i, 11.0, 9.0, 10.0, float(i % 5)) for i in range(25)]
    with_nan = rows[:]
    with_nan[7] = ("Z", 7, 11.0, 9.0, 10.0, float("nan"))
    with_null = rows[:]
    with_null[7] = ("Z", 7, 11.0, 9.0, 10.0, None)
    a = ind.indicator_features(bars_frame(spark, with_nan).withColumn("adj_close", nan_to_null("adj_close")))
    b = ind.indicator_features(bars_frame(spark, with_null))
    pa, pb = a.orderBy("ts").toPandas(), b.orderBy("ts").toPandas()
    np.testing.assert_allclose(pa["signal_line"], pb["signal_line"], equal_nan=True)
    ret = pb["return_pct"].tolist()
    assert math.isnan(ret[1])  # previous adjusted close is 0 -> no return, no error
    assert ret[8] == pytest.approx(100.0 * (3 / 1 - 1))  # carried over the missing bar


def test_later_bars_do_not_change_earlier_rows(spark):
    rows = [("P", i, 11.0 + i % 3, 9.0, 10.0 + i % 4, 5.0 + i % 6) for i in range(80)]
    short = ind.indicator_features(bars_frame(spark, rows[:50]), chunk_rows=11).orderBy("ts").toPandas()
    long = ind.indicator_features(bars_frame(spark, rows), chunk_rows=11).orderBy("ts").toPandas().head(50)
    for col in ("atr", "signal_line", "sma", "return_pct"):
        np.testing.assert_allclose(short[col].astype(float), long[col].astype(float), rtol=1e-12, equal_nan=True)
