"""Drift statistics: golden values, test selection, p-values, brute-force comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest
from tickwise.operators import drift as dr


def _sides(spark, base, cur, column="x"):
    b = spark.createDataFrame([(float(v),) for v in base], f"{column} double")
    c = spark.createDataFrame([(float(v),) for v in cur], f"{column} double")
    return b, c


def _stats(spark, base, cur, buckets=4):
    b, c = _sides(spark, base, cur)
    bl = dr.unpivot_finite(b, [("x", "x")])
    cl = dr.unpivot_finite(c, [("x", "x")])
    return dr.drift_statistics(bl, cl, buckets=buckets).first()


def test_golden_ks_and_wasserstein(spark):
    r = _stats(spark, [1, 2, 3, 4], [3, 4, 5, 6])
    assert r["ks_statistic"] == pytest.approx(0.5)
    assert r["wasserstein"] == pytest.approx(2.0)
    assert r["wasserstein_score"] == pytest.approx(1.788854, abs=1e-6)


def test_self_comparison_is_zero(spark):
    vals = [1, 2, 2, 3, 7, 9, 9, 9]
    r = _stats(spark, vals, vals)
    assert r["ks_statistic"] == 0
    assert r["wasserstein"] == 0
    assert r["jensen_shannon"] == pytest.approx(0, abs=1e-12)
    assert r["ks_p_value"] == 1.0


def _brute(base, cur):
    base, cur = np.sort(base), np.sort(cur)
    values = np.union1d(base, cur)
    fb = np.searchsorted(base, values, side="right") / len(base)
    fc = np.searchsorted(cur, values, side="right") / len(cur)
    gap = np.abs(fb - fc)
    w = float(np.sum(gap[:-1] * np.diff(values)))
    p = np.array([np.sum(base == v) for v in values]) / len(base)
    q = np.array([np.sum(cur == v) for v in values]) / len(cur)
    m = (p + q) / 2
    js = 0.5 * np.sum(np.where(p > 0, p * np.log(np.where(p > 0, p, 1) / m), 0)) + 0.5 * np.sum(
        np.where(q > 0, q * np.log(np.where(q > 0, q, 1) / m), 0))
    return gap.max(), w, math.sqrt(js)


def test_matches_brute_force_across_bucket_edges(spark):
    rng = np.random.default_rng(4)
    base = np.round(rng.normal(size=700), 2)
    cur = np.round(rng.normal(0.3, 1.2, size=500), 2)
    r = _stats(spark, base, cur, buckets=16)
    d, w, js = _brute(base, cur)
    assert r["ks_statistic"] == pytest.approx(d, abs=1e-12)
    assert r["wasserstein"] == pytest.approx(w, rel=1e-9)
    assert r["jensen_shannon"] == pytest.approx(js, rel=1e-9)


@pytest.mark.parametrize(
    "n_base, distinct, test",
    [(1000, 6, "ks"), (1000, 5, "chi_square"), (1000, 3, "chi_square"), (1000, 2, "z"),
     (1001, 6, "wasserstein"), (1001, 5, "jensen_shannon"), (1001, 2, "jensen_shannon")],
)
def test_test_selection(spark, n_base, distinct, test):
    base = [i % distinct for i in range(n_base)]
    cur = [i % distinct for i in range(300)]
    b, c = _sides(spark, base, cur)
    out = dr.column_drift(b, c, [("x", "x", "x")]).first()
    assert out["test"] == test


def test_empty_side_has_no_test(spark):
    b, _ = _sides(spark, [1, 2, 3], [1])
    c = spark.createDataFrame([(float("nan"),), (None,)], "x double")
    out = dr.column_drift(b, c, [("x", "x", "x")]).first()
    assert out["test"] is None and out["score"] is None and out["drifted"] is False


def test_chi_square_infinite_when_new_value(spark):
    r = _stats(spark, [1, 1, 2, 2], [1, 2, 3])
    assert r["chi_square"] == math.inf
    assert r["chi_square_p_value"] == 0.0


def test_missing_cells(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), float("inf")), (2.0, 3.0)], "a double, b double")
    r = dr.missing_cells(df, ["a", "b"]).first()
    assert (r["rows"], r["cells"], r["missing_cells"]) == (3, 6, 3)
    assert r["share"] == pytest.approx(0.5)


def test_dataset_drift_share(spark):
    rows = [("a", "ks", True), ("b", "ks", False), ("c", None, False), ("d", "z", True)]
    per = spark.createDataFrame(rows, "column_name string, test string, drifted boolean")
    r = dr.dataset_drift(per).first()
    assert (r["columns"], r["drifted_columns"]) == (3, 2)
    assert r["dataset_drift"] is True


def test_limits_decide_on_the_test_and_on_drift(spark):
    b, c = _sides(spark, range(50), range(10, 60))
    found = dr.column_drift(b, c, [("x", "x", "x")]).first()
    assert (found["test"], found["threshold"]) == ("ks", 0.05)
    strict = dr.column_drift(b, c, [("x", "x", "x")], p_value=found["score"] / 2).first()
    assert not strict["drifted"] or not found["drifted"]
    wide = dr.column_drift(b, c, [("x", "x", "x")], small_baseline=10, distance=5.0).first()
    assert (wide["test"], wide["threshold"], wide["drifted"]) == ("wasserstein", 5.0, False)


@pytest.mark.parametrize("index_rows", [2_000_000, 0])
def test_a_stored_index_gives_what_both_sides_give(spark, scratch, monkeypatch, index_rows):
    """Whether the index goes to the tasks or meets the rows in shuffles."""
    monkeypatch.setattr(dr, "INDEX_ROWS", index_rows)
    rng = np.random.default_rng(8)
    base, cur = rng.normal(size=300).round(1), rng.normal(0.3, 1.2, 200).round(1)
    b, c = _sides(spark, base, cur)
    dr.BaselineIndex.of(dr.unpivot_finite(b, [("x", "x")])).save(f"{scratch}/index")
    index = dr.BaselineIndex.load(spark, f"{scratch}/index")
    alone, found = _stats(spark, base, cur), dr.drift_statistics(index, dr.unpivot_finite(c, [("x", "x")])).first()
    assert all(found[name] == pytest.approx(alone[name], rel=1e-9) for name in ("n", "m", "k", "ks_statistic", "wasserstein", "jensen_shannon", "chi_square", "z"))


def test_grouped_values_are_cut_into_buckets_once(spark, monkeypatch):
    """Made-up values of two days; the running counts and the next values share their buckets."""
    rows = [("x", day, float(k % 50)) for day in (1, 2) for k in range(200)]
    current = spark.createDataFrame(rows, "column_name string, day int, value double")
    index = dr.BaselineIndex.of(current.where("day = 1").drop("day"))
    cuts = []
    monkeypatch.setattr(dr, "_quantile_buckets", lambda df, keys, *a, f=dr._quantile_buckets: cuts.append(keys) or f(df, keys, *a))
    found = dr.distribution_tests(index, current, ["day"]).collect()
    assert cuts == [["column_name", "day"]]
    assert [(r["ks_statistic"], r["wasserstein"]) for r in found] == [(pytest.approx(0), pytest.approx(0))] * 2
