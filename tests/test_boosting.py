"""Boosted trees against plain recursion; all rows are made up for the tests."""

from __future__ import annotations

from dataclasses import asdict, replace

import numpy as np
import pytest
from tickwise.plans import training

FEATURES = ["a", "b", "low"]


def made_up(n=300, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.integers(-4, 5, (n, 3)) / 4  # few values, so that each has a bin of its own
    y = np.where(x[:, 0] > 0.3, 5, 1) + x[:, 1] ** 2 + 0.1 * rng.standard_normal(n)
    return x, y


def frame(spark, x, y, validates=None):
    validates = np.zeros(len(y), bool) if validates is None else validates
    rows = [(*map(float, r), float(t), bool(v)) for r, t, v in zip(x, y, validates, strict=True)]
    return spark.createDataFrame(rows, "a double, b double, low double, label double, validates boolean").repartition(3)


def plain_trees(x, y, s, rounds):
    """Each tree by recursion over all values, with the gain and leaf formulas written out."""
    shrink = lambda g: np.sign(g) * max(abs(g) - s.l1, 0)
    now = np.full(len(y), float(np.float32(y.mean())))

    def grow(rows, depth):
        g = (now - y)[rows]
        best = (1e-9, None)
        if depth:
            for f in range(x.shape[1]):
                for cut in np.unique(x[rows, f])[:-1]:
                    left = x[rows, f] <= cut
                    if min(left.sum(), (~left).sum()) >= max(1, s.min_child_weight):
                        score = lambda part: shrink(g[part].sum()) ** 2 / (part.sum() + s.l2)
                        gain = score(left) + score(~left) - score(left | True)
                        if gain > best[0] + 1e-9:
                            best = (gain, f, cut)
        if best[1] is None:
            out[rows] = -s.learning_rate * shrink(g.sum()) / (len(rows) + s.l2)
        else:
            left = x[rows, best[1]] <= best[2]
            grow(rows[left], depth - 1), grow(rows[~left], depth - 1)

    for _ in range(rounds):
        out = np.zeros(len(y))
        grow(np.arange(len(y)), s.max_depth)
        now = now + out
    return now


def test_every_drawn_setting_is_tried_and_listed(spark, small_dir, monkeypatch):
    seen = []
    fit = training.fit_boosted
    monkeypatch.setattr(training, "fit_boosted", lambda rows, features, settings, *a, **k: seen.extend(settings) or fit(rows, features, settings, *a, **k))
    found = training.tune(spark, small_dir, trials=3, max_iter=2, batch=2).orderBy("trial").collect()
    assert [{n: v for n, v in r["params"].items() if n != "rounds"} for r in found] == [{n: str(v) for n, v in asdict(s).items()} for s in seen]
    assert all(r["rmse"] > 0 and 1 <= int(r["params"]["rounds"]) <= 2 for r in found) and len(seen) == 3
