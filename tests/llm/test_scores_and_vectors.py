"""Classifiers on held-out rows and vector links against all pairs; all rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from tickwise.llm import embeddings, quality, toxicity

NEUTRAL = [f"word{k}" for k in range(300)]


def labelled(spark, marks, n=400):
    rng = random.Random(3)
    rows = []
    for k in range(n):
        words, y = rng.choices(NEUTRAL, k=60), int(rng.random() < 0.3)
        for _ in range(6 * y):
            words[rng.randrange(60)] = rng.choice(marks)
        rows.append((k, " ".join(words), y))
    return spark.createDataFrame(rows, "doc_id long, text string, y int")


def accuracy(scores, rows, cut):
    y = {r["doc_id"]: r["y"] for r in rows.collect()}
    return np.mean([(r["score"] >= cut) == y[r["doc_id"]] for r in scores.collect()])


def test_toxic_words_are_learned(spark):
    rows = labelled(spark, ["nasty", "awful", "vile"])  # stand-ins for insults
    model = toxicity.train(rows.where("doc_id % 4 > 0"))
    held = rows.where("doc_id % 4 = 0")
    assert accuracy(toxicity.toxicity(held, model), held, toxicity.CUT) > 0.9
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert len({r["score"] for r in toxicity.toxicity(odd, model).collect()}) == 1


def test_neighbours_vote_on_quality(spark):
    rows = labelled(spark, ["Well.", "Said;", "Done:"])
    model = quality.train(rows.where("doc_id % 4 > 0"))
    held = rows.where("doc_id % 4 = 0")
    assert accuracy(quality.quality(held, model), held, 0.5) > 0.9
    odd = spark.createDataFrame([(1, None), (2, " ")], "doc_id long, text string")
    assert all(r["score"] == model.labels.mean() for r in quality.quality(odd, model).collect())


def test_close_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 8))
    vectors = np.concatenate([base, base[:40] + 0.03 * rng.standard_normal((40, 8)), base[:5], base[7] + 0.02 * rng.standard_normal((300, 8))])
    label = np.concatenate([np.arange(105) % 2, np.ones(300)]).astype(int)
    rows = [(k, v.tolist(), int(y)) for k, (v, y) in enumerate(zip(vectors, label, strict=True))]
    odd = [[0.0] * 8, None, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] + [1.0] * 7, []]
    rows += [(1000 + k, v, 1) for k, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None), (2001, [1.0, 2.0], 1)]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in
             embeddings.close_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    group = np.arange(len(vectors))
    for _ in range(len(vectors)):
        low = np.where(close, group, len(vectors)).min(axis=1)
        if (low == group).all():
            break
        group = low
    assert {k: found[k] for k in range(len(vectors))} == {k: (close[k].sum() - 1, group[k]) for k in range(len(vectors))}
    assert all(found[r[0]] == (0, r[0]) for r in rows[len(vectors):])
