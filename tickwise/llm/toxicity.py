"""Toxicity scores from a sparse logistic regression over hashed words, word pairs and skip pairs.

The model learns online with FTRL-proximal: every weight has its own learning rate, and an
L1 penalty keeps all weights at zero that do not earn their place, so the model stays small
enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import text as tx
from tickwise.llm.labels import labelled_sample
from tickwise.llm.language import fold

BITS = 20
SAMPLE = 20_000  # labelled documents to learn from, at most
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1.5, 0.01
CUT = 0.7  # the score from which a text counts as toxic
WARM_UP = 0.4  # share of the sample after which predictions are good enough to calibrate on


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each text, each once, and where each row's features begin."""
    data, offsets = tx.utf8(pc.utf8_lower(column))
    starts, ends, first = tx.spans(data, offsets, tx.PUNCTUATION)
    words = tx.span_hashes(data, starts, ends)
    row = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(first))
    keys = [(row << np.uint64(BITS)) | (words >> np.uint64(64 - BITS))]
    for gap in (1, 2):
        pair = tx.mix(words[:-gap] * np.uint64(tx.WORD_BASE) + words[gap:] + np.uint64(gap)) >> np.uint64(64 - BITS)
        keys.append(((row[gap:] << np.uint64(BITS)) | pair)[row[gap:] == row[:-gap]])
    found = np.unique(np.concatenate(keys))
    return (found & np.uint64((1 << BITS) - 1)).astype(np.int64), np.searchsorted(found, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(BITS))


class FollowTheLeader:
    """FTRL-proximal logistic regression; the last weight is the intercept and has no penalty."""

    def __init__(self):
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        small = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -small / ((BETA + np.sqrt(n)) / ALPHA + L2)

    def learn(self, at: np.ndarray, y: int) -> float:
        """Predict the log odds, then learn from the answer."""
        at = np.append(at, 1 << BITS)
        w = self.weights(at)
        odds = float(w.sum())
        slope = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - y
        before = self.n[at]
        self.n[at] = before + slope * slope
        self.z[at] += slope - (np.sqrt(self.n[at]) - np.sqrt(before)) / ALPHA * w
        return odds


def best_cut(odds: np.ndarray, y: np.ndarray) -> float:
    """The log odds that separate the labels with the highest F1."""
    order = np.argsort(-odds)
    hits = np.cumsum(y[order])
    if not len(y) or not hits[-1]:
        return 0.0
    best = int((hits / (np.arange(1, len(y) + 1) + hits[-1])).argmax())
    return float(odds[order[best : best + 2]].mean())


@dataclass
class ToxicityModel:
    at: np.ndarray
    weight: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << BITS, np.float32)
        out[self.at] = self.weight
        return out


def train(sample: DataFrame) -> ToxicityModel:
    """Learn from rows of doc_id, text and y in an order that a hash of doc_id fixes.

    The sample must be bounded: one task reads it as a stream.  The intercept is set so
    that the best separation of later documents, predicted before they were learned, is
    at the score CUT.  Without any row every score will be 0.5.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, odds, labels = FollowTheLeader(), [], []
        for batch in tx.slices(batches):
            at, first = features(batch.column("text"))
            for k, y in enumerate(batch.column("y").to_pylist()):
                odds.append(model.learn(at[first[k] : first[k + 1]], y))
                labels.append(y)
        late = slice(int(len(odds) * WARM_UP), None)
        weights = model.weights()
        weights[-1] = model.z[-1] and weights[-1] - best_cut(np.array(odds[late]), np.array(labels[late])) + np.log(CUT / (1 - CUT))
        some = np.append(np.flatnonzero(weights[:-1]), 1 << BITS)
        yield pa.RecordBatch.from_pydict({"at": some, "weight": weights[some]})

    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    found = ordered.mapInArrow(learn, "at long, weight double").toPandas().sort_values("at")
    if found.empty:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    return ToxicityModel(found["at"].to_numpy()[:-1], found["weight"].to_numpy()[:-1], float(found["weight"].iloc[-1]))


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row of doc_id and text: doc_id and score from 0 to 1; a null or empty text gets the score of no evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.dense()
        for batch in tx.slices(batches):
            at, first = features(batch.column("text"))
            sums = np.concatenate([[0.0], np.cumsum(weights[at], dtype=np.float64)])
            odds = sums[first[1:]] - sums[first[:-1]] + shared.value.intercept
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = train(labelled_sample(docs, labels.where(fold(3) != 1), "toxic", SAMPLE))
    scored = toxicity(docs, model)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
