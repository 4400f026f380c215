"""Quality scores by a vote of the nearest labelled documents in a latent-semantic space.

A document is a weighted count of its words, of its words' shapes (letters, capitals,
digits and marks in their order) and of words said three times in a row or more, reduced to the
directions that matter most among the labelled documents.  Every document is compared with every labelled one by cosine, block by
block, and the nearest vote with their similarity as weight.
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

WORD_COLUMNS, SHAPE_COLUMNS = 3072, 1024
COLUMNS = WORD_COLUMNS + SHAPE_COLUMNS + 1  # the last is for words said three times in a row
SAMPLE = 4096  # labelled documents that vote, at most
DIMENSIONS = 64
NEIGHBOURS = 15
SHARPNESS = 4  # a vote's weight is the similarity to this power
CUT = 0.3
ROWS = 512

SHAPES = np.array([(0x30 if chr(b).isdigit() else 0x41 if chr(b).isupper() else 0x61) if b > 127 or chr(b).isalnum() else b for b in range(256)], np.uint8)
SHAPES[128:] = 0x61


def counts(column: pa.Array) -> np.ndarray:
    """Damped counts of hashed words, word shapes and repeated words, one row for each text."""
    out = np.zeros(len(column) * COLUMNS, np.float32)
    data, offsets = tx.utf8(pc.utf8_lower(column))
    starts, ends, first = tx.spans(data, offsets, tx.PUNCTUATION)
    words, row = tx.span_hashes(data, starts, ends), np.repeat(np.arange(len(column)), np.diff(first))
    out += np.bincount(row * COLUMNS + (words % np.uint64(WORD_COLUMNS)).astype(np.int64), minlength=len(out))
    again = row[2:][(words[2:] == words[1:-1]) & (words[2:] == words[:-2]) & (row[2:] == row[:-2])]
    data, offsets = tx.utf8(column)
    shape = SHAPES[data]
    keep = np.ones(len(data), bool)
    keep[1:] = shape[1:] != shape[:-1]
    keep[offsets[:-1][np.diff(offsets) > 0]] = True
    offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    data = shape[keep]
    starts, ends, first = tx.spans(data, offsets)
    place = np.repeat(np.arange(len(column)), np.diff(first)) * COLUMNS + (tx.span_hashes(data, starts, ends) % np.uint64(SHAPE_COLUMNS)).astype(np.int64)
    out += np.bincount(place + WORD_COLUMNS, minlength=len(out))
    out = np.log1p(out).reshape(-1, COLUMNS)
    out[:, -1] = np.sqrt(np.bincount(again, minlength=len(column)))  # one column against hundreds of words
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class Neighbourhood:
    """The projection into the latent space, and the labelled vectors in it."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """Share of the nearest votes for label 1; a text without words gets the share among all labels."""
        own = unit(counts(column) @ self.projection)
        near = own @ self.vectors.T
        size = min(NEIGHBOURS, len(self.labels))
        best = np.argpartition(-near, size - 1, axis=1)[:, :size]
        votes = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(float) ** SHARPNESS
        total = votes.sum(axis=1)
        some = total > 0
        return np.where(some, (votes * self.labels[best]).sum(axis=1) / np.where(some, total, 1), self.labels.mean())


def train(sample: DataFrame) -> Neighbourhood:
    """Fit on a bounded sample with doc_id, text and y; without any row every score will be 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, rows=ROWS):
            rows = counts(batch.column("text")).astype(np.float16)
            some = [np.flatnonzero(r).astype(np.uint16) for r in rows]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "y": batch.column("y"),
                "at": [s.tobytes() for s in some], "value": [r[s].tobytes() for r, s in zip(rows, some, strict=True)],
            })

    found = sample.mapInArrow(count, "doc_id long, y int, at binary, value binary").toPandas().sort_values("doc_id")
    if found.empty:
        return Neighbourhood(np.zeros((COLUMNS, 1), np.float32), np.zeros((1, 1), np.float32), np.zeros(1))
    rows = np.zeros((len(found), COLUMNS), np.float32)
    for k, (at, value) in enumerate(zip(found["at"], found["value"], strict=True)):
        rows[k, np.frombuffer(at, np.uint16)] = np.frombuffer(value, np.float16)
    weight = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))).astype(np.float32)
    scaled = unit(rows * weight)
    basis = np.random.default_rng(0).standard_normal((COLUMNS, DIMENSIONS)).astype(np.float32)
    for _ in range(6):  # subspace iteration towards the leading right singular vectors
        basis, _ = np.linalg.qr(scaled.T @ (scaled @ basis))
    projection = (weight[:, None] * basis).astype(np.float32)
    return Neighbourhood(projection, unit(rows @ projection), found["y"].to_numpy(float))


def quality(docs: DataFrame, model: Neighbourhood) -> DataFrame:
    """Per row of doc_id and text: doc_id and score from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, rows=ROWS):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.scores(batch.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, voted by labelled documents of four fifths of the ids."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = train(labelled_sample(docs, labels.where(fold(5) != 0), "quality", SAMPLE))
    scored = quality(docs, model)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
