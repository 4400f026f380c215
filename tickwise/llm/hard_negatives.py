"""Hard negatives: vectors of other labels that score close below an anchor's own neighbours.

Vectors are held as whole numbers, so scores are exact.  Each vector keeps its angles to a
few reference directions and its norm.  On the sphere the angle between two vectors lies
between the difference and the sum of their angles to any reference, which bounds their
cosine, and times both norms their score.  Vectors are kept in groups that point the same
way, with the range of angles and norms of each group.  A group is scored against an anchor
only if its bounds reach into a window of scores that the anchor still looks for.

The anchors are searched for in all groups, some thousands at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.ranking import Leaders, ranked
from tickwise.session import materialize

STEPS = 256  # whole-number steps to one unit of a component
LARGEST = 1 << 26  # largest size of a component in steps, so that scores fit into 64 bits
POSITIVES, NEGATIVES = 5, 10
LOWEST, HIGHEST = 30, 90  # percent of the positive's score between which a negative may score

REFERENCES = 16
REFERENCE_SAMPLE = 2048  # vectors that the reference directions are chosen from; any choice gives the same results
GROUP_ROWS = 256
ANCHORS_AT_ONCE = 8192
ANGLE_SLACK = 1e-6  # far above rounding errors of angles
EXACT = 2.0**52  # sums below this are exact in double precision

GROUP = "width int, ids binary, labels binary, codes binary, low array<double>, high array<double>, shortest double, longest double"
NO_SCORE = np.iinfo(np.int64).min + 1


def usable(table: DataFrame) -> DataFrame:
    """The rows that take part: with a label, and a vector without null or non-finite components."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad & (F.size("embedding") > 0)
    )


def codes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each width of the vectors their rows, and their components as whole numbers of steps."""
    widths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(widths) - widths
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        found = np.floor(values[starts[rows][:, None] + np.arange(width)] * STEPS)
        yield width, rows, np.clip(found, -LARGEST, LARGEST)


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of every vector to every reference; a vector of zeros counts as upright to all."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1), -1, 1))


def reference_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector width some unit vectors, each the farthest from those before it in a sample."""
    sample = vectors.orderBy(F.xxhash64("vec_id", "label"), "vec_id").limit(REFERENCE_SAMPLE).select("embedding").toArrow()
    out = {}
    for width, _, found in codes(sample.column(0).combine_chunks()):
        norms = np.linalg.norm(found, axis=1, keepdims=True)
        found = found[norms[:, 0] > 0] / norms[norms[:, 0] > 0]
        if not len(found):
            continue
        chosen = found[:1]
        while len(chosen) < min(REFERENCES, len(found)):
            chosen = np.vstack([chosen, found[np.argmin((found @ chosen.T).max(axis=1))]])
        out[width] = chosen
    return out


def groups(vectors: DataFrame, directions: dict[int, np.ndarray]) -> DataFrame:
    """The vectors in groups of one width that point the same way, with the bounds of each group."""
    references = vectors.sparkSession.sparkContext.broadcast(directions)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, rows, found in codes(batch.column("embedding")):
                angle = angles(found, references.value.get(width, np.zeros((1, width))))
                part = batch.select(["vec_id", "label"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.full(len(rows), width, np.int32)), pa.array(angle.argmin(axis=1).astype(np.int32)),
                     pa.array(angle.min(axis=1)), pa.array([x.tobytes() for x in found.astype(np.int32)])],
                    ["vec_id", "label", "width", "nearest", "angle", "code"],
                )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            new = (batch["width"].diff().fillna(0) != 0) | (batch["nearest"].diff().fillna(0) != 0)
            parts = [x.iloc[k : k + GROUP_ROWS] for _, x in batch.groupby(new.cumsum()) for k in range(0, len(x), GROUP_ROWS)]
            rest = parts.pop() if parts else None
            yield from map(group, parts)
        if rest is not None and len(rest):
            yield group(rest)

    def group(part: pd.DataFrame) -> pd.DataFrame:
        width = int(part["width"].iloc[0])
        found = np.frombuffer(b"".join(part["code"]), np.int32).reshape(-1, width).astype(np.float64)
        angle, norm = angles(found, references.value.get(width, np.zeros((1, width)))), np.linalg.norm(found, axis=1)
        return pd.DataFrame({
            "width": [width], "ids": [part["vec_id"].to_numpy(np.int64).tobytes()], "labels": [part["label"].to_numpy(np.int64).tobytes()],
            "codes": [b"".join(part["code"])], "low": [angle.min(axis=0)], "high": [angle.max(axis=0)],
            "shortest": [norm.min()], "longest": [norm.max()],
        })

    placed = vectors.mapInArrow(place, "vec_id long, label long, width int, nearest int, angle double, code binary")
    order = ["width", "nearest", "angle", "vec_id"]
    return materialize(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(cut, GROUP), "vector-groups")


class Anchors:
    """Anchors of one width, with their angles to the references."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, references: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.norms, self.angles = np.linalg.norm(vectors, axis=1), angles(vectors, references)

    def bounds(self, group: dict) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that any vector of a group can have with each anchor."""
        low, high = np.array(group["low"]) - ANGLE_SLACK, np.array(group["high"]) + ANGLE_SLACK
        nearest = np.maximum(low - self.angles, self.angles - high).max(axis=1).clip(0, np.pi)
        farthest = np.minimum(self.angles + high, 2 * np.pi - self.angles - low).min(axis=1).clip(0, np.pi)
        least, most = np.cos(farthest), np.cos(nearest)
        size = self.norms * (1 + ANGLE_SLACK)
        return (size * least * np.where(least < 0, group["longest"], group["shortest"]) - 1,
                size * most * np.where(most > 0, group["longest"], group["shortest"]) + 1)

    def scores(self, vectors: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Exact scores of the vectors with the chosen anchors."""
        wanted = self.vectors[chosen]
        if np.abs(vectors).max() * np.abs(wanted).max() * vectors.shape[1] < EXACT:
            return (vectors @ wanted.T).astype(np.int64)
        return vectors.astype(np.int64) @ wanted.astype(np.int64).T


def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Groups one by one: their bounds and codes, ids and labels."""
    for batch in batches:
        for k in range(batch.num_rows):
            group = batch.slice(k, 1).to_pylist()[0]
            yield group, np.frombuffer(group["ids"], np.int64), np.frombuffer(group["labels"], np.int64)


def vectors_of(group: dict) -> np.ndarray:
    return np.frombuffer(group["codes"], np.int32).reshape(-1, group["width"]).astype(np.float64)


def nearest_of_label(grouped: DataFrame, anchors: Anchors, k: int) -> pd.DataFrame:
    """The ``k`` best other vectors of each anchor's own label: anchor, rank, vec_id and score."""
    shared = grouped.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, best = shared.value, Leaders(len(shared.value.ids), k, NO_SCORE)
        for group, ids, labels in opened(batches):
            chosen = np.flatnonzero((wanted.bounds(group)[1] >= best.least) & np.isin(wanted.labels, labels))
            if len(chosen):
                scores = wanted.scores(vectors_of(group), chosen)
                fit = (labels[:, None] == wanted.labels[chosen]) & (ids[:, None] != wanted.ids[chosen]) & (scores >= best.least[chosen])
                row, column = np.nonzero(fit)
                best.add(chosen[column], scores[row, column], ids[row])
        if best.parts:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, best.settle())), ["anchor", "score", "vec_id"])

    found = grouped.mapInArrow(search, "anchor long, score long, vec_id long")
    return ranked(found, ["anchor"], "vec_id", k).toPandas()


def negatives(grouped: DataFrame, anchors: Anchors, positives: pd.DataFrame, k: int, percent: tuple[int, int]) -> DataFrame:
    """The ``k`` best vectors of other labels inside the window of scores under each positive."""
    positives = positives.sort_values(["anchor", "rank"], ignore_index=True)
    anchor, score = positives["anchor"].to_numpy(), positives["score"].to_numpy()
    low, high = -(-percent[0] * score // 100), percent[1] * score // 100
    places = positives["rank"].to_numpy() - 1
    tables = np.full((3, places.max() + 1, len(anchors.ids)), -1)  # by the positive's place: window number, low and high
    tables[1:] = [[[1]], [[0]]]
    tables[:, places, anchor] = np.arange(len(anchor)), low, high
    shared = grouped.sparkSession.sparkContext.broadcast((anchors, tables, anchors.ids[anchor], positives["vec_id"].to_numpy(), score))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, (window, low, high), anchor_ids, positive_ids, positive_scores = shared.value
        best = Leaders(len(anchor_ids), k, NO_SCORE)
        for group, ids, labels in opened(batches):
            reach = wanted.bounds(group)
            least = np.maximum(low, best.least[window])
            chosen = np.flatnonzero(((reach[1] >= least) & (reach[0] <= high) & (least <= high)).any(axis=0))
            if not len(chosen):
                continue
            scores = wanted.scores(vectors_of(group), chosen)
            other = labels[:, None] != wanted.labels[chosen]
            for numbers, lowest, highest in zip(window[:, chosen], least[:, chosen], high[:, chosen], strict=True):
                row, column = np.nonzero(other & (scores >= lowest) & (scores <= highest))
                if len(row):
                    best.add(numbers[column], scores[row, column], ids[row])
        if best.parts:
            at, scores, ids = best.settle()
            yield pa.RecordBatch.from_arrays(
                list(map(pa.array, (at, anchor_ids[at], positive_ids[at], positive_scores[at], scores, ids))),
                ["window", "anchor_id", "positive_id", "positive_score", "score", "negative_id"],
            )

    found = grouped.mapInArrow(search, "window long, anchor_id long, positive_id long, positive_score long, score long, negative_id long")
    return ranked(found, ["window"], "negative_id", k).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")
    )


def anchors_in_turns(vectors: DataFrame, references: dict[int, np.ndarray]) -> Iterator[Anchors]:
    """All anchors, of one width and about ANCHORS_AT_ONCE at a time."""
    vectors = materialize(vectors, "anchors")
    for width, n in sorted(vectors.groupBy(F.size("embedding")).count().collect()):
        turns = n // ANCHORS_AT_ONCE + 1
        for turn in range(turns):
            part = vectors.where((F.size("embedding") == width) & (F.pmod(F.xxhash64("vec_id"), F.lit(turns)) == turn)).toArrow()
            for _, rows, found in codes(part.column("embedding").combine_chunks()):
                ids, labels = (part.column(c).to_numpy()[rows] for c in ("vec_id", "label"))
                yield Anchors(ids, labels, found, references.get(width, np.zeros((1, width))))


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(table: DataFrame, anchor_every: int = 100, positives: int = POSITIVES, k: int = NEGATIVES,
                   percent: tuple[int, int] = (LOWEST, HIGHEST)) -> DataFrame:
    """For each anchor and each of its positives, the best vectors of other labels in the positive's window.

    ``table`` has vec_id, embedding and label; other columns are ignored.  Anchors are the
    vectors whose vec_id is divisible by ``anchor_every``.  An anchor's positives are the
    ``positives`` best other vectors of its label, and a negative's score lies within
    ``percent`` of the positive's.  Scores are inner products of components in whole steps of
    1 / STEPS, rounded down; equal scores rank by vec_id.  Rows with a null id or label and
    vectors that are null, empty or hold a null or non-finite component take no part.
    Vectors of different widths are not compared.  Components beyond LARGEST steps count as
    that.  A vec_id on several rows stands for a vector of each, but never for its own
    neighbour.
    """
    vectors = usable(table)
    references = reference_directions(vectors)
    grouped = groups(vectors, references)
    results = [table.sparkSession.createDataFrame([], RESULT)]
    for anchors in anchors_in_turns(vectors.where(F.col("vec_id") % anchor_every == 0), references):
        same = grouped.where(F.col("width") == anchors.vectors.shape[1])
        near = nearest_of_label(same, anchors, positives)
        if len(near):
            results.append(materialize(negatives(same, anchors, near, k, percent), "hard-negatives"))
    return reduce(DataFrame.union, results)
