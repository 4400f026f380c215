"""Near-duplicate vectors found with an epsilon grid order join.

Unit vectors with a cosine of at least ``threshold`` lie within a distance epsilon of each
other.  Vectors are sorted by their grid cells of width epsilon on the leading principal
dimensions, and the sorted sequence is cut into blocks.  Two blocks are joined only if
their bounding boxes on these dimensions come within epsilon.  The join halves both
sequences again and again, skips intervals that are provably too far apart, and compares
the vectors of what is left in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components, spanning_links
from tickwise.session import materialize

THRESHOLD = 0.98
GRID_DIMENSIONS = 6
BLOCK_ROWS = 1024
LEAF_ROWS = 128
SAFETY = 1e-6  # added to epsilon, far above rounding errors

BLOCK = "block long, label long, low array<double>, high array<double>, rows int, ids binary, copies binary, vectors binary, cells binary"


def usable_vectors(table: DataFrame) -> DataFrame:
    """One row for each distinct labelled vector: label, embedding, node (its smallest vec_id) and copies."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    return table.where(whole).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))


def principal_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector width, the leading eigenvectors of the second moments of all unit vectors."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, _, unit in by_width(batch.column("embedding")):
                sums[width] = sums.get(width, 0) + unit.T @ unit
        for width, total in sums.items():
            row, column = np.triu_indices(width)
            yield pa.RecordBatch.from_pydict({"width": np.full(len(row), width, np.int64), "row": row, "column": column, "sum": total[row, column]})

    sums = vectors.select("embedding").mapInArrow(moments, "width long, row long, column long, sum double")
    found = sums.groupBy("width", "row", "column").agg(F.sum("sum").alias("sum")).toPandas()
    out = {}
    for width, part in found.groupby("width"):
        total = np.zeros((width, width))
        total[part["row"], part["column"]] = total[part["column"], part["row"]] = part["sum"]
        out[int(width)] = np.linalg.eigh(total)[1][:, ::-1][:, :GRID_DIMENSIONS]
    return out


def by_width(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Vectors of equal width with their rows, scaled to length one in double precision."""
    rows = column.to_pandas()
    widths = rows.map(len).to_numpy()
    for width in np.unique(widths).tolist():
        at = np.flatnonzero(widths == width)
        vectors = np.stack(rows.iloc[at].to_list()).astype(np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
        yield width, at, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def blocks(vectors: DataFrame, epsilon: float) -> DataFrame:
    """The vectors in epsilon grid order, as blocks of one label and width with their bounding boxes."""
    directions = vectors.sparkSession.sparkContext.broadcast(principal_directions(vectors))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, at, unit in by_width(batch.column("embedding")):
                place = unit @ directions.value[width]
                place = np.pad(place, ((0, 0), (0, GRID_DIMENSIONS - place.shape[1])))
                cells = np.floor(place / epsilon).astype(np.int64)
                part = batch.select(["label", "node", "copies"]).take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.full(len(at), width, np.int32)), pa.array(list(cells), pa.list_(pa.int64())),
                     pa.array([x.tobytes() for x in place]), pa.array([x.tobytes() for x in unit])],
                    ["label", "node", "copies", "width", "cell", "place", "unit"],
                )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            new = (batch["label"].diff().fillna(0) != 0) | (batch["width"].diff().fillna(0) != 0)
            parts = [x.iloc[k : k + BLOCK_ROWS] for _, x in batch.groupby(new.cumsum()) for k in range(0, len(x), BLOCK_ROWS)]
            rest = parts.pop() if parts else None
            yield from map(block, parts)
        if rest is not None and len(rest):
            yield block(rest)

    def block(part: pd.DataFrame) -> pd.DataFrame:
        place = np.frombuffer(b"".join(part["place"])).reshape(len(part), -1)
        return pd.DataFrame({
            "label": [part["label"].iloc[0]], "low": [place.min(axis=0)], "high": [place.max(axis=0)], "rows": [len(part)],
            "ids": [part["node"].to_numpy(np.int64).tobytes()], "copies": [part["copies"].to_numpy(np.int64).tobytes()],
            "vectors": [b"".join(part["unit"])], "cells": [place.tobytes()],
        })

    placed = vectors.select(F.col("label").cast("long"), "node", "copies", "embedding").mapInArrow(
        project, "label long, node long, copies long, width int, cell array<long>, place binary, unit binary"
    )
    placed = materialize(placed, "projected")
    ordered = placed.repartitionByRange("label", "width", "cell", "node").sortWithinPartitions("label", "width", "cell", "node")
    found = ordered.mapInPandas(cut, BLOCK.removeprefix("block long, "))
    return materialize(found.select(F.monotonically_increasing_id().alias("block"), "*"), "blocks")


def joined_intervals(left: np.ndarray, right: np.ndarray, epsilon: float) -> Iterator[tuple[slice, slice]]:
    """Pairs of intervals of two sequences whose bounding boxes come within epsilon, halved down to leaves."""
    todo = [(0, len(left), 0, len(right))]
    while todo:
        a, b, c, d = todo.pop()
        one, two = left[a:b], right[c:d]
        gap = np.maximum(np.maximum(one.min(axis=0) - two.max(axis=0), two.min(axis=0) - one.max(axis=0)), 0)
        if (gap * gap).sum() > epsilon * epsilon:
            continue
        if b - a <= LEAF_ROWS and d - c <= LEAF_ROWS:
            yield slice(a, b), slice(c, d)
        elif b - a >= d - c:
            middle = (a + b) // 2
            todo += [(a, middle, c, d), (middle, b, c, d)]
        else:
            middle = (c + d) // 2
            todo += [(a, b, c, middle), (a, b, middle, d)]


def close_vectors(table: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of vec_id, embedding and label: vec_id, n_links and component_id.

    Vectors of equal label are linked if their cosine is at least ``threshold``.  Null, zero
    and non-finite vectors, vectors with a null label, and vectors of different widths link
    with nothing.  ``n_links`` counts linked vectors, copies each; ``component_id`` is the
    smallest vec_id reachable, the vector itself included.
    """
    table = table.select(F.col("vec_id").cast("long"), "embedding", F.col("label"))
    epsilon = float(np.sqrt(2 - 2 * threshold)) + SAFETY
    vectors = materialize(usable_vectors(table), "vectors")
    cut = blocks(vectors, epsilon)

    # blocks meet on the strips of the first dimension that they and their neighbourhood touch
    def strip(x: Column) -> Column:
        return F.floor(x / epsilon).cast("int")

    sides = cut.select("block", "label", "low", "high", F.octet_length("vectors").alias("size"), "rows")
    left = sides.withColumn("strip", F.explode(F.sequence(strip(F.col("low")[0]), strip(F.col("high")[0]) + 1)))
    right = left.select(*[F.col(c).alias(f"{c}_2") for c in left.columns])
    gaps = F.zip_with(
        F.arrays_zip("low", "high"), F.arrays_zip("low_2", "high_2"),
        lambda a, b: F.pow(F.greatest(a["low"] - b["high_2"], b["low_2"] - a["high"], F.lit(0.0)), 2),
    )
    near = F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x) <= epsilon * epsilon
    same_width = F.col("size") * F.col("rows_2") == F.col("size_2") * F.col("rows")
    pairs = left.join(right, (F.col("label") == F.col("label_2")) & (F.col("strip") == F.col("strip_2")) & (F.col("block") <= F.col("block_2")))
    pairs = pairs.where(near & same_width).select("block", "block_2").distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                yield compared(row, epsilon, threshold)

    own = cut.select("block", *[F.col(c) for c in ("ids", "copies", "vectors", "cells")])
    other = own.select(*[F.col(c).alias(f"{c}_2") for c in own.columns])
    found = materialize(pairs.join(own, "block").join(other, "block_2").mapInArrow(compare, "node long, links long, tied long"), "close")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("tied is not null").select(F.col("node").alias("a"), F.col("tied").alias("b")))
    by_node = vectors.join(links, "node", "left").join(groups, "node", "left").select(
        "label", "embedding",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"),
    )
    return table.join(by_node, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def compared(row: dict, epsilon: float, threshold: float) -> pa.RecordBatch:
    """Links of the vectors of two blocks: counts for each vector, and ties that connect all linked ones."""
    ids, copies = ([np.frombuffer(row[c + end], np.int64) for end in ("", "_2")] for c in ("ids", "copies"))
    vectors, cells = ([np.frombuffer(row[c + end]).reshape(len(i), -1) for i, end in zip(ids, ("", "_2"), strict=True)] for c in ("vectors", "cells"))
    same = row["block"] == row["block_2"]
    links = [np.zeros(len(i), np.int64) for i in ids]
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for one, two in joined_intervals(*cells, epsilon):
        close = vectors[0][one] @ vectors[1][two].T >= threshold
        if same:
            close &= ids[0][one][:, None] != ids[1][two]
        links[0][one] += close @ copies[1][two]
        if not same:
            links[1][two] += copies[0][one] @ close
        i, j = np.nonzero(close)
        if len(i):
            a, b = spanning_links(np.concatenate([a, ids[0][one][i]]), np.concatenate([b, ids[1][two][j]]))
    node = np.concatenate([ids[0], a] if same else [ids[0], ids[1], a])
    count = np.concatenate([links[0], a * 0] if same else [links[0], links[1], a * 0])
    tied = pa.array([None] * (len(node) - len(a)) + b.tolist(), pa.int64())
    keep = pa.array((count > 0) | (np.arange(len(node)) >= len(node) - len(a)))
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(count), tied], ["node", "links", "tied"]).filter(keep)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding; the smallest vec_id of a group is kept."""
    found = close_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
