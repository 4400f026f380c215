"""Connected components of a link table, as Spark joins that need no vertex's links in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked vertex to the smallest vertex it reaches.

    ``links`` has long columns a and b; direction, repeats and self-links do not matter.
    Returns (node, component) for vertices with a link to another vertex.  Each step ties
    the larger neighbours of a vertex to its smallest neighbour, then the smaller ones,
    until only stars around the smallest vertices remain; paths shrink by halves.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = materialize(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        tied = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = tied.groupBy("a").agg(F.min("b").alias("m"))
        tied = tied.join(least, "a").where("b <> m").select("b", "m").union(least)
        edges = materialize(tied.toDF("a", "b").distinct(), "links")


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same vertices as the links a-b, at most one for each vertex."""
    names, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = index[: len(a)], index[len(a) :]
    label = np.arange(len(names))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new[label]]
        if np.array_equal(new, label):
            break
        label = new
    tied = label != np.arange(len(names))
    return names[tied], names[label[tied]]
