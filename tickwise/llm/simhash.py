"""Near-duplicate detection with SimHash fingerprints and a Gray-order hierarchical index.

A document's 64-bit fingerprint is the bitwise majority of its word shingles' hashes.
Two fingerprints that differ in at most ``distance`` bits agree on at least one of
``distance + 1`` blocks of bits, so fingerprints meet in tasks by the value of a block.
Inside a task they are sorted by Gray rank, where neighbours share long runs of bits.
Upper index nodes hold the bits that all their fingerprints share; two nodes are dropped
as a whole once their shared bits already differ too often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import text as tx
from tickwise.llm.components import connected_components, spanning_links
from tickwise.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
TASK_FINGERPRINTS = 20_000  # aimed at for one task of the search
FANOUT = 8
PAIRS_AT_ONCE = 1 << 21

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def fingerprint_bits(column: pa.Array, shingle_words: int) -> np.ndarray:
    """The fingerprint of every text of a slice."""
    data, offsets = tx.utf8(column)
    starts, ends, first = tx.spans(data, offsets)
    # lower-cased words, each followed by one space
    inside = ~tx.BLANKS[data]
    after = np.zeros(len(data) + 1, bool)
    after[ends] = True
    length = ends - starts
    at = np.cumsum(length + 1) - length - 1
    joined = np.full(int((length + 1).sum()), 0x20, np.uint8)
    body = np.ones(len(joined), bool)
    body[at + length] = False
    joined[body] = LOWER[data[inside]]
    raw = joined.tobytes()

    words = np.diff(first)
    count = np.where(words > 0, np.maximum(words - shingle_words + 1, 1), 0)
    docs = np.repeat(np.arange(len(words)), count)
    base = np.cumsum(count) - count
    head = first[docs] + np.arange(len(docs)) - base[docs]
    tail = np.minimum(head + shingle_words, first[docs + 1]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(raw[s:e], HASH_SEED) for s, e in zip(at[head].tolist(), (at + length)[tail].tolist(), strict=True)),
        np.uint64, len(docs),
    )
    out = np.zeros(len(words), np.uint64)
    some = np.flatnonzero(count)
    if len(some):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, base[some], axis=0, dtype=np.int32)
        majority = np.packbits(ones * 2 > count[some, None], axis=1, bitorder="little")
        out[some] = majority.view(np.uint64).ravel()
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of doc_id and text: doc_id and fingerprint, a long that holds the 64 bits.

    A text with fewer words than a shingle is one shingle; without any word the
    fingerprint is zero, also for a null text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            marks = fingerprint_bits(batch.column("text"), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def gray_order(codes: np.ndarray) -> np.ndarray:
    """The order in which codes appear in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return np.argsort(rank, kind="stable")


def close_pairs(codes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs i < j of Gray-sorted codes at most ``distance`` bits apart, in portions.

    Works down from the top of the index with pairs of nodes.  The differences on bits
    that both nodes share only grow on the way down, so a pair over the limit is dropped
    with everything under it.  Portions keep the open pairs bounded.
    """
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]  # the value and mask of the shared bits, from the leaves up
    while len(levels[-1][0]) > FANOUT:
        value, mask = levels[-1]
        cut = np.arange(0, len(value), FANOUT)
        both = np.bitwise_and.reduceat(mask, cut)
        ones = np.bitwise_and.reduceat(value, cut)
        zeros = np.bitwise_and.reduceat(~value, cut)
        levels.append((ones, both & (ones | zeros)))
    top = np.arange(len(levels[-1][0]))
    a, b = np.meshgrid(top, top, indexing="ij")
    open_pairs = [(len(levels) - 1, a[a <= b], b[a <= b])]
    step = np.arange(FANOUT)
    while open_pairs:
        level, a, b = open_pairs.pop()
        value, mask = levels[level]
        near = np.bitwise_count((value[a] ^ value[b]) & mask[a] & mask[b]) <= distance
        a, b = a[near], b[near]
        if level == 0:
            yield a[a < b], b[a < b]
            continue
        size = len(levels[level - 1][0])
        for at in range(0, len(a), PAIRS_AT_ONCE // FANOUT**2):
            part = slice(at, at + PAIRS_AT_ONCE // FANOUT**2)
            left = np.repeat(a[part, None] * FANOUT + step, FANOUT, axis=1).ravel()
            right = np.tile(b[part, None] * FANOUT + step, (1, FANOUT)).ravel()
            ok = (left <= right) & (right < size) & (left < size)
            open_pairs.append((level - 1, left[ok], right[ok]))


def close_links(marks: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between rows of node and fingerprint that connect all fingerprints at most ``distance`` bits apart.

    Fingerprints must be distinct.  Of the close pairs found in one task only a spanning
    set is returned, so a dense group gives as many links as it has members, not all pairs.
    """
    blocks = distance + 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    tasks = max(1, marks.count() * blocks // TASK_FINGERPRINTS)
    block = F.explode(F.array([
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - edges[k + 1]), 64 - edges[k + 1] + edges[k]).alias("bits"))
        for k in range(blocks)
    ]))
    spread = marks.select("node", "fingerprint", block.alias("x")).select(
        "node", "fingerprint", F.col("x.block").alias("block"), F.pmod(F.xxhash64("x.block", "x.bits"), F.lit(tasks)).alias("task")
    )

    def search(part: pd.DataFrame) -> pd.DataFrame:
        turn = edges[int(part["block"].iloc[0]) + 1] % 64  # rotate the block that is shared to the top
        codes = part["fingerprint"].to_numpy().view(np.uint64)
        codes = (codes >> np.uint64(turn)) | (codes << np.uint64(64 - turn)) if turn else codes
        order = gray_order(codes)
        nodes = part["node"].to_numpy()[order]
        a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for i, j in close_pairs(codes[order], distance):
            if len(i):
                a, b = spanning_links(np.concatenate([a, nodes[i]]), np.concatenate([b, nodes[j]]))
        return pd.DataFrame({"a": a, "b": b})

    return spread.groupBy("block", "task").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Per row of doc_id and text: doc_id, fingerprint and component_id.

    ``component_id`` is the smallest doc_id reachable over fingerprints that differ in at
    most ``distance`` bits, the document itself included.  Null and empty texts share
    fingerprint zero and are linked like any others.
    """
    marks = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(close_links(distinct, distance))
    groups = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marks.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
