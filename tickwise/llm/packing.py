"""Packing of tokenized documents into sequences of fixed length, with as few sequences as possible.

Only the histogram of piece lengths matters for the plan, and it has at most ``capacity``
entries.  The plan is a configuration linear program: how often to use each combination of
lengths that fits a sequence.  Multiplicative weights price the lengths, a knapsack dynamic
program finds the combinations worth most at these prices, and the averaged solution is
rounded to whole sequences.  The rest, mostly short pieces, is placed by best fit, longest
first.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm import text as tx
from tickwise.llm import tokens
from tickwise.session import materialize

CAPACITY = 4096
END_ID = 1
ROUNDS = 12
RESERVE = 0.05  # share of all tokens, the shortest pieces first, that fills the gaps after rounding
RATE = 1.0
ROWS_PER_GROUP = 100_000

Configuration = tuple[int, ...]


def best_combinations(price: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: the highest total price within each capacity, and the last length taken (0: none)."""
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        total = price[1 : room + 1] + value[room - 1 :: -1][:room]
        best = int(total.argmax())
        value[room], last[room] = (total[best], best + 1) if total[best] > value[room - 1] else (value[room - 1], 0)
    return value, last


def combination(length: int, last: np.ndarray, capacity: int) -> Configuration:
    """``length`` and the best lengths for the room it leaves."""
    out, room = [length], capacity - length
    while room > 0:
        out.append(int(last[room]))
        room -= max(int(last[room]), 1)
    return tuple(sorted((x for x in out if x), reverse=True))


def fractional_plan(counts: np.ndarray, capacity: int, rounds: int = ROUNDS) -> dict[Configuration, float]:
    """An averaged solution of the configuration program for ``counts[length]`` pieces of each length."""
    lengths = np.flatnonzero(counts)
    weight = np.ones(len(lengths))
    plan: dict[Configuration, float] = defaultdict(float)
    if not len(lengths):
        return plan
    for _ in range(rounds):
        price = np.full(capacity + 1, -1.0)
        price[lengths] = lengths / capacity * weight
        _, last = best_combinations(price, capacity)
        cover = np.zeros(capacity + 1)
        for length in lengths.tolist():
            chosen = combination(length, last, capacity)
            share = counts[length] / chosen.count(length) / rounds
            np.add.at(cover, list(chosen), share)
            plan[chosen] += share
        # a length that was served more often than needed gets cheaper, and the others dearer
        weight *= np.exp(-RATE * np.minimum(cover[lengths] * rounds / counts[lengths] - 1, 2) / np.sqrt(rounds))
        weight /= weight.max()
    return plan


def rounded(plan: dict[Configuration, float], counts: np.ndarray, capacity: int) -> list[tuple[Configuration, int]]:
    """Whole uses of full configurations, none beyond what is left of its lengths; the rest by best fit."""
    left, out = counts.copy(), []
    room = (1 - RESERVE) * (counts * np.arange(len(counts))).sum() / capacity
    for chosen, _ in sorted(plan.items(), key=lambda x: (-x[0][-1], -x[1], x[0])):
        need = np.bincount(chosen)
        kinds = np.flatnonzero(need)
        times = int((left[kinds] // need[kinds]).min()) if sum(chosen) == capacity else 0
        times = min(times, int(np.ceil(plan[chosen])), int(room))
        if times > 0:
            left[kinds] -= times * need[kinds]
            room -= times
            out.append((chosen, times))
    return out + best_fit(left, capacity)


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[Configuration, int]]:
    """Best fit decreasing over a histogram: sequences with equal contents are handled together."""
    open_: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    rooms = np.zeros(capacity + 1, np.int64)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            fits = np.flatnonzero(rooms[length:])
            if len(fits):
                room = int(fits[0]) + length
                chosen, times = open_[room].pop()
                rooms[room] -= times
                if times > left:
                    open_[room].append((chosen, times - left))
                    rooms[room] += times - left
                    times = left
            else:
                room, chosen, times = capacity, (), max(1, left // (capacity // length))
            repeat = min(room // length, left // times)
            open_[room - repeat * length].append((chosen + (length,) * repeat, times))
            rooms[room - repeat * length] += times
            left -= repeat * times
    return [x for group in open_.values() for x in group]


@dataclass
class Plan:
    """For each length, where its pieces go: runs of pieces fill one place of a configuration in turn."""

    begin: np.ndarray  # by length, the first of its runs
    until: np.ndarray  # pieces of this length before the end of each run
    sequence: np.ndarray  # the sequence of each run's first piece
    offset: np.ndarray
    sequences: int


def sequence_plan(counts: np.ndarray, capacity: int = CAPACITY) -> Plan:
    rows, total = [], 0
    for lengths, times in rounded(fractional_plan(counts, capacity), counts, capacity):
        offset = 0
        for length in lengths:
            rows.append((length, total, offset, times))
            offset += length
        total += times
    length, sequence, offset, times = np.array(rows, np.int64).reshape(-1, 4)[np.argsort([r[0] for r in rows], kind="stable")].T
    begin = np.searchsorted(length, np.arange(capacity + 2))
    ends = np.concatenate([[0], np.cumsum(times)])
    return Plan(begin, ends[1:] - ends[begin[length]], sequence, offset, total)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(tokenizer).encode
        for batch in tx.slices(batches, size=tokens.SLICE_BYTES):
            ids, rows = tokens.with_end(*encode(batch.column("text")), end_id)
            size = np.diff(rows)
            pieces = -(-size // capacity)
            row = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(size[row] - start, capacity)
            raw = memoryview(ids.astype("<u4").tobytes())
            at = (rows[row] + start) * 4
            crc = [zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + length * 4).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Where each piece of each document goes: sequence_id and offset in that sequence.

    Per row of doc_id and text; a null or empty text is just its end id.  Only documents of
    more than ``capacity`` ids are cut.  ``start`` is the piece's place in its document, and
    ``ids_crc32`` a checksum of its ids as little-endian unsigned 32-bit integers.
    """
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    groups = pieces.count() // ROWS_PER_GROUP + 1
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    # number the pieces of each length: within small groups, after the pieces of all earlier groups
    sizes = pieces.groupBy("length", "group").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("group")) - F.col("n")
    sizes = sizes.select("length", "group", "n", before.alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = spark.sparkContext.broadcast(sequence_plan(counts, capacity))
    turn = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece")) - 1
    numbered = pieces.withColumn("turn", turn).join(sizes.drop("n"), ["length", "group"]).withColumn("turn", F.col("turn") + F.col("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = plan.value
        for batch in batches:
            length, turn = batch.column("length").to_numpy(), batch.column("turn").to_numpy()
            run = np.empty(len(length), np.int64)
            for size in np.unique(length).tolist():
                at = length == size
                part = slice(own.begin[size], own.begin[size + 1])
                run[at] = own.begin[size] + np.searchsorted(own.until[part], turn[at], "right")
            skipped = np.where(run > own.begin[length], own.until[run - 1], 0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(own.sequence[run] + turn - skipped), pa.array(own.offset[run])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "turn").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of CAPACITY tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return packed_sequences(docs, tokens.tokenizer_path("word_bpe_49k.json"))
