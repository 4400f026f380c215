"""Removal of passages that repeat across documents.

A passage of ``WINDOW`` words counts as repeated in a document if it also starts in a
document with a smaller doc_id.  Every word that such a passage covers is removed.

Seeds come first: each window is represented by its anchor, the smallest hash among the
short word runs inside it, so equal windows always have equal anchors and only a fraction
of all runs is ever an anchor.  Documents meet on anchors.  Around the anchors that also
occur elsewhere the match is extended both ways to whole windows, and overlapping windows
join into maximal repeats.

Documents travel in chunks.  A chunk sends each distinct anchor or window once, however
many of its documents share it, so a passage found in a third of all documents costs one
entry for each chunk, and no task ever holds all documents that share a passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm import text as tx
from tickwise.session import materialize

WINDOW = 13
ANCHOR_WORDS = 6
CHUNK_BYTES = 4 << 20
CHUNKS_PER_TASK = 12  # so many chunks' worth of hashes meet in one task

HASHES = "task long, chunk long, hashes binary, owners binary"


def packed(values: np.ndarray) -> bytes:
    """Eight-byte values, byte by byte, so that the shuffle can compress what neighbours share."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(raw: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(kind).ravel()


def chunked(docs: DataFrame) -> DataFrame:
    """Whole rows packed into compressed chunks, each sorted by doc_id."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, size=CHUNK_BYTES, rows=1 << 16):
            table = pa.Table.from_batches([batch]).sort_by("doc_id")
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(table)
            yield pa.RecordBatch.from_pydict({"rows": [sink.getvalue().to_pybytes()]}, pa.schema([("rows", pa.binary())]))

    return materialize(docs.mapInArrow(pack, "rows binary").select(F.monotonically_increasing_id().alias("chunk"), "rows"), "chunks")


class Chunk:
    """The words of a chunk and the hashes of its windows."""

    def __init__(self, rows: bytes, window: int):
        self.table = pa.ipc.open_stream(rows).read_all().combine_chunks()
        self.window = window
        hashes, first, self.texts, at = [], [np.zeros(1, np.int64)], [], 0
        for batch in tx.slices(iter(self.table.select(["doc_id", "text"]).to_batches())):
            data, offsets = tx.utf8(batch.column("text"))
            starts, ends, begins = tx.spans(data, offsets)
            hashes.append(tx.span_hashes(data, starts, ends))
            first.append(begins[1:] + at)
            at += len(starts)
            self.texts.append((data, starts, ends))
        self.ids = self.table.column("doc_id").to_numpy()
        self.first = np.concatenate(first)
        self.words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        doc = np.repeat(np.arange(len(self.ids)), np.diff(self.first))
        self.at = np.flatnonzero(doc[: max(0, len(doc) - window + 1)] == doc[window - 1 :])  # where windows start
        self.doc = doc[self.at]

    def windows(self) -> np.ndarray:
        return tx.run_hashes(self.words, self.window)[self.at]

    def anchors(self) -> np.ndarray:
        """For each window, the smallest hash among its runs of ANCHOR_WORDS words."""
        size = min(ANCHOR_WORDS, self.window)
        low, width, want = tx.run_hashes(self.words, size), 1, self.window - size + 1
        while width < want:
            step = min(width, want - width)
            low = np.minimum(low[: len(low) - step], low[step:])
            width += step
        return low[self.at]


def addressed(chunk: int, hashes: np.ndarray, owners: np.ndarray, tasks: int) -> pa.Table:
    """Sorted hashes with one owner each, split by the task where equal hashes meet."""
    task = hashes % np.uint64(tasks)
    parts = [(t, np.flatnonzero(task == t)) for t in np.unique(task)] if tasks <= 64 else []
    if tasks > 64:
        order = np.argsort(task, kind="stable")
        names, begin = np.unique(task[order], return_index=True)
        parts = list(zip(names, np.split(order, begin[1:]), strict=True))
    return pa.table({
        "task": pa.array([int(t) for t, _ in parts], pa.int64()),
        "chunk": pa.array([chunk] * len(parts), pa.int64()),
        "hashes": pa.array([packed(hashes[at]) for _, at in parts], pa.binary()),
        "owners": pa.array([packed(owners[at]) for _, at in parts], pa.binary()),
    })


def answered(sent: DataFrame, known_elsewhere: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """For each chunk, which of the hashes it sent fulfil a condition on all chunks' entries.

    The condition gets the sorted entries' owners, the lowest owner of each entry's hash,
    and how many entries that hash has.
    """

    def meet(table: pa.Table) -> pa.Table:
        hashes = [unpacked(x) for x in table.column("hashes").to_pylist()]
        owners = np.concatenate([unpacked(x, np.int64) for x in table.column("owners").to_pylist()])
        chunk = np.repeat(table.column("chunk").to_numpy(), [len(x) for x in hashes])
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes, kind="stable")
        hashes, owners, chunk = hashes[order], owners[order], chunk[order]
        begin = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        size = np.diff(np.append(begin, len(hashes)))
        yes = known_elsewhere(owners, np.repeat(np.minimum.reduceat(owners, begin), size), np.repeat(size, size))
        hashes, chunk = hashes[yes], chunk[yes]
        order = np.argsort(chunk, kind="stable")
        names, begin = np.unique(chunk[order], return_index=True)
        parts = np.split(hashes[order], begin[1:]) if len(names) else []
        return pa.table({"chunk": pa.array(names, pa.int64()), "found": pa.array([packed(x) for x in parts], pa.binary())})

    return sent.groupBy("task").applyInArrow(meet, "chunk long, found binary")


def found_hashes(answers: pa.Table) -> np.ndarray:
    parts = [unpacked(x) for x in answers.column("found").to_pylist()]
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def among(values: np.ndarray, found: np.ndarray) -> np.ndarray:
    if not len(found):
        return np.zeros(len(values), bool)
    return found[np.minimum(np.searchsorted(found, values), len(found) - 1)] == values


def lowest_owner(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, the first document of each, and the place of every entry among them."""
    distinct, at, back = np.unique(hashes, return_index=True, return_inverse=True)
    return distinct, doc[at], back  # documents stand in order, so the first entry has the smallest


def remove_repeats(docs: DataFrame, window: int = WINDOW, report: bool = False) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut out of ``text``; all other columns stay.

    A text from which something was removed becomes its other words joined by single
    spaces; any other text stays as it is.  Null texts stay null, and texts shorter than
    a window are never changed.  Of equal documents the one with the smallest doc_id stays
    whole.  doc_id must be an integer that is never null and unique; column names other
    than doc_id and text do not matter.  With ``report``, returns doc_id, n_words,
    n_removed and the kept words joined by single spaces instead.
    """
    chunks = chunked(docs)
    tasks = chunks.count() // CHUNKS_PER_TASK + 1

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, rows in zip(batch.column("chunk").to_pylist(), batch.column("rows"), strict=True):
                anchors = np.unique(Chunk(rows.as_py(), window).anchors())
                yield from addressed(chunk, anchors, np.zeros(len(anchors), np.int64), tasks).to_batches()

    def extend(own: pa.Table, answers: pa.Table) -> pa.Table:
        if not own.num_rows or not answers.num_rows:
            return addressed(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), 1)
        chunk = Chunk(own.column("rows")[0].as_py(), window)
        near = among(chunk.anchors(), found_hashes(answers))
        hashes, doc, _ = lowest_owner(chunk.windows()[near], chunk.doc[near])
        return addressed(own.column("chunk")[0].as_py(), hashes, chunk.ids[doc].astype(np.int64), tasks)

    def cut(own: pa.Table, answers: pa.Table) -> pa.Table:
        if not own.num_rows:
            return None
        chunk = Chunk(own.column("rows")[0].as_py(), window)
        windows = chunk.windows()
        _, doc, back = lowest_owner(windows, chunk.doc)
        start = chunk.at[(chunk.doc > doc[back]) | among(windows, found_hashes(answers))]
        depth = np.zeros(len(chunk.words) + 1, np.int32)
        np.add.at(depth, start, 1)
        np.add.at(depth, np.minimum(start + window, len(chunk.words)), -1)
        keep = np.cumsum(depth[:-1]) == 0
        words, removed = np.diff(chunk.first), np.diff(np.concatenate([[0], np.cumsum(~keep)])[chunk.first])
        texts = kept_texts(chunk, keep, words if report else removed)
        if report:
            return pa.table({"doc_id": pa.array(chunk.ids, pa.int64()), "n_words": pa.array(words, pa.int64()),
                             "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.string())})
        old = chunk.table.column("text").to_pylist()
        new = pa.array([o if t is None else t for o, t in zip(old, texts, strict=True)], chunk.table.schema.field("text").type)
        return chunk.table.set_column(chunk.table.schema.get_field_index("text"), "text", new)

    by_chunk = chunks.groupBy("chunk")
    shared = answered(chunks.mapInArrow(seeds, HASHES), lambda owner, low, size: size > 1)
    windows = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(extend, HASHES)
    earlier = answered(windows, lambda owner, low, size: low < owner)
    schema = "doc_id long, n_words long, n_removed long, text string" if report else T.StructType(docs.schema.fields)
    return by_chunk.cogroup(earlier.groupBy("chunk")).applyInArrow(cut, schema)


def kept_texts(chunk: Chunk, keep: np.ndarray, wanted: np.ndarray) -> list[str | None]:
    """The kept words of each document, joined by spaces; None where ``wanted`` is zero."""
    out: list[str | None] = []
    at = doc = 0
    for data, starts, ends in chunk.texts:
        while doc < len(chunk.ids) and chunk.first[doc + 1] <= at + len(starts):
            part = slice(chunk.first[doc] - at, chunk.first[doc + 1] - at)
            stay = keep[chunk.first[doc] : chunk.first[doc + 1]]
            if wanted[doc]:
                begin, end = starts[part][stay], ends[part][stay]
                low = int(begin[0]) if len(begin) else 0
                raw = data[low : int(end[-1]) if len(end) else 0].tobytes()
                out.append(b" ".join([raw[s:e] for s, e in zip((begin - low).tolist(), (end - low).tolist(), strict=True)]).decode())
            else:
                out.append(None)
            doc += 1
        at += len(starts)
    return out


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of what stays."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), report=True)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
