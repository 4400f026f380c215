"""Storage of token ids as wavelet matrices, one for each shard of documents.

A wavelet matrix keeps the ids as one plane of bits for each binary digit.  Before each
plane the tokens are parted by the digit above, zeros first.  Planes are stored in pages that
are compressed one by one, with the number of ones before each page beside them.  So a token
is read, its occurrences are counted and its places are found in as many steps as there are
planes, and only the pages that these steps touch are decompressed.

The shards are rows of a Parquet table, sorted by doc_id, so Spark's own readers and
writers carry them to any store, and a lost task is simply written again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm import text as tx
from tickwise.llm import tokens
from tickwise.llm.sharding import in_ranges
from tickwise.session import materialize, scratch_path

END_ID = 2
SHARD_BYTES = 16 << 20  # text for one shard
RANGE_SHARDS = 16  # shards that are cut in one task, unless that makes more than MOST_RANGES tasks
MOST_RANGES = 4096
PAGE_BITS = 1 << 18
PLANE_LEVEL = 1

SHARD = "shard int, n_tokens long, doc_ids binary, sizes binary, zeros array<long>, ones array<array<long>>, planes array<array<binary>>"


class WaveletMatrix:
    """A sequence of ids that answers access, rank and select from compressed pages of its bit planes.

    ``zeros`` has each plane's number of zeros, ``ones`` the number of ones before each of its
    pages and in all of them.  The highest digit's plane comes first.
    """

    def __init__(self, length: int, zeros: list[int], ones: list[list[int]], planes: list[list[bytes]]):
        self.length, self.zeros, self.planes = length, zeros, planes
        self.ones = [np.array(x, np.int64) for x in ones]
        self.pages: dict[tuple[int, int], np.ndarray] = {}  # those decompressed so far

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        zeros, ones, planes = [], [], []
        for digit in range(digits - 1, -1, -1):
            high = (ids >> np.uint32(digit) & np.uint32(1)).astype(bool)
            pages = [np.packbits(high[k : k + PAGE_BITS], bitorder="little") for k in range(0, len(high), PAGE_BITS)]
            ones.append(np.cumsum([0, *[int(np.bitwise_count(p).sum(dtype=np.int64)) for p in pages]]).tolist())
            planes.append([zstandard.compress(p.tobytes(), PLANE_LEVEL) for p in pages])
            ids = np.concatenate([ids[~high], ids[high]])
            zeros.append(len(high) - ones[-1][-1])
        return cls(len(ids), zeros, ones, planes)

    def decoded(self) -> np.ndarray:
        """All ids in order, joined from the last plane to the first."""
        ids = np.zeros(self.length, np.uint32)
        for digit, (zeros, pages) in enumerate(zip(self.zeros[::-1], self.planes[::-1], strict=True)):
            plane = np.frombuffer(b"".join(zstandard.decompress(p) for p in pages), np.uint8)
            ones = np.unpackbits(plane, count=self.length, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | np.uint32(1 << digit)
            ids = above
        return ids

    def page(self, level: int, number: int) -> np.ndarray:
        if (level, number) not in self.pages:
            self.pages[level, number] = np.frombuffer(zstandard.decompress(self.planes[level][number]), np.uint8)
        return self.pages[level, number]

    def ones_before(self, level: int, at: int) -> int:
        number, rest = divmod(at, PAGE_BITS)
        count = int(self.ones[level][number])
        if rest:
            page = self.page(level, number)
            count += int(np.bitwise_count(page[: rest // 8]).sum(dtype=np.int64))
            if rest % 8:
                count += (int(page[rest // 8]) & ((1 << rest % 8) - 1)).bit_count()
        return count

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level in range(len(self.planes)):
            number, rest = divmod(at, PAGE_BITS)
            bit = int(self.page(level, number)[rest // 8]) >> (rest % 8) & 1
            before = self.ones_before(level, at)
            at = self.zeros[level] + before if bit else at - before
            value = value << 1 | bit
        return value

    def rank(self, value: int, until: int) -> int:
        """How often an id occurs before a position."""
        begin, end = self.interval(value, until)
        return end - begin

    def interval(self, value: int, until: int) -> tuple[int, int]:
        """Where an id's occurrences before a position stand below the last plane."""
        begin, end = 0, until
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            if begin == end:
                return 0, 0
            ones = self.ones_before(level, begin), self.ones_before(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                begin, end = self.zeros[level] + ones[0], self.zeros[level] + ones[1]
            else:
                begin, end = begin - ones[0], end - ones[1]
        return begin, end

    def select(self, value: int, turns: slice = slice(None)) -> np.ndarray:
        """Ascending positions of an id: of all its occurrences, or of those that ``turns`` picks from them."""
        at = np.arange(*self.interval(value, self.length))[turns]
        for level in range(len(self.planes) - 1, -1, -1):
            bit = value >> (len(self.planes) - 1 - level) & 1
            at = self.select_bits(level, bit, at - self.zeros[level] * bit)
        return at

    def select_bits(self, level: int, bit: int, turns: np.ndarray) -> np.ndarray:
        """Positions in a plane of the ones or zeros with the given numbers, which ascend."""
        ones = self.ones[level]
        before = ones if bit else np.arange(len(ones)) * PAGE_BITS - ones
        numbers = np.searchsorted(before, turns, "right") - 1
        out = np.empty(len(turns), np.int64)
        for number in np.unique(numbers).tolist():
            own = slice(*np.searchsorted(numbers, [number, number + 1]))
            bits = np.unpackbits(self.page(level, number), bitorder="little") == bit
            out[own] = number * PAGE_BITS + np.flatnonzero(bits)[turns[own] - before[number]]
        return out


def shard_cuts(docs: DataFrame, shard_bytes: int) -> np.ndarray:
    """The last doc_id of each shard but the final one.

    A shard has at most ``shard_bytes`` of text after its first document.  Texts are measured in
    ranges of doc_id side by side; only one number for each shard reaches the driver.
    """
    sizes = materialize(docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size")), "text-sizes")
    ranges = min((sizes.agg(F.sum("size")).first()[0] or 0) // (RANGE_SHARDS * shard_bytes) + 1, MOST_RANGES)
    edges = sizes.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)], 20 * ranges)).first()[0] if ranges > 1 else []
    until = F.sum("size").over(Window.partitionBy("part").orderBy("doc_id"))  # rows of one doc_id stay together
    pieces = in_ranges(sizes, np.unique(np.array(edges, np.int64))).select("doc_id", "part", F.floor((until - 1) / shard_bytes).alias("piece"))
    last = pieces.groupBy("part", "piece").agg(F.max("doc_id").alias("last")).select("last").toArrow()["last"].to_numpy()
    return np.sort(last)[:-1]


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, shard_bytes: int = SHARD_BYTES) -> None:
    """Encode whole texts, each closed by ``end_id``, and write them to ``path`` in ascending order of doc_id.

    Per row of doc_id and text; a null text has only its end id.  A shard holds consecutive
    documents with about ``shard_bytes`` of text; a longer text makes its shard larger.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    cuts = docs.sparkSession.sparkContext.broadcast(shard_cuts(docs, shard_bytes))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokens.encoder(tokenizer)
        for batch in tx.slices(batches, size=tokens.SLICE_BYTES):
            ids, rows = tokens.with_end(*own.encode(batch.column("text")), end_id)
            doc = batch.column("doc_id").to_numpy()
            shard = np.searchsorted(cuts.value, doc)
            order = np.argsort(shard, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []:
                flat = np.concatenate([ids[rows[k] : rows[k + 1]] for k in part])
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard[part[0]]], pa.int32()),
                    "doc_ids": [doc[part].tobytes()],
                    "sizes": [np.diff(rows)[part].astype(np.int64).tobytes()],
                    "ids": [zstandard.compress(flat.view(np.uint8).reshape(-1, 4).T.tobytes(), PLANE_LEVEL)],
                })

    def build(part: pa.Table) -> pa.Table:
        doc = np.concatenate([np.frombuffer(x, np.int64) for x in part.column("doc_ids").to_pylist()])
        size = np.concatenate([np.frombuffer(x, np.int64) for x in part.column("sizes").to_pylist()])
        flat = np.concatenate([
            np.frombuffer(zstandard.decompress(x), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel() for x in part.column("ids").to_pylist()
        ])
        order = np.argsort(doc, kind="stable")
        begin = np.cumsum(size) - size
        ids = np.concatenate([flat[a : a + n] for a, n in zip(begin[order].tolist(), size[order].tolist(), strict=True)])
        matrix = WaveletMatrix.build(ids)
        return pa.table({
            "shard": part.column("shard")[:1],
            "n_tokens": pa.array([len(ids)], pa.int64()),
            "doc_ids": pa.array([zstandard.compress(doc[order].tobytes())], pa.binary()),
            "sizes": pa.array([zstandard.compress(size[order].tobytes())], pa.binary()),
            "zeros": pa.array([matrix.zeros], pa.list_(pa.int64())),
            "ones": pa.array([[x.tolist() for x in matrix.ones]], pa.list_(pa.list_(pa.int64()))),
            "planes": pa.array([matrix.planes], pa.list_(pa.list_(pa.binary()))),
        })

    parts = docs.mapInArrow(encode, "shard int, doc_ids binary, sizes binary, ids binary")
    parts.groupBy("shard").applyInArrow(build, SHARD).write.option("compression", "none").parquet(path)


def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, WaveletMatrix]]:
    """The rows of a token store one by one, each with its wavelet matrix."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            yield row, WaveletMatrix(row["n_tokens"], row["zeros"], row["ones"], row["planes"])


def count_ids(spark: SparkSession, path: str, values: list[int]) -> DataFrame:
    """How often each of the given ids occurs in a token store: value and n (0 if it doesn't)."""
    values = sorted(set(values))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, matrix in opened(batches):
            counts = [matrix.rank(v, matrix.length) for v in values]
            yield pa.RecordBatch.from_pydict({"value": pa.array(values, pa.int64()), "n": pa.array(counts, pa.int64())})

    shards = spark.read.parquet(path).select("n_tokens", "zeros", "ones", "planes")
    asked = spark.createDataFrame([(v, 0) for v in values], "value long, n long")
    return shards.mapInArrow(count, "value long, n long").union(asked).groupBy("value").agg(F.sum("n").alias("n"))


def find_id(spark: SparkSession, path: str, value: int) -> DataFrame:
    """Every occurrence of an id in a token store: doc_id, and place among the ids of that document, from 0."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in opened(batches):
            at = matrix.select(value)
            if len(at):
                size = np.frombuffer(zstandard.decompress(row["sizes"]), np.int64)
                ends = np.cumsum(size)
                doc = np.searchsorted(ends, at, "right")
                ids = np.frombuffer(zstandard.decompress(row["doc_ids"]), np.int64)
                yield pa.RecordBatch.from_pydict({"doc_id": ids[doc], "place": at - (ends - size)[doc]})

    return spark.read.parquet(path).mapInArrow(find, "doc_id long, place long")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token store: doc_id, start (ids of all earlier documents), n_tokens and ids_crc32."""
    shards = spark.read.parquet(path)
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    starts = shards.select("shard", start.alias("start"))  # one small row for each shard

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in opened(batches):
            raw = memoryview(matrix.decoded().astype("<u4").tobytes())
            size = np.frombuffer(zstandard.decompress(row["sizes"]), np.int64)
            ends = np.cumsum(size)
            crc = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), size.tolist(), strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": np.frombuffer(zstandard.decompress(row["doc_ids"]), np.int64),
                "start": ends - size, "n_tokens": size, "ids_crc32": pa.array(crc, pa.int64()),
                "shard": np.full(len(size), row["shard"], np.int32),
            })

    found = shards.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long, shard int")
    return found.join(starts.withColumnRenamed("start", "before"), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to a token store and list them from its files."""
    path = scratch_path(spark, "token-store")
    write_token_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokens.tokenizer_path("byte_bpe_50k.json"))
    return read_token_shards(spark, path)
