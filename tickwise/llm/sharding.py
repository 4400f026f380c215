"""Distribution of documents over shards of near-equal size by best-fit-decreasing bin packing.

Documents with equal texts form a group that stays together.  Groups enter the shards from
the largest to the smallest, each into the shard whose remaining room fits it most tightly.
Groups far smaller than a shard are first gathered, by a hash of their text, into a fixed
number of bundles, so what is packed in one place is small and bounded at any input size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tickwise.session import materialize

SHARDS = 16
BUNDLES_PER_SHARD = 512
BLOCK = 64
ROWS_PER_PART = 100_000


class RoomTree:
    """Open bins ordered by remaining room, in a two-level balanced tree of sorted blocks."""

    def __init__(self):
        self.blocks: list[list[tuple[int, int]]] = []
        self.highest: list[tuple[int, int]] = []

    def add(self, room: int, name: int) -> None:
        if not self.blocks:
            self.blocks, self.highest = [[(room, name)]], [(room, name)]
            return
        at = min(bisect_left(self.highest, (room, name)), len(self.blocks) - 1)
        block = self.blocks[at]
        insort(block, (room, name))
        self.highest[at] = block[-1]
        if len(block) > 2 * BLOCK:
            self.blocks[at : at + 1] = [block[:BLOCK], block[BLOCK:]]
            self.highest[at : at + 1] = [block[BLOCK - 1], block[-1]]

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room that still holds ``size``."""
        at = bisect_left(self.highest, (size, -1))
        if at == len(self.blocks):
            return None
        block = self.blocks[at]
        found = block.pop(bisect_left(block, (size, -1)))
        if block:
            self.highest[at] = block[-1]
        else:
            del self.blocks[at], self.highest[at]
        return found


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item; an item larger than ``capacity`` gets a bin of its own."""
    tree, bins, out = RoomTree(), 0, [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        room, name = tree.take(sizes[item]) or (max(capacity, sizes[item]), bins)
        bins = max(bins, name + 1)
        out[item] = name
        tree.add(room - sizes[item], name)
    return out


def fewest_full(sizes: list[int], shards: int) -> list[int]:
    """Best fit decreasing at the smallest capacity that needs no more than ``shards`` bins."""
    low, high = max([-(-sum(sizes) // shards), *sizes]) if sizes else 0, 2 * max([sum(sizes) // shards + 1, *sizes])
    while low < high:
        middle = (low + high) // 2
        if max(best_fit_decreasing(sizes, middle), default=0) < shards:
            high = middle
        else:
            low = middle + 1
    return best_fit_decreasing(sizes, high)


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign each document to one of ``shards`` shards whose total sizes are near equal.

    Per row of doc_id and text: doc_id, size (bytes of the text plus one; 1 for null),
    text_crc32, shard, and slot, the document's place in its shard by doc_id without gaps.
    Equal texts share a shard, and so do all null texts; an empty text is not null.  A group
    larger than an even share makes its shard larger than the others.
    """
    spark = docs.sparkSession
    raw = F.col("text").cast("binary")
    rows = materialize(docs.select(
        F.col("doc_id").cast("long"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(raw, F.lit(b""))).alias("text_crc32"),
        F.coalesce(F.unhex(F.sha2(raw, 256)), F.lit(b"")).alias("group"),
    ), "sizes")
    bundles = shards * BUNDLES_PER_SHARD
    bundle = F.pmod(F.xxhash64("group"), F.lit(bundles))
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size"), F.count("*")).first()
    large = groups.where(F.col("size") > (total[0] or 0) / bundles).cache()  # fewer than there are bundles
    small = groups.join(F.broadcast(large.select("group")), "group", "left_anti").groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size"))
    items = [(bytes(r["group"]), None, r["size"]) for r in large.orderBy("group").collect()]
    items += [(None, r["bundle"], r["size"]) for r in small.orderBy("bundle").collect()]
    large.unpersist()
    shard = fewest_full([x[2] for x in items], shards)
    placed = [(*x[:2], s) for x, s in zip(items, shard, strict=True)]
    by_group = spark.createDataFrame([(g, s) for g, _, s in placed if g is not None], "group binary, own int")
    by_bundle = spark.createDataFrame([(b, s) for _, b, s in placed if b is not None], "bundle long, shared int")
    parts = total[1] // (ROWS_PER_PART * shards) + 1
    spread = (
        rows.withColumn("bundle", bundle)
        .join(F.broadcast(by_group), "group", "left")
        .join(F.broadcast(by_bundle), "bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"))
    )
    return with_slots(spread, parts)


def with_slots(spread: DataFrame, parts: int) -> DataFrame:
    """Number the documents of each shard by doc_id, in ``parts`` ranges of doc_id that are counted first."""
    low, high = spread.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is None:
        return spread.withColumn("slot", F.lit(0).cast("long"))
    cuts = spread.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)], 20 * parts)).first()[0] if parts > 1 else []
    spread = in_ranges(spread, np.unique(np.array(cuts, np.int64)))
    counts = spread.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    counts = counts.select("shard", "part", before.alias("before"))
    turn = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id")) - 1
    return spread.withColumn("turn", turn).join(counts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("turn") + F.col("before")).alias("slot")
    )


def in_ranges(rows: DataFrame, cuts: np.ndarray) -> DataFrame:
    """The rows with ``part``, the number of sorted cuts below their doc_id; any number of cuts will do."""
    if not len(cuts):
        return rows.withColumn("part", F.lit(0))
    shared = rows.sparkSession.sparkContext.broadcast(cuts)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.searchsorted(shared.value, batch.column("doc_id").to_numpy()).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part)], [*batch.schema.names, "part"])

    return rows.mapInArrow(find, StructType([*rows.schema.fields, StructField("part", IntegerType())]))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in SHARDS shards of near-equal bytes."""
    found = balanced_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
