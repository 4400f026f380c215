"""Ranked lexical search of all documents for a set of items, scoring equal documents once.

Only the words of the items matter to a score.  A document is therefore reduced to a bag:
how often each of these words occurs in it, and ``m``, which stands for its length.
Documents with the same bag and m have the same score for every item and form a class.
Classes are scored once, and the best ones are replaced by their members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm import text as tx
from tickwise.llm.items import in_turns
from tickwise.llm.ranking import Leaders, ranked
from tickwise.session import materialize

BEST = 10
SLOPE = 75  # percent of the length correction that depends on the document
ADDED_AT_ONCE = 1_000_000  # word and item pairs that are added up at a time

SMALL = np.arange(256, dtype=np.uint8)
SMALL[0x41:0x5B] += 0x20  # A-Z

FOUND = "item_id long, rank int, doc_id long, score long"


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of letters, digits and non-ASCII characters, and each row's first; only A-Z are lower-cased."""
    data, offsets = tx.utf8(column)
    data = SMALL[data]
    starts, ends, first = tx.spans(data, offsets, tx.PUNCTUATION)
    return tx.span_hashes(data, starts, ends), first


class SearchedItems:
    """The items' words, and for each word the items that hold it and how often."""

    def __init__(self, items: pd.DataFrame):
        self.ids = items["item_id"].to_numpy(np.int64)
        words, first = term_hashes(pa.array(items["text"], pa.string()))
        self.vocabulary = tx.Vocabulary(words)
        size = max(len(self.ids), 1)
        pairs, self.times = np.unique(np.searchsorted(self.vocabulary.hashes, words) * size
                                      + np.repeat(np.arange(len(self.ids)), np.diff(first)), return_counts=True)
        word, self.item = np.divmod(pairs, size)
        self.begin = np.searchsorted(word, np.arange(len(self.vocabulary.hashes) + 1))
        self.weights = np.zeros(len(self.vocabulary.hashes), np.int64)

    def weigh(self, documents: np.ndarray, total: int) -> None:
        """Set the weight of each word from the number of documents that hold it."""
        self.weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in documents.tolist()], np.int64)

    def scores(self, row: np.ndarray, word: np.ndarray, times: np.ndarray, m: np.ndarray) -> np.ndarray:
        """Score of every item for every class, from the words of the classes and how often they occur."""
        part = self.weights[word] * ((1_000_000_000 * times) // (1000 * times + 8 * m[row]))
        total = np.zeros(len(m) * len(self.ids), np.int64)
        sizes = self.begin[word + 1] - self.begin[word]
        cuts = np.searchsorted(np.cumsum(sizes), np.arange(ADDED_AT_ONCE, sizes.sum(), ADDED_AT_ONCE))
        cuts = np.concatenate([[0], cuts, [len(sizes)]])
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            at = tx.ranges(self.begin[word[a:b]], sizes[a:b])
            np.add.at(total, np.repeat(row[a:b], sizes[a:b]) * len(self.ids) + self.item[at], np.repeat(part[a:b], sizes[a:b]) * self.times[at])
        return total.reshape(len(m), -1)


def bags(docs: DataFrame, vocabulary: tx.Vocabulary) -> DataFrame:
    """Per document doc_id, n (its words) and bag: number in the vocabulary and occurrences of each known word."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(shared.value.hashes)
        for batch in tx.slices(batches):
            words, first = term_hashes(batch.column("text"))
            at, number = shared.value.places(words)
            pairs, times = np.unique((np.searchsorted(first, at, "right") - 1) * size + number, return_counts=True)
            row, word = np.divmod(pairs, size)
            offsets = (np.searchsorted(row, np.arange(batch.num_rows + 1)) * 8).astype(np.int32)
            bag = np.stack([word, times], axis=1).astype("<u4")
            bag = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(bag.tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first)), bag], ["doc_id", "n", "bag"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, bag binary")


def opened(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word number and occurrences of every entry of a column of bags."""
    data, offsets = tx.utf8(column)
    entries = np.frombuffer(data.tobytes(), "<u4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(column)), np.diff(offsets) // 8), entries[:, 0], entries[:, 1]


def document_counts(bagged: DataFrame, size: int) -> np.ndarray:
    """In how many documents each word of the vocabulary occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            found += np.bincount(opened(batch.column("bag"))[1], minlength=size)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"word": some, "n": found[some]})

    counts = bagged.select("bag").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    return counts.set_index("word")["n"].reindex(np.arange(size), fill_value=0).to_numpy(np.int64)


def classes(bagged: DataFrame, total: int, terms: int, k: int) -> DataFrame:
    """One row for each distinct pair of m and bag, with its ``k`` smallest doc_ids in order.

    Rows meet by hash and are told apart by the bags themselves.  Spark keeps only the ``k``
    first rows of a class in each task before the shuffle, so a class of any size stays small.
    """
    m = F.expr(f"cast(100 - {SLOPE} + (cast({SLOPE} as decimal(38, 0)) * n * {total}) div {max(terms, 1)} as long)")
    same = bagged.where(F.octet_length("bag") > 0).select("doc_id", m.alias("m"), "bag")
    same = same.withColumn("hash", F.xxhash64("m", "bag"))
    key = ["hash", "m", "bag"]
    place = F.row_number().over(Window.partitionBy(*key).orderBy("doc_id"))
    first = same.withColumn("place", place).where(F.col("place") <= k)
    return first.groupBy(*key).agg(F.array_sort(F.collect_list("doc_id")).alias("members")).select("m", "bag", "members")


def best_classes(found: DataFrame, items: SearchedItems, k: int) -> DataFrame:
    """Each task's best classes for each item: item (its place among the items), item_id, score and members."""
    shared = found.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        best, members, seen = Leaders(len(wanted.ids), k, 1), {}, 0
        for batch in tx.slices(batches, "bag", rows=max(1, ADDED_AT_ONCE // len(wanted.ids))):
            scores = wanted.scores(*opened(batch.column("bag")), batch.column("m").to_numpy())
            row, item = np.nonzero(scores >= best.least)
            lists = batch.column("members")
            smallest = pc.list_element(lists, 0).to_numpy()
            best.add(item, scores[row, item], smallest[row], row + seen)
            kept = np.unique(best.settle()[3])
            new = kept[kept >= seen]
            members = {x: members[x] for x in kept[: len(kept) - len(new)].tolist()}
            members.update(zip(new.tolist(), lists.take(pa.array(new - seen)).to_pylist(), strict=True))
            seen += batch.num_rows
        if seen:
            item, score, _, number = best.settle()
            yield pa.RecordBatch.from_arrays(
                [pa.array(item), pa.array(wanted.ids[item]), pa.array(score), pa.array([members[x] for x in number.tolist()], pa.list_(pa.int64()))],
                ["item", "item_id", "score", "members"],
            )

    return found.mapInArrow(search, "item long, item_id long, score long, members array<long>")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents of highest score for each item: item_id, rank, doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored.
    Equal scores rank by doc_id.  Documents that share no word with an item have no score
    and no rank, so an item may have fewer rows or none.  Null texts have no words.  Items
    without id or text are left out, and repeated items count once; of different texts with
    one item_id each is ranked by itself.  A doc_id on several rows makes a document of each.
    """
    results = [docs.sparkSession.createDataFrame([], FOUND)]
    for part in in_turns(items):
        part = part.drop_duplicates(ignore_index=True)
        wanted = SearchedItems(part)
        if not len(wanted.vocabulary.hashes):
            continue
        bagged = materialize(bags(docs, wanted.vocabulary), "bags")
        total, terms = bagged.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        wanted.weigh(document_counts(bagged, len(wanted.vocabulary.hashes)), total)
        best = best_classes(classes(bagged, total, terms, k), wanted, k)
        best = ranked(best.withColumn("doc_id", F.explode("members")), ["item"], "doc_id", k)
        results.append(best.select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, results)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
