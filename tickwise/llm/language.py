"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over the letters of lower-cased
words.  All models share sorted hash arrays: one lookup of an n-gram gives its log
probability in every language.  A text is of the language with the lowest
length-normalised cross-entropy; a text that fits no language as well as the training
texts fit theirs is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm import text as tx
from tickwise.session import materialize

ORDER = 4
START, END = 1, 2  # code points that pad the start of a word and close it
UNKNOWN = "und"
LETTERS = [f"c{k}" for k in range(ORDER)]  # columns of an n-gram's code points; a shorter one uses the last
SLICE_BYTES = 2 << 20  # distinct words are scored once for each slice
REJECT_QUANTILE = 0.999
REJECT_SLACK = 1.3  # times the entropy that REJECT_QUANTILE of each language's training texts stay below

_alphabetic: list[np.ndarray] = []


def alphabetic() -> np.ndarray:
    """For each code point, whether it is a letter."""
    if not _alphabetic:
        _alphabetic.append(np.array([chr(i).isalpha() for i in range(0x110000)]))
    return _alphabetic[0]


@dataclass
class Grams:
    """The distinct words of a slice as n-grams, and where those words stand."""

    codes: np.ndarray  # one row of ORDER code points for each letter or word end
    word: np.ndarray  # the distinct word each row belongs to
    letters: np.ndarray  # letters of each distinct word
    where: np.ndarray  # the distinct word at each place of the texts
    first: np.ndarray  # index of each text's first place


def grams(column: pa.Array) -> Grams:
    data, offsets = tx.utf8(pc.utf8_lower(column))
    starts, ends, first = tx.spans(data, offsets, tx.PUNCTUATION)
    _, at, where = np.unique(tx.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    raw = data.tobytes()
    pad, end = chr(START) * (ORDER - 1), chr(END)
    words = [raw[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
    joined = pad + (end + pad).join(b"\x00".join(words).decode("utf-8", "ignore").split("\x00")) + end
    codes = np.frombuffer(joined.encode("utf-32-le", "ignore"), np.uint32)
    letter = alphabetic()[codes]
    codes, letter = codes[keep := letter | (codes == START) | (codes == END)], letter[keep]
    if not words:
        codes, letter = codes[:0], letter[:0]
    word = np.cumsum(codes == END) - (codes == END)
    place = np.flatnonzero(codes != START)
    letters = np.bincount(word[letter], minlength=len(words)) if len(words) else np.zeros(0, np.int64)
    place = place[letters[word[place]] > 0] if len(words) else place
    rows = np.stack([codes[place - k] for k in range(ORDER - 1, -1, -1)], axis=1)
    return Grams(rows, word[place], letters, where, first)


def gram_keys(rows: np.ndarray) -> np.ndarray:
    """One hash for each row of code points."""
    key = np.full(len(rows), rows.shape[1], np.uint64)
    for k in range(rows.shape[1]):
        key = (key + rows[:, k]) * np.uint64(tx.GOLDEN)
        key ^= key >> np.uint64(29)
    return key


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each wanted key in the sorted keys, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def grouped(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the sum of their values, and how many entries each has."""
    distinct, back = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(back, values, len(distinct)), np.bincount(back, minlength=len(distinct))


class KneserNey:
    """Interpolated Kneser-Ney probabilities of one language, by order, as sorted hash arrays.

    ``tables`` has, for each order, the kept n-grams with their count and discount and the
    total of their context.  What the kept n-grams of a context leave of its mass goes to
    the next lower order.
    """

    def __init__(self, tables: pd.DataFrame, alphabet: int):
        self.floor = -np.log(alphabet)
        self.levels: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        for n in range(1, ORDER + 1):
            own = tables[tables["size"] == n]
            seen = own[LETTERS[-n:]].to_numpy(np.uint32)
            share = ((own["n"] - own["discount"]) / own["total"]).to_numpy()
            context, taken, _ = grouped(gram_keys(seen[:, :-1]), share)
            back = np.log(1 - taken)
            at, _ = find(context, gram_keys(seen[:, :-1]))
            logp = np.log(share + np.exp(back[at] + self.score(seen[:, 1:])))
            keys = gram_keys(seen)
            by = np.argsort(keys)
            self.levels[n] = (keys[by], logp[by], context, back)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log probability of each row's last code point after the others."""
        n = rows.shape[1]
        if n == 0:
            return np.full(len(rows), self.floor)
        keys, logp, context, back = self.levels[n]
        at, known = find(keys, gram_keys(rows))
        out = np.empty(len(rows))
        out[known] = logp[at[known]]
        rest = rows[~known]
        at, seen = find(context, gram_keys(rest[:, :-1]))
        lower = self.score(rest[:, 1:])
        lower[seen] += back[at[seen]]
        out[~known] = lower
        return out


@dataclass
class LanguageModel:
    """Models of all languages over shared n-gram keys.

    ``limit`` is the highest accepted cross-entropy, and ``left_out`` the number of rare
    n-grams that the model was trained on but does not hold.
    """

    languages: list[str]
    floor: float
    levels: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    limit: float = float("inf")
    left_out: int = 0

    def log_probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Per row and language, the log probability of the last code point after the others."""
        out = np.zeros((len(rows), len(self.languages)), np.float32)
        left = np.arange(len(rows))
        for n in range(rows.shape[1], 0, -1):
            keys, logp, context, back = self.levels[n]
            at, known = find(keys, gram_keys(rows[left, -n:]))
            out[left[known]] += logp[at[known]]
            left = left[~known]
            at, seen = find(context, gram_keys(rows[left, -n:-1]))
            out[left[seen]] += back[at[seen]]
        out[left] += self.floor
        return out

    def entropies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter of each text in each language, and the texts' letters.

        A model that has learned no language sees no letters.
        """
        if not self.levels:
            return np.zeros((len(column), 1)), np.zeros(len(column))
        g = grams(column)
        by_letter = self.log_probabilities(g.codes)
        docs = np.repeat(np.arange(len(column)), np.diff(g.first))
        letters = np.bincount(docs, g.letters[g.where], len(column))
        out = np.empty((len(column), len(self.languages)))
        for k in range(len(self.languages)):
            by_word = np.bincount(g.word, by_letter[:, k], len(g.letters))
            out[:, k] = -np.bincount(docs, by_word[g.where], len(column)) / np.maximum(letters, 1)
        return out, letters


def gram_tables(counts: DataFrame, most_grams: int | None = None) -> tuple[pd.DataFrame, int]:
    """What the models need of every order, from the counts of all n-grams, and how many n-grams were left out.

    Below the highest order, a count is the number of letters seen before the n-gram.  Counts,
    totals and discounts cover all n-grams.  All are kept unless ``most_grams`` is given: then the
    rarest are left out at the end, so that at most so many remain of each language and order;
    equal counts stay or go together.
    """
    level, parts = counts, []
    for size in range(ORDER, 0, -1):
        own = LETTERS[-size:]
        if size < ORDER:
            level = level.groupBy("lang", *own).agg(F.count(F.lit(1)).alias("n"))
        padded = [F.col(c) if c in own else F.lit(0).alias(c) for c in LETTERS]
        parts.append(level.select("lang", F.lit(size).alias("size"), *padded, "n"))
    grams = materialize(reduce(DataFrame.unionByName, parts), "grams")

    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    discount = F.when((once > 0) & (twice > 0), once / (once + 2 * twice)).otherwise(0.5)
    per_table = grams.groupBy("lang", "size").agg(discount.alias("discount"), F.min("n").alias("least"))
    if most_grams is not None:
        from_top = Window.partitionBy("lang", "size").orderBy(F.desc("n"))
        frequencies = grams.groupBy("lang", "size", "n").agg(F.count(F.lit(1)).alias("grams"))
        kept = frequencies.withColumn("above", F.sum("grams").over(from_top)).where(F.col("above") <= most_grams)
        per_table = per_table.drop("least").join(kept.groupBy("lang", "size").agg(F.min("n").alias("least")), ["lang", "size"])
    context = ["lang", "size", *LETTERS[:-1]]
    totals = grams.groupBy(*context).agg(F.sum("n").alias("total"))
    found = grams.join(F.broadcast(per_table), ["lang", "size"]).where("n >= least").join(totals, context)
    tables = found.select("lang", "size", *LETTERS, "n", "total", "discount").toPandas()
    return tables, grams.count() - len(tables)


def fit(tables: pd.DataFrame) -> LanguageModel:
    """The models of all languages in ``tables``, as ``gram_tables`` gives them."""
    alphabet = tables[LETTERS[-1]].nunique() + 1
    models = {lang: KneserNey(part, alphabet) for lang, part in tables.groupby("lang")}
    names = sorted(models)
    levels = {}
    for n in range(1, ORDER + 1):
        seen = tables.loc[tables["size"] == n, LETTERS[-n:]].drop_duplicates().to_numpy(np.uint32)
        keys = gram_keys(seen)
        by = np.argsort(keys)
        logp = np.stack([models[x].score(seen[by]) for x in names], axis=1).astype(np.float32)
        context = np.unique(np.concatenate([models[x].levels[n][2] for x in names]))
        back = np.zeros((len(context), len(names)), np.float32)
        for k, x in enumerate(names):
            _, _, own, weight = models[x].levels[n]
            back[np.searchsorted(context, own), k] = weight
        levels[n] = (keys[by], logp, context, back)
    return LanguageModel(names, -float(np.log(alphabet)), levels)


def train(labelled: DataFrame, most_grams: int | None = None) -> LanguageModel:
    """Fit on all rows with text and lang.

    The model holds every n-gram of these texts.  ``most_grams`` makes a smaller one: see ``gram_tables``.
    Rows with a null text or lang are left out; without any letter to learn from, the model
    knows no language and rejects every text.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, size=SLICE_BYTES):
            langs = batch.column("lang").to_pandas()
            for lang, at in langs.groupby(langs).indices.items():
                g = grams(batch.column("text").take(pa.array(at)))
                times = np.bincount(g.where, minlength=len(g.letters))
                part = pd.DataFrame(g.codes, columns=LETTERS).astype("int32")
                part = part.assign(n=times[g.word].astype("int64")).groupby(LETTERS, as_index=False).sum()
                part.insert(0, "lang", lang)
                yield pa.RecordBatch.from_pandas(part, preserve_index=False)

    schema = "lang string, " + ", ".join(f"{c} int" for c in LETTERS) + ", n long"
    counts = rows.mapInArrow(count, schema).groupBy("lang", *LETTERS).agg(F.sum("n").alias("n"))
    tables, left_out = gram_tables(materialize(counts, "letter-counts"), most_grams)
    if tables.empty:
        return LanguageModel([UNKNOWN], 0.0, {})
    model = fit(tables)
    model.left_out = left_out
    known = identify(rows, model).where("language is not null")
    highest = known.groupBy("language").agg(F.percentile_approx("entropy", REJECT_QUANTILE, 10_000).alias("entropy"))
    model.limit = highest.agg(F.max("entropy")).first()[0] * REJECT_SLACK
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of doc_id and text: language, entropy, confidence and accepted.

    ``language`` and ``entropy`` are null, and ``accepted`` is false, where the text is
    null or has no letter.  Equal scores go to the language that sorts first.
    ``confidence`` is the winner's share among all languages, from 0 to 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in tx.slices(batches, size=SLICE_BYTES):
            entropy, letters = own.entropies(batch.column("text"))
            best = entropy.argmin(axis=1)
            low = entropy[np.arange(len(best)), best]
            share = 1 / np.exp(np.minimum(low[:, None] - entropy, 0) * np.minimum(letters, 50)[:, None]).sum(axis=1)
            none = letters == 0
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array(np.array(own.languages, object)[best], pa.string(), mask=none),
                pa.array(low, mask=none),
                pa.array(np.where(none, 0.0, share)),
                pa.array(~none & (low <= own.limit)),
            ], ["doc_id", "language", "entropy", "confidence", "accepted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, language string, entropy double, confidence double, accepted boolean"
    )


def accepted_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is in one of the model's languages."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, size=SLICE_BYTES):
            entropy, letters = shared.value.entropies(batch.column("text"))
            yield batch.filter(pa.array((letters > 0) & (entropy.min(axis=1) <= shared.value.limit)))

    return docs.mapInArrow(keep, docs.schema)


def fold(modulus: int):
    """The remainder that splits documents into parts: crc32 of doc_id as text, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs.where(fold(3) != 1))
    held = docs.select(F.col("doc_id"), "text")
    return identify(held, model).select(
        "doc_id",
        (fold(3) == 1).alias("held_out"),
        F.coalesce("language", F.lit(UNKNOWN)).alias("lang_pred"),
        F.col("confidence").alias("score"),
    )
