"""From raw documents to packed training sequences.

The stages run in order.  Each reads what the one before wrote as Parquet, and all but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import language, leaks, packing, repeats, simhash, tokens
from tickwise.session import materialize


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents without the given ids.  The ids are stored first, so Spark knows their size and sends a short list to the documents."""
    return docs.join(materialize(dropped, "dropped"), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the languages of the labelled documents."""
    return language.accepted_documents(docs, language.train(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates; all blank texts are one group."""
    return without(docs, simhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out of a text that also stand in an earlier document."""
    return repeats.remove_repeats(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    A short item counts only if its words would hardly stand in a text by chance, so an item
    of a single word drops nothing.
    """
    return without(docs, leaks.leaking_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of fixed length."""
    return packing.packed_sequences(docs, tokens.tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_leaks", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
