"""Every text operator on empty tables, on rows without any content, and beside columns named like its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickwise.llm import embeddings, language, quality, token_store, tokens, toxicity

OWN_NAMES = ["n", "node", "fingerprint", "component", "component_id", "chunk", "task", "size", "shard", "piece", "ids", "score", "y", "y_2",
             "language", "entropy", "words", "word", "block", "item_id", "start", "length", "hash", "row", "part", "copies", "crc"]


def scratch_store(docs, folder):
    path = f"{folder}/ids"
    token_store.write_token_shards(docs, path, tokens.tokenizer_path("byte_bpe_50k.json"))
    return token_store.read_token_shards(docs.sparkSession, path)


@pytest.fixture(scope="module")
def odd(spark):
    """Documents without a letter, without a language or both, next to two short ones."""
    texts = [None, None, "", " \n", "...", "7", "one word", "one word"]
    rows = [(k, t, None if k % 2 else "aa", "made up", 0) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({name: F.lit("x") for name in OWN_NAMES})


def test_vectors(spark):
    rows = spark.createDataFrame([(1, None, None), (2, [], 1), (3, [0.0], 1)], "vec_id long, embedding array<double>, label int")
    rows = rows.withColumns({name: F.lit("x") for name in OWN_NAMES})
    assert {tuple(r) for r in embeddings.close_vectors(rows).collect()} == {(1, 0, 1), (2, 0, 2), (3, 0, 3)}
    assert embeddings.close_vectors(rows.limit(0)).count() == 0


@pytest.mark.parametrize("condition", ["true", "false", "text is null"])
def test_pipeline(spark, odd, scratch, condition):
    docs = odd.select("doc_id", "text", "lang", "source", "n_chars").where(condition)
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.select(F.col("doc_id").alias("item_id"), "text").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.collect()} <= {6, 7}
