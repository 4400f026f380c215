"""Each stage of the corpus pipeline takes out what it should, and leaves clean documents as they are."""

from __future__ import annotations

import random

import corpus_pipeline

SYLLABLES = {"aa": ["ba", "ko", "ti", "mu", "re"], "bb": ["sch", "öl", "ung", "kre", "wid"]}


def made_up_text(rng: random.Random, lang: str, words: int = 60) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words))


def test_documents_after_every_stage(spark, scratch):
    """Texts in two made-up languages, and one document for each thing to remove."""
    rng = random.Random(8)
    clean = {k: (made_up_text(rng, lang), lang) for k in range(60) for lang in [("aa", "bb")[k % 2]]}
    passage = " ".join(clean[1][0].split()[10:40])
    before, after = made_up_text(rng, "bb"), made_up_text(rng, "bb")
    item = made_up_text(rng, "aa", 25)
    odd = {100: ("привет мир как дела " * 10, None), 101: (None, "aa"), 102: ("12 !?", None),
           103: clean[0], 104: (f"{before} {passage} {after}", "bb"),
           105: (f"{made_up_text(rng, 'aa')} {item} {made_up_text(rng, 'aa')}", None)}
    rows = [(k, text, lang, "made up", len(text or "")) for k, (text, lang) in (clean | odd).items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item), (2, "bako")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    left = {"language": {103, 104, 105}, "near_duplicates": {104, 105}, "repeated_passages": {104, 105}, "benchmark_leaks": {104}}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == columns
        assert {r["doc_id"] for r in docs.select("doc_id").collect()} == clean.keys() | left[name], name

    texts = {r["doc_id"]: (r["text"], r["lang"]) for r in docs.collect()}
    assert texts.pop(104)[0].split() == [*before.split(), *after.split()]
    assert texts == clean
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert {r["doc_id"] for r in packed.collect()} == clean.keys() | {104}
