"""Text operators on small tables made up for the tests, against plain Python."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm import language, packing, repeats, sharding, simhash, token_store, tokens

COMMON = "the of and to in that it was for on".split()


def made_up_texts(seed: int = 1) -> list[str | None]:
    """Random words with copies, near copies, shared passages and odd texts."""
    rng = random.Random(seed)
    word = lambda: rng.choice(COMMON) if rng.random() < 0.4 else "".join(rng.choices("abcdeéß", k=rng.randint(2, 7)))
    texts: list[str | None] = [" ".join(word() for _ in range(rng.choice([3, 40, 90]))) for _ in range(40)]
    passage = " ".join(word() for _ in range(25))
    texts += [f"{texts[k]} {passage} {texts[k + 1]}" for k in range(6)]
    texts += [texts[5], texts[5], texts[6].upper(), texts[7] + " end", None, None, "", " \n\t ", "one", "a  b\n\n c ", "日本 語", " ".join(["x"] * 50)]
    texts.append(" ".join(word() for _ in range(30_000)))
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With further columns whose names the operators use themselves."""
    rows = [(k * 3, t, "x", k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, fingerprint int").repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_windows_go(docs, texts):
    first: dict[tuple, int] = {}
    for k, t in enumerate(texts):
        w = words(t)
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i : i + 13]), k)
    want = {}
    for k, t in enumerate(texts):
        w = words(t)
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < k for j in range(i, i + 13)}
        want[k * 3] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    found = repeats.remove_repeats(docs, report=True).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"] or "") for r in found} == want
    whole = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    assert all(whole[k * 3]["text"] == (want[k * 3][2] if want[k * 3][1] else t) for k, t in enumerate(texts))
    assert all(whole[k * 3]["fingerprint"] == k for k in range(len(texts)))


def test_groups_of_close_fingerprints(docs, texts):
    marks = []
    for t in texts:
        w = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        marks.append(sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {k * 3: (marks[k], group[k] * 3) for k in range(len(texts))}


def test_close_pairs_of_an_index_with_many_levels():
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 2**63, 3000).astype(np.uint64)
    codes[1000:2000] = codes[:1000] ^ (np.uint64(1) << rng.integers(0, 64, 1000).astype(np.uint64))
    codes = codes[simhash.gray_order(codes)]
    want = {(i, int(j)) for i in range(len(codes)) for j in np.flatnonzero(np.bitwise_count(codes[i] ^ codes[i + 1 :]) <= 2) + i + 1}
    assert {p for a, b in simhash.close_pairs(codes, 2) for p in zip(a.tolist(), b.tolist(), strict=True)} == want


def test_cached_ids_equal_those_of_whole_texts(texts):
    rng = random.Random(2)
    parts = [" ", " ", "\n", "\t", "　", "a", "B", "é", "Σ", "9", "'s", ".", "<|endoftext|>", "<|startoftext|>", "<|endof", "日", "́", "\x1f", "\r\n"]
    column = pa.array([*texts, *("".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000))], pa.string())
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        own = tokens.encoder(tokens.tokenizer_path(name))
        ids, rows = own.encode(column)
        want = Tokenizer.from_file(tokens.tokenizer_path(name)).encode_batch([t or "" for t in column.to_pylist()], add_special_tokens=False)
        assert [ids[a:b].tolist() for a, b in zip(rows[:-1], rows[1:], strict=True)] == [x.ids for x in want]


def test_sequences_are_full_and_whole(docs, texts):
    path = tokens.tokenizer_path("word_bpe_49k.json")
    found = packing.packed_sequences(docs, path, capacity=512).toPandas()
    plain = Tokenizer.from_file(path)
    for k, t in enumerate(texts):
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 1]
        own = found[found["doc_id"] == k * 3].sort_values("piece")
        cuts = [ids[i : i + 512] for i in range(0, len(ids), 512)]
        assert own["ids_crc32"].tolist() == [zlib.crc32(np.array(c, "<u4").tobytes()) for c in cuts]
    for _, part in found.sort_values("offset").groupby("sequence_id"):
        assert part["offset"].tolist() == (part["length"].cumsum() - part["length"]).tolist() and part["length"].sum() <= 512
    assert found["sequence_id"].nunique() <= -(-found["length"].sum() // 512) + 1


def test_wavelet_matrix_answers(monkeypatch):
    monkeypatch.setattr(token_store, "PAGE_BITS", 1024)
    ids = np.random.default_rng(1).integers(0, 300, 5120).astype(np.uint32)
    matrix = token_store.WaveletMatrix.build(ids)
    assert (matrix.decoded() == ids).all() and not matrix.pages
    assert matrix.access(3000) == ids[3000] and len(matrix.pages) <= 9  # of 45
    assert all(matrix.access(k) == ids[k] for k in range(0, 5120, 61))
    for value in (0, 7, 299, 300, 5000):
        at = np.flatnonzero(ids == value)
        assert [matrix.rank(value, k) for k in (0, 1024, 1234, 5120)] == [(at < k).sum() for k in (0, 1024, 1234, 5120)]
        assert matrix.select(value).tolist() == at.tolist() and matrix.select(value, slice(2, 3)).tolist() == at[2:3].tolist()


def test_token_store_round_trip(spark, docs, texts, scratch):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    token_store.write_token_shards(docs, f"{scratch}/ids", path, shard_bytes=20_000)
    found = token_store.read_token_shards(spark, f"{scratch}/ids").orderBy("doc_id").collect()
    start, want, plain = 0, [], Tokenizer.from_file(path)
    for k, t in enumerate(texts):
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 2]
        want.append((k * 3, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in found] == want and spark.read.parquet(f"{scratch}/ids").count() > 1

    # stored shards are searched as they are
    every = [plain.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    often = max(set(every[0]), key=every[0].count)
    counts = {r["value"]: r["n"] for r in token_store.count_ids(spark, f"{scratch}/ids", [2, often, 49_999, 10**6]).collect()}
    assert counts == {v: sum(x.count(v) for x in every) for v in (2, often, 49_999, 10**6)}
    places = token_store.find_id(spark, f"{scratch}/ids", often).collect()
    assert sorted(map(tuple, places)) == [(k * 3, at) for k, x in enumerate(every) for at, v in enumerate(x) if v == often]


def test_token_shards_are_cut_by_bytes(spark, monkeypatch):
    """Made-up texts: long ones come last, one is longer than a shard, and one doc_id is repeated."""
    monkeypatch.setattr(token_store, "RANGE_SHARDS", 2)
    length = [9] * 1000 + [999] * 100 + [50_000] + [999] * 20
    docs = spark.createDataFrame([(k, "x" * n) for k, n in enumerate(length)] + [(1050, "y" * 999)] * 3, "doc_id long, text string")
    cuts = token_store.shard_cuts(docs, 10_000)
    part = np.searchsorted(cuts, np.arange(len(length)))
    size = np.array(length) + 1
    size[1050] *= 4
    shards = [size[part == k] for k in range(len(cuts) + 1)]
    assert all(len(x) and x[1:].sum() <= 10_000 for x in shards) and len(shards) < 30
    assert len(token_store.shard_cuts(docs.limit(0), 10_000)) == 0


def test_shards_keep_equal_texts_together(docs, texts):
    found = sharding.balanced_shards(docs.where("doc_id < 170"), 4).toPandas()
    assert found.assign(text=[texts[k // 3] or "" for k in found["doc_id"]]).query("text != ''").groupby("text")["shard"].nunique().max() == 1
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 0.02 * sizes.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard")["slot"])


def test_slots_over_thousands_of_ranges(spark):
    rows = spark.range(0, 60_000, 3).select(F.col("id").alias("doc_id"), F.lit(1).alias("size"), F.lit(0).alias("text_crc32"), (F.col("id") % 2).alias("shard"))
    found = sharding.with_slots(rows, 5000).orderBy("doc_id").toPandas()
    assert (found["slot"] == found.groupby("shard").cumcount()).all() and len(found) == 20_000


def test_best_fit_takes_the_tightest_bin():
    assert sharding.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]
    assert max(sharding.best_fit_decreasing([7] * 500 + [3] * 500, 10)) == 499


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    text = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    parts = {"aa": ["ba", "ko", "ti"], "bb": ["sch", "öl", "ung"]}
    rows = [(k, text(parts[lang]), lang) for k in range(60) for lang in [("aa", "bb")[k % 2]]]
    known = spark.createDataFrame([*rows, (90, None, "aa"), (91, "x", None)], "doc_id long, text string, lang string")
    model = language.train(known)
    new = [(0, text(parts["aa"])), (1, text(parts["bb"])), (2, None), (3, "12 !?"), (4, "привет мир как дела")]
    asked = spark.createDataFrame(new, "doc_id long, text string")
    found = {r["doc_id"]: (r["language"], r["accepted"]) for r in language.identify(asked, model).collect()}
    assert found[0] == ("aa", True) and found[1] == ("bb", True)
    assert found[2] == found[3] == (None, False) and not found[4][1]
    assert [r["doc_id"] for r in language.accepted_documents(asked, model).orderBy("doc_id").collect()] == [0, 1]


def test_every_labelled_text_counts(spark):
    """One text in 4,000 made-up ones has letters of its own; what it teaches is known, and it is accepted."""
    rows = [(k, "bako tiba kobati", "aa") for k in range(4000)]
    for odd in (17, 1234, 3210):
        known = spark.createDataFrame([*rows[:odd], (odd, "zuxe wyzu xewy", "aa"), *rows[odd + 1 :]], "doc_id long, text string, lang string")
        model = language.train(known)
        assert {ord(c) for c in "zuxewy"} <= {c for c in range(128) if np.isin(language.gram_keys(np.array([[c]], np.uint32)), model.levels[1][0])[0]}
    scaled = language.train(known, most_grams=25)
    assert 0 < len(scaled.levels[4][0]) < len(model.levels[4][0])


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    path = tokens.tokenizer_path("word_bpe_49k.json")
    assert repeats.remove_repeats(none).count() == simhash.near_duplicates(none).count() == 0
    assert sharding.balanced_shards(none).count() == packing.packed_sequences(none, path).count() == 0
