"""The shared language model equals a plain Kneser-Ney model, and stays a distribution without its rare n-grams."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from tickwise.llm import language

# made-up words of two made-up languages
TEXTS = [(1, "lalo lala lolo alo lalo", "aa"), (2, "olla lalo al", "aa"), (3, "kiki tik kit tiki kik", "bb"), (4, "tak kik tik", "bb")]


def plain_probability(text: str, alphabet: int):
    """Probability of a letter after others, from loops over all words of one language."""
    tables = {language.ORDER: Counter()}
    for word in text.split():
        padded = chr(language.START) * (language.ORDER - 1) + word + chr(language.END)
        for k in range(language.ORDER - 1, len(padded)):
            tables[language.ORDER][padded[k - language.ORDER + 1:k + 1]] += 1
    for n in range(language.ORDER - 1, 0, -1):
        tables[n] = Counter(gram[1:] for gram in tables[n + 1])

    def probability(gram: str) -> float:
        if not gram:
            return 1 / alphabet
        table, sizes = tables[len(gram)], Counter(tables[len(gram)].values())
        discount = sizes[1] / (sizes[1] + 2 * sizes[2]) if sizes[1] and sizes[2] else 0.5
        after = defaultdict(int, {g: n for g, n in table.items() if g[:-1] == gram[:-1]})
        if not after:
            return probability(gram[1:])
        total = sum(after.values())
        return (max(after[gram] - discount, 0) + discount * sum(n > 0 for n in after.values()) * probability(gram[1:])) / total

    return probability


def codes(grams: list[str]) -> np.ndarray:
    return np.array([[ord(c) for c in g] for g in grams], np.uint32)


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string, lang string")


def test_probabilities_equal_a_plain_model(labelled):
    model = language.train(labelled)
    letters = sorted({c for _, text, _ in TEXTS for c in text if c != " "} | {chr(language.END)})
    contexts = ["\1\1\1", "\1\1l", "\1la", "lal", "kik", "tik", "xyz", "ola"]
    asked = [before + letter for before in contexts for letter in [*letters, "z"]]
    found = np.exp(model.log_probabilities(codes(asked)))
    for k, lang in enumerate(model.languages):
        plain = plain_probability(" ".join(text for _, text, own in TEXTS if own == lang), len(letters) + 1)
        assert np.allclose(found[:, k], [plain(g) for g in asked], rtol=1e-5)
    assert model.left_out == 0


def test_rare_ngrams_leave_their_mass_to_shorter_ones(labelled):
    model = language.train(labelled, most_grams=8)
    assert model.left_out > 0
    letters = sorted({c for _, text, _ in TEXTS for c in text if c != " "} | {chr(language.END)})
    for before in ["\1\1\1", "lal", "kik", "tik", "xyz"]:
        every = np.exp(model.log_probabilities(codes([before + letter for letter in [*letters, "z"]])))
        assert np.allclose(every.sum(axis=0), 1, rtol=1e-5)
    assert [r["language"] for r in language.identify(labelled, model).orderBy("doc_id").collect()] == ["aa", "aa", "bb", "bb"]


def test_no_ngram_is_left_out_of_a_large_alphabet(spark):
    """Made-up words of four out of 500 Chinese characters, nearly all n-grams distinct."""
    letters = np.random.default_rng(3).integers(0x4E00, 0x4E00 + 500, (70_000, 4))
    text = " ".join("".join(map(chr, word)) for word in letters.tolist())
    model = language.train(spark.createDataFrame([(1, text, "zh")], "doc_id long, text string, lang string"))
    assert model.left_out == 0
    padded = np.hstack([np.full((len(letters), 3), language.START), letters, np.full((len(letters), 1), language.END)])
    wanted = np.concatenate([padded[:, k : k + 4] for k in range(5)]).astype(np.uint32)
    assert np.isin(language.gram_keys(wanted), model.levels[4][0]).all() and len(np.unique(wanted, axis=0)) > 250_000
