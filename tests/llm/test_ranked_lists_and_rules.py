"""Hard negatives, ranked search and address rules against plain loops; all rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import hard_negatives, ranked_search, url_rules
from tickwise.llm.ranking import Leaders

CLASHING = ["rank", "score", "width", "anchor", "n", "m", "bag", "host", "path", "key", "opened", "item", "part"]


def clashing(df):
    """The same rows beside columns named like those that the operators make."""
    return df.withColumns({name: F.lit("x") for name in CLASHING})


def test_leaders_keep_the_best_in_any_batches():
    rng = np.random.default_rng(1)
    lists, scores, ids = rng.integers(0, 5, 900), rng.integers(0, 30, 900), rng.permutation(900)
    best = Leaders(6, 7, -1)
    for k in range(0, 900, 100):
        best.add(lists[k : k + 100], scores[k : k + 100], ids[k : k + 100])
    wanted = [(x, s, i) for x in range(5) for s, i in sorted(zip(-scores[lists == x], ids[lists == x], strict=True))[:7]]
    assert [(x, -s, i) for x, s, i in zip(*best.settle(), strict=True)] == wanted
    assert best.least[5] == -1


def negatives_by_hand(rows, every):
    """All pairs, one after the other."""
    rows = [(k, y, [math.floor(256 * x) for x in v]) for k, v, y in rows if y is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, anchor in rows:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, anchor, strict=True)), k, y) for k, y, v in rows if len(v) == len(anchor))
        for s, p, _ in [x for x in scored if x[2] == label and x[1] != a][:5]:
            fit = [x for x in scored if x[2] != label and 30 * -s <= 100 * -x[0] <= 90 * -s][:10]
            out += [(a, p, k + 1, n, -s, -t) for k, (t, n, _) in enumerate(fit)]
    return sorted(out)


def test_hard_negatives_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 20)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 5))
    vectors = centres[rng.integers(0, 6, 400)] * rng.uniform(0.1, 3, (400, 1)) + 0.3 * rng.standard_normal((400, 5))
    vectors[50:60], vectors[60:70] = vectors[0], 0
    rows = [(k, v.tolist(), int(rng.integers(0, 3)) if k % 4 else 0) for k, v in enumerate(vectors)]
    rows += [(1000 + 10 * k, v, 1) for k, v in enumerate([None, [], [None] * 5, [float("nan")] * 5, [float("inf")] * 5])]
    rows += [(2000, [1.0] * 5, None), (2010, [0.5, 0.2], 1), (2011, [0.4, 0.2], 1), (2012, [0.3, 0.1], 0)]
    table = clashing(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    found = hard_negatives.hard_negatives(table, anchor_every=10)
    assert sorted(map(tuple, found.collect())) == negatives_by_hand(rows, 10)
    assert hard_negatives.hard_negatives(table.limit(0)).count() == 0


def test_large_components_are_scored_exactly(spark):
    rows = [(0, [2.0**17, 1.0], 0), (1, [2.0**17, 3.0], 0), (2, [2.0**16, 5 / 256], 1), (3, [2.0**16, 6 / 256], 1)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, found.collect())) == negatives_by_hand(rows, 100)


def test_bounds_hold_every_score():
    rng = np.random.default_rng(5)
    vectors, references = np.round(100 * rng.standard_normal((300, 4))), np.eye(4)
    vectors[7] = 0
    anchors = hard_negatives.Anchors(np.arange(300), np.zeros(300), vectors, references)
    for group in np.split(vectors, 100):
        angle, norm = hard_negatives.angles(group, references), np.linalg.norm(group, axis=1)
        low, high = anchors.bounds({"low": angle.min(axis=0), "high": angle.max(axis=0), "shortest": norm.min(), "longest": norm.max()})
        scores = group @ vectors.T
        assert (low <= scores.min(axis=0)).all() and (scores.max(axis=0) <= high).all()


def search_by_hand(docs, items, k=10):
    terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def words(text):
        return Counter(terms.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or "")))

    docs = [(d, words(t)) for d, t in docs]
    total, length = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    holding = Counter(w for _, c in docs for w in c)
    out = []
    for item, text in items:
        scored = []
        for d, c in docs:
            m = 25 + 75 * c.total() * total // length
            weights = {w: math.floor(1000 * math.log((2 * total + 2) / (2 * holding[w] + 1))) for w in words(text)}
            score = sum(n * weights[w] * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w, n in words(text).items())
            scored += [(-score, d)] if score > 0 else []
        out += [(item, place + 1, d, -s) for place, (s, d) in enumerate(sorted(scored)[:k])]
    return sorted(out)


def test_ranked_search_against_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ADDED_AT_ONCE", 50)
    rng = random.Random(6)
    words = ["Alpha", "beta", "gamma9", "ÉTÉ", "été", "délta", "x", "yz"] + [f"other{k}" for k in range(30)]
    docs = [(k, rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randrange(1, 30)))) for k in range(300)]
    docs += [(1000 + k, "alpha beta, beta!") for k in range(200)] + [(400, None), (401, ""), (402, "..."), (403, "alpha " * 20_000)]
    items = [(1, "alpha Beta BETA"), (2, "été yz?"), (3, "x"), (4, "nowhere else"), (5, ""), (6, "gamma9 alpha " * 40)]
    table = clashing(spark.createDataFrame(docs, "doc_id long, text string").repartition(7))
    asked = spark.createDataFrame([*items, items[0], (None, "x"), (7, None)], "item_id long, text string")
    found = ranked_search.ranked_documents(table, asked)
    assert sorted(map(tuple, found.collect())) == search_by_hand(docs, items)
    assert ranked_search.ranked_documents(table.limit(0), asked).count() == 0
    assert ranked_search.ranked_documents(table, asked.limit(0)).count() == 0


def test_class_members_are_cut_before_the_shuffle(spark):
    bagged = spark.createDataFrame([(1, 2, b"12345678")], "doc_id long, n long, bag binary")
    plan = ranked_search.classes(bagged, 1, 2, 10)._jdf.queryExecution().toString()
    assert plan.index("WindowGroupLimit") < plan.rindex("Partial")


PAGES = ["http://example.org/es/1", "https://m.Example.ORG/en/12?x=/es/", "http://example.org/en/2#a", "http://badexample.org/es/1", "http://org/",
         "http://org", "http://a.com/fr/", "http://com/de/x", "http://a.com/", "http://a.company/fr/", "nothing", None, "", "://org/a://b",
         "http://example.org.com/de/", "http://org.example/es/", "ftp://user@x.org:80/", "http://b.a.com/de/\nx"]


def test_address_rules_by_hand(spark):
    rules = [*url_rules.RULES, ("block", "a.com", "/"), ("allow", "B.a.com", "/de/"), ("block", "org", "/"), (None, "net", "/"), ("allow", "b-c.com", "/")]
    pages = clashing(spark.createDataFrame([(k % 5, u) for k, u in enumerate(PAGES)], "page_id long, url string"))
    found = url_rules.judged_addresses(pages, url_rules.rule_table(spark, rules))
    wanted = []
    for k, url in enumerate(PAGES):
        rest = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]) if url and "://" in url else None
        host, path = (rest[1].lower(), rest[2]) if rest else ("", "")
        fit = [(len(h + p), len(h), v == "block", h.lower() + p, v) for v, h, p in rules
               if v and f".{host}".endswith(f".{h.lower()}") and path.startswith(p)]
        wanted.append((k % 5, host, path, *(max(fit)[3:] if fit else (None, "allow"))))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)
    assert url_rules.judged_addresses(pages.limit(0), url_rules.rule_table(spark, rules)).count() == 0
    assert {r["verdict"] for r in url_rules.judged_addresses(pages, url_rules.rule_table(spark, []), "block").collect()} == {"block"}


@pytest.mark.parametrize("hosts", [3000])
def test_many_hosts_over_many_tasks(spark, hosts):
    """Rules that open in one task still hold in the next ones."""
    pages = spark.range(hosts).select(F.col("id").alias("page_id"), F.format_string("http://h%04d.wide.org/", "id").alias("url"))
    rules = url_rules.rule_table(spark, [("block", "wide.org", "/"), ("allow", "h0100.wide.org", "/")])
    found = url_rules.judged_addresses(pages, rules).groupBy("rule", "verdict").count()
    assert {tuple(r) for r in found.collect()} == {("wide.org/", "block", hosts - 1), ("h0100.wide.org/", "allow", 1)}
