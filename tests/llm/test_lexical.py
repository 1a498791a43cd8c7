"""Ranked search against scores worked out one document at a time."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from fleetlens.llm import lexical

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def expected(docs, items, k):
    bags = [(i, words(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(b) for _, b in bags), sum(len(b) for _, b in bags)
    found = []
    for item, text in items:
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in b for _, b in bags) + 1))) for t in set(words(text))}
        scores = []
        for i, bag in bags:
            m = 100 - 50 + (50 * len(bag) * n_docs) // n_terms if bag else 0
            score = sum(w * ((10**9 * bag.count(t)) // (1000 * bag.count(t) + 20 * m)) for t, w in weight.items() if t in bag)
            scores.append((-score, i is not None, i or 0, i))
        found += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return found


def tables(spark, docs, items):
    return (spark.createDataFrame([(i, t, 0, "clash") for i, t in docs], "doc_id long, text string, score int, bag string").repartition(5),
            spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int"))


@pytest.fixture(scope="module")
def made_up():
    """Documents with copies, other words in equal bags, ties, nulls, repeated rows and a long text; items with odd texts."""
    rng = np.random.default_rng(6)
    text = lambda n: " ".join(f"W{x}" for x in rng.zipf(1.4, n) % 40)
    docs = [(int(i), text(int(rng.integers(1, 30)))) for i in rng.permutation(300)]
    docs += [(1000 + i, docs[0][1]) for i in range(30)] + [(2000 + i, f"w1 w2 w{100 + i}") for i in range(30)]
    docs += [(-1, None), (-2, ""), (-3, " .,! "), (None, "w1 É"), (5000, "é-É w3's"), (5000, "é-É w3's"), (5001, text(50_000))]
    items = [(1, "w1 W2 w2"), (2, "É é"), (3, None), (4, "unseen"), (5, "w3 w4 w5 w6"), (5, "w9"), (None, "w7"), (7, "")]
    return docs, items


def test_equals_scores_one_by_one(spark, made_up, monkeypatch):
    docs, items = made_up
    key = lambda row: tuple((x is not None, x or 0) for x in row)
    want = sorted(expected(docs, items, 20), key=key)
    assert sorted(map(tuple, lexical.search(*tables(spark, docs, items), k=20).collect()), key=key) == want
    monkeypatch.setattr(lexical, "BLOCK_ITEMS", 3)
    assert sorted(map(tuple, lexical.search(*tables(spark, docs, items), k=20).collect()), key=key) == want, "blocks of items change nothing"


def test_empty_tables(spark, made_up):
    docs, items = made_up
    assert lexical.search(*tables(spark, [], items)).collect() == []
    assert lexical.search(*tables(spark, docs, [])).collect() == []


def test_stored_documents(spark, tables_odd):
    rows = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{tables_odd}/{name}.parquet").select(key, "text").collect()]
    docs, items = rows("documents", "doc_id"), rows("benchmark", "item_id")
    got = lexical.benchmark_matches(spark, tables_odd).collect()
    some = {i for i, _ in items[:5]}
    key = lambda row: tuple((x is not None, x or 0) for x in row)
    want = expected(docs, [x for x in items if x[0] in some], 50)
    assert sorted((tuple(r) for r in got if r.item_id in some), key=key) == sorted(want, key=key)
