"""Ranked search against scores worked out for every pair. All texts are made up for the tests."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
from pyspark.sql import functions as F

from trafficlens.llm import lexical_search
from trafficlens.llm.lexical_search import ImpactLists, search_texts, terms_of


def all_scores(docs, items, k):
    """(item, rank, doc, score) by the definition; ``docs`` and ``items`` are lists of (id, terms)."""
    docs = [(i, Counter(terms)) for i, terms in docs if terms]
    n, total = len(docs), sum(c.total() for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    rows = []
    for item, terms in items:
        scores = []
        for doc, own in docs:
            length = 75 + 25 * own.total() * n // total
            scores.append((-sum(floor(1000 * log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * length))
                                for t in terms if own[t]), doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return rows


def test_search_equals_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 90))) for _ in range(300)]
    texts += texts[:5] * 12 + [None, "", "-- !", "W1 w1, É É-É", "x" * 50_000]
    ids = rng.sample(range(-500, 5000), len(texts))
    asked = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 40))) for _ in range(30)] + [None, "", "é É W1", "nothing"]
    docs = spark.createDataFrame([*zip(ids, texts), (None, "w1")], "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    items = spark.createDataFrame([*enumerate(asked), (3, asked[3]), (None, "w1")], "item_id long, text string")

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = all_scores([(i, terms(t)) for i, t in zip(ids, texts)], [(i, terms(t)) for i, t in enumerate(asked)], 7)
    assert sorted(map(tuple, search_texts(docs, items, 7).collect())) == expected
    monkeypatch.setattr(lexical_search, "QUESTIONS_AT_ONCE", 12)
    assert sorted(map(tuple, search_texts(docs.repartition(3), items, 7).collect())) == expected
    assert search_texts(docs.limit(0), items).count() == search_texts(docs, items.limit(0)).count() == 0


def test_reading_stops_only_when_ties_and_scores_are_final(monkeypatch):
    monkeypatch.setattr(lexical_search, "FIRST_READ", 1)
    rng = np.random.default_rng(3)
    for _ in range(300):
        n, k = int(rng.integers(1, 60)), int(rng.integers(1, 9))
        adds = rng.integers(0, 5, (6, n))  # few values, so there are many ties
        term, text = np.nonzero(adds)
        question = {int(t): int(rng.integers(1, 3)) for t in rng.choice(8, 4, replace=False)}
        scores = sum(adds[t] * times for t, times in question.items() if t < 6) + np.zeros(n, int)
        best = sorted((int(i) for i in np.flatnonzero(scores)), key=lambda i: (-scores[i], i))[:k]
        found, got = ImpactLists(n, term, text, adds[term, text]).top(question, k)
        assert found.tolist() == best and got.tolist() == [scores[i] for i in best]


def test_terms():
    assert terms_of("Don't STOP_now, Ärger 3.5%\x7f日本 x".encode()) == [t.encode() for t in "don t stop now Ärger 3 5 日本 x".split()]
