"""Repetitive stretches of words against a comparison of all distances. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from trafficlens.llm.jobs import text_runs
from trafficlens.llm.periodic_runs import collapse, find_runs, periodic_runs


def all_runs(words, least_words, least_repeats):
    found = {}
    for lag in range(1, len(words) // least_repeats + 1):
        same = [i >= lag and words[i] == words[i - lag] for i in range(len(words))] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i - lag
            elif not equal and start is not None:
                if i - start >= max(least_words, least_repeats * lag):
                    found.setdefault((start, i - start), lag)
                start = None
    return sorted((*k, lag) for k, lag in found.items())


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(3000):
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(80))]
        for _ in range(2):
            start, lag = rng.randrange(80), rng.randrange(1, 14)
            for i in range(start + lag, min(len(words), start + lag * rng.randrange(3, 9))):
                words[i] = words[i - lag]
        repeats = rng.choice([3, 4, 5])
        runs = find_runs(words, 6, repeats)
        assert runs == all_runs(words, 6, repeats)
        repeated = {i for start, length, lag in runs for i in range(start + lag, start + length)}
        assert collapse(words, runs) == [w for i, w in enumerate(words) if i not in repeated]
    with pytest.raises(ValueError):
        find_runs(words, 6, 2)


def test_long_repetitive_texts():
    assert find_runs(["x"] * 100_000) == [(0, 100_000, 1)]
    assert find_runs([str(i) for i in range(20_000)] * 4) == [(0, 80_000, 20_000)]
    assert len(find_runs(list("aaaaaaab") * 5_000)) == 5_001


def test_runs_of_texts(spark):
    texts = [None, "", " \n\t", "one two three", "so so so so so so it ends", "a b c " * 4, "é\xa0é " * 6]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("runs", F.lit("clash"))
    found = {r[0]: r[1] for r in docs.select("doc_id", periodic_runs(F.col("text"))).collect()}
    runs = {k: [tuple(r) for r in v.runs] for k, v in found.items()}
    assert runs == {0: [], 1: [], 2: [], 3: [], 4: [(0, 6, 1)], 5: [(0, 12, 3)], 6: [(0, 6, 1)]}
    assert [found[k].collapsed for k in range(7)] == ["", "", "", "one two three", "so it ends", "a b c", "é\xa0é"]
    rows = {r.doc_id: r for r in text_runs(docs).collect()}
    assert tuple(rows[5])[1:6] == (1, 0, 12, 3, 4000) and tuple(rows[0])[1:6] == (0, None, None, None, None)
    assert text_runs(docs.limit(0)).count() == 0
