"""Repeated phrases, against a search that tries every period at every word."""

import random

import numpy as np
import pytest

from stillwatch.llm import word_runs
from stillwatch.session import ship_package


def exhaustive(words, min_words=6, min_repeats=4):
    runs = {}
    for q in range(1, len(words) // min_repeats + 1):
        at = 0
        while at < len(words) - q:
            start = at
            while at < len(words) - q and words[at] == words[at + q]:
                at += 1
            if at > start and at - start + q >= max(min_words, min_repeats * q):
                runs.setdefault((start, at - start + q), q)
            at += 1
    return sorted((s, n, q) for (s, n), q in runs.items())


def test_runs_equal_exhaustive_search():
    rng, found = random.Random(1), 0
    for _ in range(1500):
        words = rng.choices(range(rng.choice([1, 2, 3])), k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            phrase = rng.choices(range(4), k=rng.randint(1, 9))
            at = rng.randint(0, len(words))
            words[at:at] = (phrase * rng.randint(3, 7))[: rng.randint(1, 60)]
        for least in ((6, 4), (2, 5)):
            want = exhaustive(words, *least)
            assert word_runs.find_runs(np.array([*words, -1]), *least) == want
            found += len(want)
    assert found > 1000


def test_columns_of_odd_texts(spark):
    """Made-up texts: null, empty, only blanks, words with a no-break space, and a long loop."""
    ship_package(spark)
    texts = [None, "", " \n\t ", "go go go go go go now", "é\u00a0é x " * 5, "a b c d\n" * 30_000, "no runs here"]
    rows = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "k int, text string, RUNS string")
    got = {r["k"]: r for r in word_runs.with_runs(rows).collect()}
    assert [got[k]["n_words"] for k in range(7)] == [0, 0, 0, 7, 10, 120_000, 3]
    assert [[tuple(r) for r in got[k]["runs"]] for k in range(7)] == [[], [], [], [(0, 6, 1)], [(0, 10, 2)], [(0, 120_000, 4)], []]
    assert [got[k]["collapsed"] for k in range(7)] == ["", "", "", "go now", "é\u00a0é x", "a b c d", "no runs here"]
    assert got[3]["text"] == texts[3]
    assert word_runs.with_runs(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        word_runs.with_runs(rows, min_repeats=3)
