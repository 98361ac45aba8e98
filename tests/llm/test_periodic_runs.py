"""Runs found through maximal pairs against a search that tries every period."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from squadlens.llm import periodic_runs


def _by_every_period(words, shortest, repeats):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(shortest, repeats * period):
                found.setdefault((at, length), period)  # smaller periods came first
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("shortest, repeats", [(3, 3), (6, 3), (9, 4), (24, 3)])
def test_runs_of_made_up_words(shortest, repeats):
    rng = random.Random(shortest)
    for _ in range(800):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(90))]
        if len(words) > 10 and rng.random() < 0.5:  # repeat a part up to the end
            a = rng.randrange(len(words))
            p = 1 + (len(words) - a) // rng.randrange(3, 10)
            words = words[:a] + [words[a + i % p] for i in range(len(words) - a)]
        assert periodic_runs.runs_of(np.array(words, np.int64), shortest, repeats) == \
            _by_every_period(words, shortest, repeats)


def test_long_repetitive_texts_take_little_time():
    assert periodic_runs.runs_of(np.ones(200_000, np.int64)) == [(0, 200_000, 1)]
    assert periodic_runs.runs_of(np.arange(200_000) % 11) == [(0, 200_000, 11)]


def test_report(spark):
    tune = "la li lu " * 10
    rows = [(1, f"so she sang\n{tune} and\tleft", 5), (2, None, 5), (3, "", 5), (4, " plain  words ", 5),
            (None, tune, 5), (6, "x " * 24 + "y " * 48, 5), (6, "x " * 24 + "y " * 48, 5), (7, "x " * 23, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = [tuple(r) for r in periodic_runs.run_report(docs).orderBy(F.asc_nulls_last("doc_id")).collect()]
    nothing = (0, None, None, None, None, sha(""))
    assert got == [
        (1, 1, 3, 30, 3, 10_000, sha("3,30,3\n"), sha("so she sang la li lu and left")),
        (2, *nothing, sha("")), (3, *nothing, sha("")), (4, *nothing, sha("plain words")),
        *[(6, 2, 24, 48, 1, 48_000, sha("0,24,1\n24,48,1\n"), sha("x y"))] * 2,
        (7, *nothing, sha(" ".join("x" * 23))), (None, 1, 0, 30, 3, 10_000, sha("0,30,3\n"), sha("la li lu"))]
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
