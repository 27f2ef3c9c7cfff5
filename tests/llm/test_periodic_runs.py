"""Periodic runs against a plain search of every lag. All texts are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from kestrel.llm.hashing import word_hashes
from kestrel.llm.periodic_runs import find_runs, periodic_runs, run_digests


def plain_runs(words: list[str], min_words: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - lag + 1):
            if i == len(words) - lag or words[i] != words[i + lag]:
                if i + lag - start >= max(min_words, 3 * lag):
                    found.setdefault((start, i + lag), lag)
                start = i + 1
    return sorted((a, b - a, lag) for (a, b), lag in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 50])
def test_runs_match_a_search_of_every_lag(letters):
    rng = np.random.default_rng(letters)
    for case in range(60):
        words: list[str] = []
        while len(words) < 400:
            phrase = [str(x) for x in rng.integers(0, letters, rng.integers(1, 60))]
            if case % 3 == 0:  # a phrase that repeats itself inside
                phrase = phrase[:9] * 4 + phrase[:5]
            words += (phrase * 9)[:int(len(phrase) * rng.uniform(1, 7))]
        assert find_runs(word_hashes(" ".join(words)), 24) == plain_runs(words, 24)


def test_runs_of_long_and_monotonous_texts():
    assert find_runs(word_hashes("a " * 100_000), 24) == [(0, 100_000, 1)]
    phrase = [f"w{i}" for i in range(30_000)]
    assert find_runs(word_hashes(" ".join(["x", *phrase * 3, "y"])), 24) == [(1, 90_000, 30_000)]


def test_digests_and_odd_rows(spark):
    phrase = "one two three four five six seven eight nine"
    rows = [(1, f"start {' '.join([phrase] * 3)} one\n end"), (2, None), (3, ""), (4, " \t "), (5, "a\x0bé " * 12), (5, "a\x0bé " * 12)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, runs int")
    found = periodic_runs(docs)
    texts = {r.doc_id: r.collapsed for r in found.collect()}
    assert texts == {1: f"start {phrase} end", 2: "", 3: "", 4: "", 5: "a é"}
    got = {r.doc_id: r for r in run_digests(found).collect()}
    first = got[1]
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (1, 1, 28, 9, 3111)
    assert first.runs_sha256 == hashlib.sha256(b"1,28,9\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(texts[1].encode()).hexdigest()
    assert got[2].n_runs == 0 and got[2].start is None and got[2].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs(docs.limit(0)).collect() == []
