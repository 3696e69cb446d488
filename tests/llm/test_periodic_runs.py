"""Periodic runs against a comparison of every word with those at every distance."""

import random

import numpy as np
import pytest

from itinera.llm import periodic_runs


def plain_runs(words):
    """All maximal stretches by trying every period; the smallest period of a stretch counts."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(24, 3 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def sequences(seed):
    """Random words with nested, neighbouring and almost periodic stretches."""
    rng = random.Random(seed)
    words = []
    for _ in range(rng.randint(1, 6)):
        root = [rng.randint(0, rng.choice([1, 2, 50])) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 60]))]
        if rng.random() < 0.4:
            root = root * rng.randint(2, 9) + [rng.randint(0, 50) for _ in range(rng.randint(1, 5))]
        part = (root * rng.randint(1, 7))[: rng.randint(1, 500)]
        if rng.random() < 0.3:
            part[rng.randrange(len(part))] = 99
        words += part + [rng.randint(0, 60) for _ in range(rng.choice([0, 0, 1, 20]))]
    return words


@pytest.mark.parametrize("seed", range(12))
def test_runs_equal_trying_every_period(seed):
    for k in range(60):
        words = sequences(1000 * seed + k)
        assert [tuple(map(int, r)) for r in periodic_runs.find_runs(np.array(words, np.int64))] == plain_runs(words)


def test_digests_of_odd_rows(spark):
    """Null, empty and short texts, wide characters, a very long text and columns with clashing names."""
    cycle = " ".join(["é", "中", " x"] * 10)
    texts = [None, "", " \n ", "a", cycle, f"start {cycle}\tend", "x " * 200_000, cycle]
    docs = spark.createDataFrame([(i % 7, t, "kept", 5) for i, t in enumerate(texts)], "doc_id long, text string, runs string, best int")
    rows = periodic_runs.periodic_runs(docs).collect()
    assert [[tuple(r) for r in row.runs] for row in rows] == [[], [], [], [], [(0, 30, 3)], [(1, 30, 3)], [(0, 200_000, 1)], [(0, 30, 3)]]
    assert [r.collapsed for r in rows] == ["", "", "", "a", "é 中  x", "start é 中  x end", "x", "é 中  x"]
    digests = periodic_runs.run_digests(docs).collect()
    assert [(d.n_runs, d.start, d.length, d.period, d.exponent_milli) for d in digests[3:6]] == [(0, None, None, None, None), (1, 0, 30, 3, 10_000), (1, 1, 30, 3, 10_000)]
    assert all(d.runs_sha256 and d.collapsed_sha256 for d in digests)
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0


def test_strongest_run_of_several(spark):
    """Most periods win; equal ones go to the first."""
    text = " ".join(["a b c"] * 8 + ["-"] + ["d e"] * 12 + ["+"] + ["f g"] * 12)
    row = periodic_runs.run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 25, 24, 2, 12_000)
