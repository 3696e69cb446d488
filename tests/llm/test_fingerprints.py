"""Fingerprints: their likeness against generalised Jaccard similarity."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from itinera.llm import fingerprints


def jaccard(a, b):
    a, b = (Counter(re.findall(r"[^\x20\x09-\x0D]+", t)) for t in (a, b))
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_likeness_follows_weighted_jaccard(spark):
    """Texts of different sizes and edits, with words of very unequal counts."""
    rng, rows = random.Random(12), []
    for key in range(300):
        words = [f"w{key}-{int(rng.paretovariate(0.6))}" for _ in range(rng.choice([3, 40, 400]))]
        changed = [w if rng.random() < rng.choice([0.5, 0.9, 1.0]) else f"new{key}-{rng.randint(0, 99)}" for w in words] + words[: rng.randint(0, 30)]
        rows.append((key, " ".join(words), "\t".join(rng.sample(changed, len(changed)))))
    prints = fingerprints.fingerprint_texts(spark.createDataFrame(rows, "key long, a string, b string"), "key", ["a", "b"])
    a, b = (fingerprints.as_text(F.col(c)) for c in "ab")
    got = {r.key: r.near for r in prints.select("key", fingerprints.likeness(a, b).alias("near")).collect()}
    errors = [got[key] - jaccard(a, b) for key, a, b in rows]
    assert abs(sum(errors) / len(errors)) < 0.01
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.045


def test_equal_bags_and_odd_texts(spark):
    """Order and white space don't matter; long, empty and null texts have a result, and a clashing column stays out."""
    rows = [(1, "a b b", "b\na  b", 0), (2, None, "x", 0), (3, " ", "", 0), (4, "x y " * 100_000, "y x " * 100_000, 0), (None, "x", "x", 0)]
    docs = spark.createDataFrame(rows, "key long, a string, b string, word int")
    got = {r.key: (r.a, r.b) for r in fingerprints.fingerprint_texts(docs, "key", ["a", "b"], samples=20).collect()}
    assert set(got) == {1, 2, 4, None} and got[2][0] is None
    assert all(got[k][0] == got[k][1] and len(got[k][0]) == 40 for k in (1, 4, None))
    assert got[2][1] == got[None][1]
    empty = spark.range(1).select(F.lit("").alias("a"), F.lit("x").alias("b")).select(fingerprints.likeness(F.col("a"), F.col("a")), fingerprints.likeness(F.col("a"), F.col("b")))
    assert tuple(empty.first()) == (pytest.approx(1.0), 0.0)
    assert fingerprints.fingerprint_texts(docs.limit(0), "key", ["a", "b"]).count() == 0
