"""SimHash near-duplicates against plain counting and a comparison of all pairs."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from itinera.llm import simhash


def plain_fingerprint(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_labels(prints):
    """The smallest position linked with each position, by comparing all pairs."""
    label = list(range(len(prints)))
    for i, x in enumerate(prints):
        for j in range(i):
            if label[i] != label[j] and (x ^ prints[j]).bit_count() <= 2:
                low, high = sorted((label[i], label[j]))
                label = [low if v == high else v for v in label]
    return label


def flipped(rng, value, most):
    for b in rng.sample(range(64), rng.randint(0, most)):
        value ^= 1 << b
    return value


def test_bit_planes_find_all_close_pairs():
    """Groups of one value to several blocks of 64, at every radius up to 5."""
    rng = random.Random(2)
    for radius in [1, 2, 3, 5]:
        groups = []
        for size in [1, 2, 63, 64, 65, 200, 3]:
            base = rng.getrandbits(64)
            groups.append([flipped(rng, base, 5) for _ in range(size)])
        flat, want, at = [v for g in groups for v in g], set(), 0
        for g in groups:
            want |= {(at + i, at + j) for j in range(len(g)) for i in range(j) if (g[i] ^ g[j]).bit_count() <= radius}
            at += len(g)
        a, b = simhash.close_pairs(np.array(flat, np.uint64), np.array([len(g) for g in groups]), radius)
        assert set(zip(a.tolist(), b.tolist(), strict=True)) == want


def test_fingerprints_equal_all_pairs(spark):
    """Families of random fingerprints, chained through small steps."""
    rng = random.Random(9)
    prints = {0, 2**64 - 1, 1 << 63, 3}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            value = flipped(rng, value, 3)
            prints.add(value)
    prints = sorted(prints)
    rows = [(int(v),) for v in np.array(prints, np.uint64).view(np.int64)]
    links = simhash.link_fingerprints(spark.createDataFrame(rows, "print long")).collect()
    place = {r[0]: i for i, r in enumerate(rows)}
    got = simhash.connect(len(rows), np.array([place[r.a] for r in links]), np.array([place[r.b] for r in links]))
    assert got.tolist() == plain_labels(prints)


def test_components_of_texts(spark):
    """Edited copies, odd texts, a repeated id with two texts, and a clashing column."""
    rng = random.Random(4)
    base = [f"w{rng.randint(0, 9999)}" for _ in range(400)]
    texts = [None, "", " \n\t", "one", "ONE", "Two words", "É b c", "é b c", "a b c"]
    for _ in range(80):
        edited = list(base)
        for _ in range(rng.randint(0, 4)):
            edited[rng.randrange(400)] = f"new{rng.randint(0, 40)}"
        texts.append(" ".join(edited))
    ids = rng.sample(range(1000), len(texts) - 1)
    ids.append(ids[0])
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, print string")
    prints = [plain_fingerprint(t) for t in texts]
    labels = plain_labels(prints)
    least = {c: min(i for i, v in zip(ids, labels, strict=True) if v == c) for c in labels}
    got = sorted(map(tuple, simhash.near_copies(docs).collect()))
    assert got == sorted((i, f"{p:016x}", least[c]) for i, p, c in zip(ids, prints, labels, strict=True))
    assert simhash.near_copies(docs.limit(0)).count() == 0
    unnamed = docs.where("text is null").withColumn("doc_id", F.lit(None).cast("long"))
    assert [tuple(r) for r in simhash.near_copies(unnamed).collect()] == [(None, "0" * 16, None)]
