"""Near-duplicate components against a comparison of all pairs."""

import random
import re

import pytest

from itinera.llm import near_duplicates


def plain_components(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)) for i, t in texts.items()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in words.items()}
    label, ids = {i: i for i in texts}, sorted(texts)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            shared = len(sets[a] & sets[b])
            if label[a] != label[b] and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if v == high else v for i, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in texts}


@pytest.mark.parametrize("block", [800, 12])
def test_components_equal_all_pairs(spark, monkeypatch, block):
    """A family of edited copies around the threshold, exact copies, short and empty texts."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block)
    rng = random.Random(8)
    base = [f"w{rng.randint(0, 9999)}" for _ in range(90)]
    texts = [None, "", " \n", "one", "ONE", "two words", "a b c d e", "A b c d  e", "É b", "é b"]
    for _ in range(120):
        edited = list(base)
        for _ in range(rng.randint(0, 6)):
            edited[rng.randrange(90)] = f"new{rng.randint(0, 40)}"
        texts += [" ".join(edited)] * rng.choice([1, 1, 3])
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, kept int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == plain_components(dict(zip(ids, texts, strict=True)))
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
