"""Removed passages against a plain comparison of all windows."""

import hashlib
import random
import re

import numpy as np

from itinera.llm import repeated_passages


def plain_removal(texts):
    first, words = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    runs = {i: [tuple(w[k : k + 13]) for k in range(len(w) - 12)] for i, w in words.items()}
    for i in sorted(texts):
        for run in runs[i]:
            first.setdefault(run, i)
    kept = {}
    for i, w in words.items():
        gone = {k + n for k, run in enumerate(runs[i]) if first[run] < i for n in range(13)}
        kept[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return kept


def test_index_finds_every_place():
    text = np.append(np.random.default_rng(2).integers(1, 4, 600), 0)
    index = repeated_passages.FMIndex(text)
    for n in (1, 3, 13):
        patterns = np.lib.stride_tricks.sliding_window_view(text[:-1], n)[:200]
        for pattern, low, high in zip(patterns, *index.search(patterns), strict=True):
            places = {i for i in range(601 - n) if (text[i : i + n] == pattern).all()}
            assert places <= set(index.suffixes[low:high].tolist()) and high - low == len(places)


def test_removal_equals_plain_comparison(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rng = random.Random(6)
    shared = [" ".join(f"s{rng.randint(0, 99)}" for _ in range(n)) for n in (12, 13, 14, 60)]
    for i in range(10_000, 10_060):
        texts[i] = "\n".join([f"x{i} y", rng.choice(shared), "é \x0b\t", rng.choice(shared), "it " * rng.choice([1, 12, 30])])
    texts |= {i: texts[i % 7 + 10_000] for i in range(15_000, 15_030)}
    texts |= {20_000: None, 20_001: "", 20_002: "a b", 20_003: "A b", 20_004: "A b"}
    table = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, kept string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.remove_repeated_passages(table).collect()}
    assert got == plain_removal(texts)
    assert repeated_passages.passage_digests(table.limit(0)).count() == 0


def test_segments_of_a_common_anchor_are_spread_over_shards(spark, monkeypatch):
    rng = random.Random(8)
    words = lambda n: " ".join(f"w{rng.randint(0, 9999)}" for _ in range(n))
    phrase, passage = "all about this one phrase", words(9)
    texts = {i: f"{words(20)} {phrase} {passage if i % 5 == 0 else words(9)} {words(20)}" for i in range(300)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    monkeypatch.setattr(repeated_passages, "COMMON_ANCHOR", 20)
    monkeypatch.setattr(repeated_passages, "SHARD_CHARS", 5000)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.remove_repeated_passages(table).collect()}
    assert got == plain_removal(texts) and sum(n for _, n, _ in got.values()) > 0
    segments = repeated_passages._repeated_segments(table).collect()
    common = [s for s in segments if s.anchor >= repeated_passages.COMMON_BIT]
    assert common and all(len(s.words) == 4 * repeated_passages.WINDOW for s in common)


def test_different_texts_under_one_id(spark):
    """Each text is a document of its own, and exact repeats of a row change nothing."""
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(1, f"a {passage}"), (2, f"{passage} b " + "x " * 40), (2, f"c d {passage}"), (2, "short"), (2, None), (2, "short"), (3, passage), (None, passage)]
    order = sorted({r for r in rows if r[0]}, key=lambda r: (r[0], hashlib.sha256((r[1] or "").encode()).hexdigest()))
    plain = plain_removal({i: text for i, (_, text) in enumerate(order)})
    want = [(doc_id, text, *(plain[order.index((doc_id, text))] if doc_id else (20, 0, passage))) for doc_id, text in rows]
    table = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, digest int")
    got = repeated_passages.remove_repeated_passages(table).drop("digest").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
