"""Rearranged texts against slicing a list of lines, and the exact way back."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from itinera.llm import fill_in_middle as fim


def plain_version(doc_id, text):
    """The same rearrangement with a list of lines."""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text or ""
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_texts_equal_slices_and_restore(spark):
    rng = random.Random(5)
    texts = [None, "", "\n", "\n\n", "one line", "ends\n", "has <S> inside", "a<", "é中😀\n😀\n", "x\ny" * 30_000, "a\r\nb\x0bc d\n"]
    texts += ["".join(rng.choices(["\n", "word", "<", "P>", "<S", "😀", " "], k=rng.randint(0, 200))) for _ in range(300)]
    rows = [(None if i == 20 else i % 250, t, "old", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, output int")
    got = fim.fill_in_middle(docs).withColumn("restored", fim.restore(F.col("output"), F.col("form"))).collect()
    assert [(r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got] == [plain_version(r[0], r[1]) for r in rows]
    assert [r.restored for r in got] == [t or "" for t in texts]
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fim.rearranged_digests(docs.limit(0)).count() == 0


def test_shares_of_forms(spark):
    """A quarter of the texts is rearranged, always with the suffix first."""
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = {r.form: r["count"] for r in fim.fill_in_middle(docs, percent=25, suffix_first=100).groupBy("form").count().collect()}
    assert set(forms) == {"plain", "spm"} and 850 < forms["spm"] < 1150


def test_positions_equal_sums():
    rng = np.random.default_rng(3)
    for n in [0, 1, 7, 8, 9, 64, 65, 513, 5000]:
        widths = rng.integers(0, 90, n)
        units = fim.SkipList(widths)
        for rank in {0, n // 3, n // 2, max(0, n - 1), n}:
            assert units.position(rank) == widths[:rank].sum()
