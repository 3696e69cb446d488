"""Licence notices in text, by a trained paragraph classifier.

Notices are wrapped over several lines, or stand next to others in one long
line, so they are looked for in the words of the whole text. Telling words and
word pairs of a template place it in the text, and the words there form a window
of their own. A logistic regression over a window's words and pairs names a
licence family or ``unknown``, and the window counts if it names the template's
family and covers enough of the template.
"""

from __future__ import annotations

import math
import random
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "unknown"
#: Customary notices of each family, as projects put them into their files.
TEMPLATES = {
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "apache": ["Licensed under the Apache License, Version 2.0.", "You may obtain a copy of the License at apache.org/licenses"],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ],
    "agpl": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ],
    "bsd": [
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 License."],
    "public-domain": ["This is free and unencumbered software released into the public domain.", "Released under CC0 1.0 Universal."],
    "proprietary": ["All rights reserved."],
}
#: Ordinary sentences that share words with notices.
NOT_NOTICES = [
    "The driver has a license and the public road is free.", "He was licensed to use the source of the water.",
    "Version 3 of the program was released in general terms.", "Under the terms of the work, all rights are equal.",
    "Permission to copy the library book is granted at the desk.", "The creative common room is reserved for any person.",
]
#: Least probability of the family, and least share of a template's words and pairs.
MIN_PROBABILITY = 0.8
MIN_COVERAGE = 0.6
#: Bound on the paragraphs of the corpus that are learned as ``unknown``.
SAMPLE_PARAGRAPHS = 2000
#: Words around a template's place, as many as in training. A window is scored with and without them.
MARGIN = 12
#: Words that tell little about where a template is.
COMMON = frozenset("a and any are at by c can copy for free in is it may modify of or program software terms the this to under use version with you".split())
_SPLIT = r"[^a-z0-9]+"


def _words(paragraph: str) -> list[str]:
    return [w for w in re.split(_SPLIT, paragraph.lower()) if w]


def _terms(paragraph: str) -> set[str]:
    words = _words(paragraph)
    return {*words, *map(" ".join, zip(words, words[1:], strict=False))}


def _anchors(notice: str) -> list[tuple[str, int]]:
    """The notice's most telling terms and their places in it.

    There is one more than a window may lack, so each window that covers enough of
    the notice has one of them.
    """
    words, terms = _words(notice), _terms(notice)
    telling = sorted(terms, key=lambda t: (-sum(len(w) for w in t.split() if w not in COMMON), t))
    chosen = set(telling[: len(terms) - math.ceil(MIN_COVERAGE * len(terms) - 1e-9) + 1])
    places = [*enumerate(words), *enumerate(map(" ".join, zip(words, words[1:], strict=False)))]
    return [(term, at) for at, term in places if term in chosen]


def _term_column(words: Column) -> Column:
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: p.isNotNull())))


@dataclass
class Classifier:
    classes: list[str]
    bias: np.ndarray
    weights: dict[str, np.ndarray]


def _labelled(background: list[str], seed: int = 3) -> list[tuple[str, str]]:
    """Notices with words around them or missing, and background paragraphs."""
    rng = random.Random(seed)
    filler = [w for p in background[:200] for w in p.split()] or ["copyright", "2024", "file", "notes", "text"]
    rows = [(p, UNKNOWN) for p in background + NOT_NOTICES * 20]
    for family, notices in TEMPLATES.items():
        for notice in notices:
            for _ in range(40):
                words = [w for w in notice.split() if rng.random() > 0.07]
                before, after = (rng.choices(filler, k=rng.randint(0, 12)) for _ in range(2))
                rows.append((" ".join([*before, *words, *after]), family))
    return rows


def train(docs: DataFrame, sample: int = SAMPLE_PARAGRAPHS, rounds: int = 300, penalty: float = 2e-4) -> Classifier:
    """Fit the regression by proximal gradient steps, which set small weights to zero.

    ``unknown`` is learned from a bounded sample of the corpus: the paragraphs with
    the smallest hashes (2000 characters of each at most), without those that hold
    a template's words. Scoring always reads whole paragraphs.
    """
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).where("trim(line) <> ''")
    hashed = lines.withColumn("h", F.xxhash64("line"))
    # First the hashes alone, then the lines they belong to.
    last = hashed.select("h").distinct().orderBy("h").limit(sample).agg(F.max("h")).first()[0]
    chosen = hashed.where(F.col("h") <= F.lit(last)) if last is not None else hashed.limit(0)
    drawn = [r.line for r in chosen.groupBy("h").agg(F.first(F.substring("line", 1, 2000)).alias("line")).orderBy("h").collect()]
    known = [_terms(n) for notices in TEMPLATES.values() for n in notices]
    background = [p for p in drawn if all(len(_terms(p) & t) < 0.5 * len(t) for t in known)]
    rows = _labelled(background)
    classes = [UNKNOWN, *TEMPLATES]
    index = {t: i for i, t in enumerate(sorted(set().union(*known, *map(_terms, NOT_NOTICES))))}
    x = np.zeros((len(rows), len(index)), np.float32)
    for i, (paragraph, _) in enumerate(rows):
        x[i, [index[t] for t in _terms(paragraph) if t in index]] = 1
    y = np.eye(len(classes), dtype=np.float32)[[classes.index(label) for _, label in rows]]
    w, b = np.zeros((len(index), len(classes)), np.float32), np.zeros(len(classes), np.float32)
    step = 2.0
    for _ in range(rounds):
        z = x @ w + b
        p = np.exp(z - z.max(axis=1, keepdims=True))
        error = (y - p / p.sum(axis=1, keepdims=True)) / len(rows)
        w += step * x.T @ error
        b += step * error.sum(axis=0)
        w = np.sign(w) * np.maximum(np.abs(w) - step * penalty, 0)
    # Calibrate: at its bias alone, a paragraph without any weighted word is unknown.
    b[0] = max(b[0], b[1:].max() + math.log(len(classes) / (1 - MIN_PROBABILITY)))
    return Classifier(classes, b, {t: w[i] for t, i in index.items() if w[i].any()})


def _placed_templates(docs: DataFrame) -> DataFrame:
    """Windows that cover enough of a template: doc_id, row, notice, start, size, paragraph, terms, coverage."""
    notices = [(f, n) for f, ns in TEMPLATES.items() for n in ns]
    table = docs.sparkSession.createDataFrame(
        [(term, k, f, at, len(_words(n)), sorted(_terms(n))) for k, (f, n) in enumerate(notices) for term, at in _anchors(n)],
        "term string, notice int, family string, at int, size int, own array<string>",
    )
    telling = sorted({term for _, n in notices for term, _ in _anchors(n)})
    reach = max(len(_words(n)) for _, n in notices) + MARGIN
    by_line = F.transform(F.split("text", "\n"), lambda p: F.filter(F.split(F.lower(p), _SPLIT), lambda w: w != ""))
    lines = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), by_line.alias("lines"))
    words = lines.select(
        "doc_id", "row", F.flatten("lines").alias("words"),
        F.flatten(F.transform("lines", lambda p, i: F.array_repeat(i, F.size(p)))).alias("paragraphs"),
    )
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    places = lambda terms: F.filter(F.transform(terms, lambda t, i: F.when(t.isin(telling), F.struct(i.alias("i"), t.alias("term")))), lambda h: h.isNotNull())
    # Each place takes the words around it along, so that long texts are not copied for every place.
    near = F.transform(F.concat(places(F.col("words")), places(pairs)), lambda h: F.struct(
        h.term.alias("term"), h.i.alias("i"), F.greatest(h.i - reach, F.lit(0)).alias("first"),
        F.slice("words", F.greatest(h.i - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("words"),
        F.slice("paragraphs", F.greatest(h.i - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("paragraphs"),
    ))
    # A few hundred terms at most, as many as the templates have.
    placed = words.select("doc_id", "row", F.explode(near).alias("near")).select("doc_id", "row", "near.*").join(F.broadcast(table), "term")
    placed = placed.withColumn("start", F.col("i") - F.col("at")).withColumn("margin", F.explode(F.array(F.lit(0), F.lit(MARGIN))))
    begin = F.greatest(F.col("start") - F.col("margin") - F.col("first"), F.lit(0))
    end = F.col("start") + F.col("size") + F.col("margin") - F.col("first")
    windows = placed.select(
        "doc_id", "row", "notice", "family", "start", "size", "margin", "own",
        F.get("paragraphs", F.greatest(F.col("start") - F.col("first"), F.lit(0))).alias("paragraph"),
        _term_column(F.slice("words", begin + 1, end - begin)).alias("terms"),
    )
    covered = windows.withColumn("coverage", F.size(F.array_intersect("terms", "own")) / F.size("own"))
    return covered.where(F.col("coverage") >= MIN_COVERAGE).drop("own").dropDuplicates(["doc_id", "row", "notice", "start", "margin"])


def find_notices(docs: DataFrame, model: Classifier) -> DataFrame:
    """One row per licence notice: doc_id, row, paragraph (the line it starts in, from 0), family, probability, coverage.

    Overlapping windows of one family are one notice. Null and empty texts have
    none; each repeated row has its own.
    """
    weights = docs.sparkSession.createDataFrame([(t, w.tolist()) for t, w in model.weights.items()], "term string, weights array<double>")
    window = ["doc_id", "row", "notice", "family", "start", "size", "margin", "paragraph", "coverage"]
    words = _placed_templates(docs).select(*window, F.explode("terms").alias("term"))
    scored = words.join(F.broadcast(weights), "term").groupBy(*window).agg(*[F.sum(F.col("weights")[i]).alias(f"w{i}") for i in range(len(model.classes))])
    odds = [F.exp(F.col(f"w{i}") + F.lit(float(b))) for i, b in enumerate(model.bias)]
    own = F.element_at(F.array(*odds), F.array_position(F.array(*map(F.lit, model.classes)), F.col("family")).cast("int"))
    named = scored.withColumn("probability", own / sum(odds[1:], odds[0])).where(F.col("probability") >= MIN_PROBABILITY)
    in_order = Window.partitionBy("doc_id", "row", "family").orderBy("start", "size", "notice", "margin")
    reached = F.max(F.col("start") + F.col("size")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = named.withColumn("begins", F.when(F.col("start") < reached, 0).otherwise(1))
    return begins.withColumn("number", F.sum("begins").over(in_order)).groupBy("doc_id", "row", "family", "number").agg(
        F.min("paragraph").alias("paragraph"), F.max("probability").alias("probability"), F.max("coverage").alias("coverage")
    ).select("doc_id", "row", "paragraph", "family", "probability", "coverage")


def document_licenses(docs: DataFrame) -> DataFrame:
    """Every document with its number of licence notices and their families in order."""
    docs = docs.select("doc_id", "text")
    found = find_notices(docs, train(docs)).groupBy("doc_id").agg(
        F.count("*").alias("n_notices"), F.array_join(F.array_sort(F.collect_set("family")), ",").alias("families"),
        F.min("probability").alias("least_probability"),
    )
    return docs.select("doc_id").join(found, "doc_id", "left").fillna({"n_notices": 0, "families": ""})
