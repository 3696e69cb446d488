"""Secrets in text: fixed patterns, and random strings told apart by character Markov models.

Two models of character pairs are trained from labelled samples, one on random
strings and one on ordinary identifiers and words. A token whose log-likelihood
ratio per character is above ``THRESHOLD`` is reported as ``random``.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.llm.spans import Cover, Span, add_spans, span_digests

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
#: Shortest token that the models judge; shorter ones carry too little evidence.
MIN_CHARS = 16
#: Log-likelihood ratio per character (natural logarithm) from which a token counts as random.
THRESHOLD = 1.0
#: Bound on the labelled documents from which ordinary words are learned.
SAMPLE_DOCS = 1000

_ASSIGN = re.compile(
    r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_CHARS},}}")


def match_patterns(text: str) -> list[Span]:
    """Assigned secrets (6 characters and up), access keys (20) and hex strings (24)."""
    found = []
    if "=" in text or ":" in text:
        found = [("assign", *m.span(), True) for m in _ASSIGN.finditer(text) if len(m.group(1)) >= 6]
    found += [("access", *m.span(), True) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), True) for m in _HEX.finditer(text)]
    return found


def _shape(char: str) -> str:
    """Characters as the models see them: digits are alike, letters keep their case."""
    return "0" if char.isdigit() else char


class CharacterModel:
    """Log-probabilities of each character after the one before it."""

    def __init__(self, samples: list[str]):
        pairs, firsts = Counter(), Counter()
        for sample in samples:
            chars = "".join(map(_shape, f"^{sample}"))
            pairs.update(map("".join, zip(chars, chars[1:], strict=False)))
            firsts.update(chars[:-1])
        self.pairs = {p: math.log((n + 0.1) / (firsts[p[0]] + 6.4)) for p, n in pairs.items()}
        self.rest = {c: math.log(0.1 / (n + 6.4)) for c, n in firsts.items()}

    def score(self, chars: str) -> float:
        return sum(self.pairs.get(chars[i : i + 2]) or self.rest.get(chars[i], -4.2) for i in range(len(chars) - 1))


ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}


def labelled_samples(n: int = 4000, seed: int = 17) -> dict[str, list[str]]:
    """Random strings by alphabet and ordinary identifiers, all made up for training."""
    rng = random.Random(seed)
    parts = "get set user name value count index total file path read write data table order customer time stamp config session request handler string number list item update default version response error message".split()
    joiners = ["_".join, "-".join, "/".join, lambda p: p[0] + "".join(w.title() for w in p[1:]), lambda p: "_".join(p).upper()]
    samples = {k: ["".join(rng.choices(chars, k=rng.randint(16, 44))) for _ in range(n)] for k, chars in ALPHABETS.items()}
    samples["ordinary"] = [
        rng.choice(joiners)(rng.choices(parts, k=rng.randint(2, 5))) + rng.choice(["", "", "", "2", "10", "2024"]) for _ in range(n)
    ]
    return samples


class RandomStringModel:
    """Log-likelihood ratio of a random string, of the likeliest alphabet, against an ordinary one."""

    def __init__(self, samples: dict[str, list[str]]):
        self.ordinary = CharacterModel(samples["ordinary"])
        self.drawn = [CharacterModel(v) for k, v in samples.items() if k != "ordinary"]

    def score(self, token: str) -> float:
        """The ratio's natural logarithm per character."""
        chars = "".join(map(_shape, f"^{token}"))
        return (max(m.score(chars) for m in self.drawn) - self.ordinary.score(chars)) / len(token)


def ordinary_words(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_words: int = 20_000) -> list[str]:
    """Words of a bounded sample of documents without pattern matches, labelled ordinary.

    Documents and words with the smallest hashes are taken, so every run learns the same.
    """
    clean = docs.where("text is not null and not text rlike '[0-9a-f]{24}|AKIA[A-Z0-9]{16}|[=+/]'")
    hashed = clean.select("text", F.xxhash64("text").alias("h"))
    last = hashed.select("h").distinct().orderBy("h").limit(sample_docs).agg(F.max("h")).first()[0]
    sample = hashed.where(F.col("h") <= F.lit(last)) if last is not None else hashed.limit(0)
    words = sample.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z0-9_-]{4,32}"), F.lit(0))).alias("word"))
    return [r.word for r in words.distinct().orderBy(F.xxhash64("word"), "word").limit(sample_words).collect()]


def train(docs: DataFrame) -> RandomStringModel:
    """Fit the models: made-up samples, and the corpus's own words as more ordinary ones."""
    samples = labelled_samples()
    samples["ordinary"] += ordinary_words(docs)
    return RandomStringModel(samples)


def find_spans(model: RandomStringModel, text: str) -> list[Span]:
    found = match_patterns(text)
    taken = Cover(found)
    for m in _TOKEN.finditer(text):
        if not taken.meets(*m.span()) and model.score(m.group()) > THRESHOLD:
            found.append(("random", *m.span(), False))
    return found


def find_secrets(docs: DataFrame, model: RandomStringModel) -> DataFrame:
    """Add ``spans`` with assigned secrets, access keys, hex strings and other random strings.

    A null or empty text has no spans; repeated rows each get their own.
    """
    return add_spans(docs, lambda text: find_spans(model, text), KINDS)


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """The text with each stretch covered by spans replaced by ``mask``; a null text stays null."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([_without(t.as_py(), s.as_py() or [], mask) for t, s in zip(texts, found, strict=True)], pa.string())

    return masked(text, spans)


def _without(text: str | None, spans: list[dict], mask: str) -> str | None:
    taken = Cover((s["kind"], s["start"], s["end"], s["base"]) for s in spans)
    if text is None or not taken.starts:
        return text
    kept = [text[a:b] for a, b in zip([0, *taken.ends], [*taken.starts, len(text)], strict=True)]
    return mask.join(kept)


def secret_digests(docs: DataFrame) -> DataFrame:
    """Counts, digest and listing of the secrets in each document."""
    return span_digests(find_secrets(docs.select("doc_id", "text"), train(docs)), PATTERN_KINDS)
