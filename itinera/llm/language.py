"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A run of three letters is the
product of its letters' vectors, each rotated by its place in the run. The sum
of a text's runs is the text's vector, and the sum over a language's texts is
the language's prototype. A text gets the language whose prototype has the
largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm.words import text_blocks

DIMENSIONS = 4096
UNDETERMINED = "und"
#: Texts counted in one go: a text's number and three letters share one 64-bit integer.
MOST_TEXTS = 2000
_CODE_BITS = 21
_MASK = (1 << _CODE_BITS) - 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=20_000)
def _letter_vector(code: int) -> np.ndarray:
    bits = np.random.default_rng([20240301, code]).integers(0, 2, DIMENSIONS, dtype=np.int8)
    return bits * np.int8(2) - np.int8(1)


def gram_vectors(grams: np.ndarray) -> np.ndarray:
    """The vectors of three-letter runs, given as packed code points."""
    out = np.ones((len(grams), DIMENSIONS), np.int8)
    for place in range(3):
        codes, which = np.unique((grams >> (place * _CODE_BITS)) & _MASK, return_inverse=True)
        vectors = np.stack([np.roll(_letter_vector(int(c)), place) for c in codes])
        out *= vectors[which]
    return out


def count_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct three-letter runs of each text: text number, packed run and count.

    Letters are lower-cased and everything between words counts as one space, so
    runs also show how words begin and end. A text without letters has no runs.
    """
    joined = "".join(f" {(t or '').lower()} " for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    first = np.concatenate([[0], np.cumsum([len((t or "").lower()) + 2 for t in texts])])
    keep[first[:-1]] = True
    # Letters by their number in this block's alphabet, everything else as 0.
    used = np.zeros(0x110000, bool)
    used[codes[letter]] = True
    alphabet = np.concatenate([[32], np.flatnonzero(used)])
    number = np.zeros(0x110000, np.int64)
    number[alphabet[1:]] = np.arange(1, len(alphabet))
    numbers, size = number[codes[keep]], len(alphabet)
    ends = np.concatenate([[0], np.cumsum(keep, dtype=np.int64)])[first]
    owner = np.repeat(np.arange(len(texts)), np.diff(ends))
    runs = ((owner[:-2] * size + numbers[:-2]) * size + numbers[1:-1]) * size + numbers[2:]
    runs = np.sort(runs[(numbers[1:-1] > 0) & (owner[:-2] == owner[2:])])
    at = np.flatnonzero(np.diff(runs, prepend=-1))
    counts, runs = np.diff(at, append=len(runs)), runs[at]
    packed = np.zeros(len(runs), np.int64)
    for place in (2, 1, 0):
        packed |= alphabet[runs % size] << place * _CODE_BITS
        runs = runs // size
    return runs, packed, counts


def _dense(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ordered = np.sort(packed)
    grams = ordered[np.flatnonzero(np.diff(ordered, prepend=-1))]
    return grams, np.searchsorted(grams, packed)


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Prototypes of each value of ``lang`` from all rows with a ``lang`` and a ``text``.

    Tasks send one vector per language, which Spark adds up by position; the
    driver gets ``DIMENSIONS`` numbers per language. No rows: no prototypes.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for block in text_blocks(batch, rows=MOST_TEXTS):
                langs = np.array(block.column("lang").to_pylist())
                owner, grams, counts = count_grams(block.column("text").to_pylist())
                norms = np.sqrt(np.bincount(owner, counts.astype(float) ** 2, len(langs)))
                weights = counts / norms[owner]
                for lang in np.unique(langs):
                    own = langs[owner] == lang
                    distinct, which = _dense(grams[own])
                    total = np.bincount(which, weights[own], len(distinct)).astype(np.float32)
                    for k in range(0, len(distinct), 4096):
                        part = total[k : k + 4096] @ gram_vectors(distinct[k : k + 4096]).astype(np.float32)
                        sums[lang] = sums.get(lang, np.zeros(DIMENSIONS)) + part
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "bundle": [v.tolist() for v in sums.values()]})

    rows = (
        labelled.where("lang is not null and text is not null")
        .select("lang", "text")
        .mapInArrow(bundle, "lang string, bundle array<double>")
        .select("lang", F.posexplode("bundle").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    prototypes: dict[str, np.ndarray] = {}
    for lang, place, value in rows:
        prototypes.setdefault(lang, np.zeros(DIMENSIONS))[place] = value
    return {k: v / np.linalg.norm(v) for k, v in sorted(prototypes.items()) if v.any()}


class _Scorer:
    """Cosines with the prototypes; dot products of runs already met are kept."""

    LIMIT = 2_000_000

    def __init__(self, prototypes: np.ndarray):
        self.prototypes = prototypes.T.astype(np.float32)
        self.forget()

    def forget(self) -> None:
        self.grams = np.zeros(0, np.int64)
        self.dots = np.zeros((0, self.prototypes.shape[1]), np.float32)

    def dots_of(self, grams: np.ndarray) -> np.ndarray:
        distinct, which = _dense(grams)
        new = distinct[~np.isin(distinct, self.grams, assume_unique=True)]
        if len(new):
            if len(self.grams) > self.LIMIT:
                self.forget()
                new = distinct
            parts = [gram_vectors(new[k : k + 4096]).astype(np.float32) @ self.prototypes for k in range(0, len(new), 4096)]
            grams = np.concatenate([self.grams, new])
            order = np.argsort(grams)
            self.grams, self.dots = grams[order], np.concatenate([self.dots, *parts])[order]
        return self.dots[np.searchsorted(self.grams, distinct)][which]

    def cosines(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cosines by text and language, and whether the text has any letter.

        The length of a text's vector is taken as its expected one: vectors of
        different runs are all but orthogonal in so many dimensions.
        """
        owner, grams, counts = count_grams(texts)
        norms = np.sqrt(np.bincount(owner, counts.astype(float) ** 2, len(texts)) * DIMENSIONS)
        dots = self.dots_of(grams) * counts[:, None]
        sums = np.stack([np.bincount(owner, column, len(texts)) for column in dots.T], axis=1)
        return sums / np.maximum(norms, 1e-9)[:, None], norms > 0


def predict(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the cosine, 0 to 1), judged by ``text`` alone.

    ``und`` and 0 if the text is null or has no letter, or nothing was learned.
    Ties go to the language that comes first in order. Columns of these names
    are replaced.
    """
    names = list(prototypes)
    if not names:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    matrix = np.stack([prototypes[n] for n in names])

    @F.arrow_udf("lang string, score double")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(matrix)
        for batch in batches:
            langs, scores = [], []
            for block in text_blocks(pa.RecordBatch.from_arrays([batch], ["text"]), rows=MOST_TEXTS):
                cosines, found = scorer.cosines(block.column(0).to_pylist())
                best = cosines.argmax(axis=1)
                langs += [names[b] if ok else UNDETERMINED for b, ok in zip(best, found, strict=True)]
                scores.append(np.where(found, np.clip(cosines.max(axis=1), 0, 1), 0))
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)]))], ["lang", "score"]
            )

    judged = docs.drop("lang_pred", "score").withColumn("judged_language", judge("text"))
    return judged.withColumns(
        {"lang_pred": F.col("judged_language.lang"), "score": F.col("judged_language.score")}
    ).drop("judged_language")


def held_out() -> F.Column:
    """A fixed quarter of the documents, never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the documents that are not held out, and judge all of them."""
    prototypes = learn_prototypes(docs.where(~held_out()))
    judged = predict(docs.select("doc_id", "text"), prototypes)
    return judged.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
