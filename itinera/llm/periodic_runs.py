"""Periodic runs: stretches of a text in which a sequence of words repeats three times or more.

Periods below ``SMALL_PERIODS`` are found directly, by comparing each word with
the one a period later. Larger ones are found with string synchronising sets. At
each scale t (a power of two) positions are selected by hashes of the t words
that start there, so that equal surroundings of 2t words are selected alike. In
a run with a period q of 2t to 4t words, some selected position within the first
period has its equal q words later; such pairs propose a period and a place,
which is then extended to the whole run. Stretches with a period up to t / 3 are
left out of the selection. They are runs that smaller scales have already found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.llm.words import mix

#: A run has at least this many words and this many periods.
MIN_WORDS = 24
MIN_PERIODS = 3
#: Periods below this are found by direct comparison, larger ones from scale SMALL_PERIODS / 2 up.
SMALL_PERIODS = 8

RUNS_TYPE = "array<struct<start:long,length:long,period:long>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_SKIPPED = np.uint64(2**64 - 1)


def small_runs(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) for every period below ``SMALL_PERIODS``."""
    found = []
    for period in range(1, min(SMALL_PERIODS, len(words) // MIN_PERIODS + 1)):
        same = np.zeros(len(words) - period + 2, bool)
        same[1:-1] = words[period:] == words[:-period]
        starts, ends = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
        found.append(np.column_stack([starts, ends - starts + period, np.full(len(starts), period)]))
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    return runs[runs[:, 1] >= MIN_PERIODS * runs[:, 2]]


def name_windows(words: np.ndarray) -> list[np.ndarray]:
    """Per power of two, a number for the window that starts at each position; equal windows share it.

    Ends with the first size at which no window occurs twice.
    """
    names, size = [words.astype(np.int64)], 1
    while 2 * size <= len(words):
        shorter = names[-1]
        _, longer = np.unique(shorter[:-size] * len(words) + shorter[size:], return_inverse=True)
        names.append(longer)
        size *= 2
        if longer.max() == len(longer) - 1:
            break
    return names


def synchronising_set(names: np.ndarray, t: int, runs: np.ndarray) -> np.ndarray:
    """Selected positions at scale ``t``: the least hash among the t + 1 windows from there on is the first or last."""
    hashes = mix(names.astype(np.uint64) + np.uint64(t))
    for start, length, _ in runs[(runs[:, 2] <= t // 3) & (runs[:, 1] >= t)]:
        hashes[start : start + length - t + 1] = _SKIPPED
    least, width = hashes, 1
    while width < t:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    chosen = (hashes[: len(least)] == least) | (hashes[t:] == least)
    return np.flatnonzero(chosen & (least != _SKIPPED))


def equal_pairs(places: np.ndarray, contexts: np.ndarray, t: int) -> np.ndarray:
    """Rows (place, distance) of places with equal contexts that lie 2t to 4t words apart.

    Equal contexts are more than t / 3 words apart, so few lie between the two of a pair.
    """
    order = np.argsort(contexts, kind="stable")
    places, contexts = places[order], contexts[order]
    pairs, step = [np.zeros((0, 2), np.int64)], 1
    while step < len(places):
        distance = places[step:] - places[:-step]
        near = (contexts[step:] == contexts[:-step]) & (distance < 4 * t)
        if not near.any():
            break
        near &= distance >= 2 * t
        pairs.append(np.column_stack([places[:-step][near], distance[near]]))
        step += 1
    return np.concatenate(pairs)


def extend(names: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Rows (start, length, period): each pair's stretch, as far as words a period apart are equal."""
    first, period = pairs.T
    left, right = first.copy(), first.copy()
    for level in range(len(names) - 1, -1, -1):
        size, last = 1 << level, len(names[level]) - 1
        inside = right + period <= last
        right += size * (inside & (names[level][np.where(inside, right, 0)] == names[level][np.where(inside, right + period, 0)]))
        inside = left >= size
        before = np.where(inside, left - size, 0)
        inside &= before + period <= last
        left -= size * (inside & (names[level][before] == names[level][np.where(inside, before + period, 0)]))
    return np.unique(np.column_stack([left, right - left + period, period]), axis=0)


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs of a sequence of numbered words: rows (start, length, period) by start and period."""
    runs = small_runs(words)
    names = name_windows(words) if len(words) >= MIN_WORDS else []
    t = SMALL_PERIODS // 2
    # Without two equal windows of 2t words there is no larger period.
    while 2 * t < 1 << len(names) and len(names[context := t.bit_length()]) > names[context].max() + 1:
        places = synchronising_set(names[context - 1], t, runs)
        found = extend(names, equal_pairs(places, names[context][places], t))
        runs = np.concatenate([runs, found[found[:, 1] >= MIN_PERIODS * found[:, 2]]])
        t *= 2
    runs = runs[runs[:, 1] >= MIN_WORDS]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch that also has a smaller period counts with that one only.
    repeated = np.zeros(len(runs), bool)
    repeated[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~repeated]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _scan(text: str | None) -> tuple[np.ndarray, str]:
    """The runs of a text, and its words without the repetitions."""
    # Without an argument, bytes are split at ASCII white space only.
    words = (text or "").encode().split()
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
    if len(runs):
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return runs, b" ".join(words).decode()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` (start, length and period in words) and ``collapsed``, the text with each run cut to one period.

    Words are separated by ASCII white space; ``collapsed`` joins them by single
    spaces. A null or empty text has no runs and collapses to an empty one. Rows
    are judged one by one, repeated ones too; columns of these names are replaced.
    """

    @F.arrow_udf(f"struct<runs:{RUNS_TYPE},collapsed:string>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            runs, collapsed = [np.zeros((0, 3), np.int64)], []
            for text in texts:
                found, short = _scan(text.as_py())
                runs.append(found)
                collapsed.append(short)
            offsets = pa.array(np.cumsum([len(r) for r in runs]), pa.int32())
            rows = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(runs).T], fields=list(_RUN))
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, rows), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    found = docs.select("*", scan("text").alias("__scan")).withColumns({"runs": F.col("__scan.runs"), "collapsed": F.col("__scan.collapsed")})
    return found.drop("__scan")


def _strongest(runs: Column) -> Column:
    """The run with most periods; the first of equal ones. Compared without rounding."""
    return F.aggregate(
        F.slice(runs, 2, F.greatest(F.size(runs) - 1, F.lit(0))),
        F.get(runs, F.lit(0)),
        lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the one with most periods, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs.select("doc_id", "text")).withColumn("best", _strongest(F.col("runs")))
    listing = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", listing), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
