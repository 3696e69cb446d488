"""Benchmark passages in documents, found by greedy string tiling.

A document and a benchmark item that share a run of ``SEED_WORDS`` words are
compared by tiling: the longest common run of words that is still free on both
sides is marked, again and again, until only short runs are left. The share of
the item's words under tiles is its coverage, whatever the order of the parts.
An item of fewer words is found as one exact run of all its words.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm.words import Words, split_words, text_blocks, windows

SEED_WORDS = 5
#: Share of an item's words from which a document counts as contaminated.
MIN_COVERAGE = 0.5
#: Benchmark characters held by a task at a time; a larger benchmark is compared in slices.
SLICE_CHARS = 20_000_000
#: Words are split at these and at punctuation outside ASCII, and A-Z count as a-z.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_FILTER_BITS = 20


def tile(doc: np.ndarray, item: np.ndarray, doc_seeds: np.ndarray, item_seeds: np.ndarray) -> float:
    """Coverage of ``item``: word hashes, and hashes of their runs of ``SEED_WORDS`` words."""
    order = np.argsort(item_seeds, kind="stable")
    low = np.searchsorted(item_seeds[order], doc_seeds, "left")
    n = np.searchsorted(item_seeds[order], doc_seeds, "right") - low
    at_doc = np.repeat(np.arange(len(doc_seeds)), n)
    at_item = order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
    # Neighbouring seeds of one alignment form one common run.
    lines = np.lexsort((at_doc, at_doc - at_item))
    at_doc, at_item = at_doc[lines], at_item[lines]
    breaks = (np.diff(at_doc - at_item) != 0) | (np.diff(at_doc) != 1)
    first = np.flatnonzero(np.concatenate([[True], breaks])) if len(at_doc) else at_doc
    sizes = np.diff(np.append(first, len(at_doc))) + SEED_WORDS - 1
    runs = [(-int(k), int(p), int(q)) for k, p, q in zip(sizes, at_doc[first], at_item[first], strict=True)]
    heapq.heapify(runs)
    used, covered = np.zeros(len(doc), bool), np.zeros(len(item), bool)
    while runs:
        size, p, q = heapq.heappop(runs)
        taken = used[p : p - size] | covered[q : q - size]
        if not taken.any():
            used[p : p - size] = covered[q : q - size] = True
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]]).astype(np.int8)))
        for start, end in edges.reshape(-1, 2):
            if end - start >= SEED_WORDS:
                heapq.heappush(runs, (int(start - end), p + int(start), q + int(start)))
    return float(covered.mean())


def _read(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        words = split_words(texts, lower=True, separators=SEPARATORS, scripts=True)
        return (words, *windows(words, SEED_WORDS))


def _short_items(words: Words) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length below ``SEED_WORDS``, sorted hashes of the whole items and their numbers."""
    short = {}
    for size in range(1, SEED_WORDS):
        with np.errstate(over="ignore"):
            runs, at = windows(words, size)
        whole = np.flatnonzero(words.counts() == size)
        if len(whole):
            order = np.argsort(runs[at[whole]])
            short[size] = runs[at[whole]][order], whole[order]
    return short


def _exact_runs(words: Words, short: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int]]:
    """(text, item) for each short item that a text holds."""
    for size, (known, items) in short.items():
        with np.errstate(over="ignore"):
            runs, at = windows(words, size)
        hits = np.flatnonzero(np.isin(runs, known))
        texts = np.searchsorted(at, hits, "right") - 1
        for text, run in set(zip(texts.tolist(), runs[hits].tolist(), strict=True)):
            low, high = (np.searchsorted(known, np.uint64(run), side) for side in ("left", "right"))
            yield from ((text, int(k)) for k in items[low:high])


def _compare(docs: DataFrame, items: pa.Table) -> DataFrame:
    """Contaminated documents for one slice of the benchmark, which is sent to the tasks."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = shared.value.column("item_id").to_pylist()
        item_words, seeds, at = _read(shared.value.column("text"))
        short = _short_items(item_words)
        owners = np.repeat(np.arange(len(ids)), np.diff(at))
        order = np.argsort(seeds)
        known, owners = seeds[order], owners[order]
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[seeds >> np.uint64(64 - _FILTER_BITS)] = True
        for batch in batches:
            rows = []
            for block in text_blocks(batch):
                words, runs, bounds = _read(block.column("text"))
                rows += [(block.column("doc_id")[i].as_py(), ids[k], 1.0) for i, k in _exact_runs(words, short)]
                hits = np.flatnonzero(maybe[runs >> np.uint64(64 - _FILTER_BITS)])
                hits = hits[np.isin(runs[hits], known)]
                texts = np.searchsorted(bounds, hits, "right") - 1
                for i in np.unique(texts):
                    found = runs[hits[texts == i]]
                    low, high = np.searchsorted(known, found, "left"), np.searchsorted(known, found, "right")
                    near = np.unique(np.concatenate([owners[a:b] for a, b in set(zip(low.tolist(), high.tolist(), strict=True))]))
                    doc = words.hashes[words.bounds[i] : words.bounds[i + 1]]
                    for k in near:
                        item = item_words.hashes[item_words.bounds[k] : item_words.bounds[k + 1]]
                        coverage = tile(doc, item, runs[bounds[i] : bounds[i + 1]], seeds[at[k] : at[k + 1]])
                        if coverage >= MIN_COVERAGE:
                            rows.append((block.column("doc_id")[int(i)].as_py(), ids[k], coverage))
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                ["doc_id", "item_id", "coverage"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(matches, "doc_id long, item_id long, coverage double")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, coverage) for every document that holds most of a benchmark item.

    Null texts and texts without words match nothing. Repeated rows on either side give repeated results.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    slices = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // SLICE_CHARS
    found = None
    for k in range(slices):
        part = _compare(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).toArrow())
        found = part if found is None else found.unionByName(part)
    return found
