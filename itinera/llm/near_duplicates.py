"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact confirmation.

A document is its set of five-word shingles, and two documents are linked at a
Jaccard similarity of 0.75 or more. Documents with equal sets are joined first,
so that copies cost nothing further. The others meet in bands of MinHash values.
Every bucket of a band is led by its smallest document, and all documents that
share a leader are compared in one place: signatures batch by batch, dropping a
pair once a similarity above the threshold has become unlikely, and then whole
sets for the pairs left. Larger places are split into blocks that are compared
two by two, so a task's memory stays bounded and no pair is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm.words import Words, split_words, text_blocks, windows
from itinera.operators.graph import label_components
from itinera.session import Materializer

SHINGLE_WORDS = 5
SIMILARITY = (75, 100)
#: A pair at the threshold shares no band with a probability of 5e-6.
BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS
#: Signature values compared at a time, and the probability of dropping a pair at the threshold.
BATCH = 32
MISS_PROBABILITY = 1e-6
#: Documents of one leader that are compared in one task.
BLOCK_DOCS = 800

_random = np.random.default_rng(20240401)
_FACTORS = _random.integers(0, 2**62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(words: Words) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a shorter text is one shingle as a whole."""
    shingles, bounds = windows(words, SHINGLE_WORDS)
    sets = []
    for i, n in enumerate(words.counts()):
        if 0 < n < SHINGLE_WORDS:
            whole = words.hashes[words.bounds[i] : words.bounds[i + 1]]
            total = np.uint64(n)
            for h in whole:
                total = (total * np.uint64(0x9E3779B97F4A7C15) + h) & np.uint64(2**64 - 1)
            sets.append(np.array([total], np.uint64))
        else:
            sets.append(np.unique(shingles[bounds[i] : bounds[i + 1]]))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values: the least of each multiplied hash, by its upper half."""
    low = np.full(HASHES, 2**64 - 1, np.uint64)
    for k in range(0, len(shingles), 2048):
        np.minimum(low, (shingles[k : k + 2048, None] * _FACTORS).min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def sketch(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles, a 128-bit identity of the set, and its signature."""

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                with np.errstate(over="ignore"):
                    sets = shingle_sets(split_words(block.column("text"), lower=True))
                    odd = [s * (s >> np.uint64(31) | np.uint64(1)) for s in sets]
                    yield pa.RecordBatch.from_arrays(
                        [
                            block.column("doc_id"),
                            pa.array([len(s) for s in sets], pa.int64()),
                            pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                            pa.array(np.array([s.sum(dtype=np.uint64) for s in odd], np.uint64).view(np.int64)),
                            pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                        ],
                        ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
                    )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketches, schema)


@lru_cache(maxsize=1)
def least_matches() -> list[int]:
    """Per number of compared batches, the fewest equal values that keep a pair.

    With a flat prior, the posterior of the similarity after m of n equal values is
    a Beta distribution. Its probability above the threshold is a binomial tail.
    """
    t, least = SIMILARITY[0] / SIMILARITY[1], []
    for n in range(BATCH, HASHES + 1, BATCH):
        m, total = 0, 0.0
        while (total := total + math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)) < MISS_PROBABILITY:
            m += 1
        least.append(m)
    return least


def find_links(ids: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], split: int) -> list[tuple[int, int]]:
    """Confirmed links that connect whatever is connected.

    Compares the first ``split`` documents with all later ones, or all with all
    for 0. Pairs that earlier links already connect need no comparison.
    """
    parent = np.arange(len(ids))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    lengths = np.array([len(s) for s in sets])
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(len(numbers) + 1, bool)
    labels, links = np.arange(len(ids)), []
    for x in range(split or len(ids)):
        others = np.arange(max(split, x + 1), len(ids))
        others = others[labels[others] != labels[x]]
        small, large = np.minimum(lengths[others], lengths[x]), np.maximum(lengths[others], lengths[x])
        others = others[small * SIMILARITY[1] >= large * SIMILARITY[0]]
        matches = np.zeros(len(others), np.int64)
        for k, least in enumerate(least_matches()):
            part = slice(k * BATCH, (k + 1) * BATCH)
            matches += (signatures[others, part] == signatures[x, part]).sum(axis=1)
            others, matches = others[matches >= least], matches[matches >= least]
        if not len(others):
            continue
        own = numbers[offsets[x] : offsets[x + 1]]
        marked[own] = True
        for y in others:
            if labels[y] == labels[x]:
                continue
            shared = int(np.count_nonzero(marked[numbers[offsets[y] : offsets[y + 1]]]))
            if shared * SIMILARITY[1] >= (lengths[x] + lengths[y] - shared) * SIMILARITY[0]:
                links.append((int(ids[x]), int(ids[y])))
                labels[labels == labels[y]] = labels[x]
        marked[own] = False
    return links


def _leaders(sketches: DataFrame) -> DataFrame:
    """(leader, doc_id) for documents that share a band's bucket with a smaller one, leaders included."""

    @F.arrow_udf("array<long>")
    def buckets(signatures: pa.Array) -> pa.Array:
        values = np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(-1, BANDS, BAND_ROWS)
        with np.errstate(over="ignore"):
            keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(values), axis=0)
            for row in range(BAND_ROWS):
                keys = (keys ^ values[:, :, row]) * np.uint64(0xD6E8FEB86659FD93)
                keys ^= keys >> np.uint64(29)
        flat = pa.array(keys.view(np.int64).ravel())
        return pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32), flat)

    members = sketches.select("doc_id", F.explode(buckets("signature")).alias("bucket"))
    led = members.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    return members.join(led, "bucket").select("leader", "doc_id").distinct()


def _links_of_groups(groups: DataFrame, members: DataFrame) -> DataFrame:
    """Links among the documents of each leader; ``members`` has their signatures and sets."""
    blocks = groups.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    placed = groups.join(blocks, "leader").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    # Each block meets every block, itself included, in a task of its own.
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.least("block", b).alias("i"), F.greatest("block", b).alias("j")))
    placed = placed.withColumn("meeting", F.explode(meetings)).select("leader", "meeting.*", "block", "doc_id")

    def compare(table: pa.Table) -> pa.Table:
        first = table.column("i")[0].as_py()
        table = table.sort_by([("block", "ascending"), ("doc_id", "ascending")])
        split = int((table.column("block").to_numpy() == first).sum())
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32).reshape(-1, HASHES)
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")]
        links = find_links(table.column("doc_id").to_numpy(), signatures, sets, split if split < len(sets) else 0)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return placed.join(members, "doc_id").groupBy("leader", "i", "j").applyInArrow(compare, "a long, b long")


def _with_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id, signature and shingle set of the documents named by ``wanted``."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                with np.errstate(over="ignore"):
                    sets = shingle_sets(split_words(block.column("text"), lower=True))
                    signatures = [signature(s).tobytes() for s in sets]
                columns = [block.column("doc_id"), pa.array(signatures, pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "signature", "shingles"])

    # The list of ids grows with the corpus, so it is joined alike at every size and never broadcast.
    chosen = docs.select(F.col("doc_id").cast("long"), "text").join(wanted.hint("merge"), "doc_id", "left_semi")
    return chosen.mapInArrow(sets_of, "doc_id long, signature binary, shingles binary")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles, component_id (the smallest linked doc_id) and kept.

    A-Z count as a-z. Null texts and texts without words have an empty set and are
    linked with nothing. ``doc_id`` names a document: rows that repeat an id should
    be removed before, and rows without an id are returned unlinked.
    """
    store = Materializer(docs.sparkSession, "near-duplicates")
    sketches = store.put(sketch(docs), pinned=True)
    sets = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles")
    classes = store.put(sets.agg(F.min("doc_id").alias("first_id")), pinned=True)
    firsts = sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    groups = store.put(_leaders(firsts), pinned=True)
    members = _with_sets(docs, groups.select("doc_id").distinct())
    links = _links_of_groups(groups, members)
    labels = label_components(links)
    classes = classes.join(labels.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("label", "first_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(store.put(classes, pinned=True), ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
