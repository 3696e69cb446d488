"""Passages of many words that an earlier document also has, found with FM-indexes.

Every window of ``WINDOW`` words is named by its least run of ``ANCHOR_WORDS``
words, its anchor. Equal windows have equal anchors, so windows can be compared
shard by shard, and anchors that occur in one document only need no comparison.
Neighbouring windows with the same anchor travel as one segment, and equal
segments once with their smallest document. Segments of a very common anchor,
which each document may surround with other words, are cut into single windows
and dealt by all their words, so no shard has to hold them all. Each shard indexes its segments
(Burrows-Wheeler transform in a wavelet matrix) and streams them through a
backward search, which yields all places of each window and so the first
document that has it. Documents whose whole text an earlier one has are settled
beforehand and take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm.words import split_words, text_blocks, windows
from itinera.session import Materializer

WINDOW = 13
ANCHOR_WORDS = 4
#: Anchors are shuffled most, so they are short; unequal ones that agree in these bits only cost a comparison.
ANCHOR_MASK = np.uint64(2**48 - 1)
#: Segments from which an anchor is common, and the bit above ``ANCHOR_MASK`` that marks it.
COMMON_ANCHOR = 10_000
COMMON_BIT = 2**48
#: Words at the end of a window that a backward search looks up in a table.
SEED_WORDS = 8
#: Characters of the corpus per shard; a shard holds the part of them that is repeated.
SHARD_CHARS = 4_000_000


class FMIndex:
    """Counts and places of word sequences of up to 16 words in a text of word numbers that ends with 0.

    0 separates segments and is never searched. The text is taken as a circle.
    """

    def __init__(self, text: np.ndarray):
        self.size = len(text)
        rank = text.astype(np.int64)
        for step in (1, 2, 4, 8):
            if step == SEED_WORDS:
                self.seeds = rank
                self.seed_starts = np.concatenate([[0], np.cumsum(np.bincount(rank))])
            rank = np.unique(rank * (rank.max() + 1) + np.roll(rank, -step), return_inverse=True)[1]
        self.suffixes = np.argsort(rank, kind="stable")
        column = text[self.suffixes - 1]
        symbols = int(text.max()) + 1
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.levels = []
        for level in range(max(1, (symbols - 1).bit_length()) - 1, -1, -1):
            bits = (column >> level & 1).astype(bool)
            packed = np.packbits(np.pad(bits, (0, 64 + -len(bits) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((level, packed, before, int((~bits).sum())))
            column = np.concatenate([column[~bits], column[bits]])
        self.origins = self._descend(np.arange(symbols), np.zeros(symbols, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, packed, before, zeros in self.levels:
            block = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & below)
            at = np.where(symbols >> level & 1, zeros + ones, at - ones)
        return at

    def seed_ranges(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with the same ``SEED_WORDS`` words as the text at ``places``."""
        seeds = self.seeds[places]
        return self.seed_starts[seeds], self.seed_starts[seeds + 1]

    def search(self, patterns: np.ndarray, low: np.ndarray | None = None, high: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with each row of ``patterns``, by backward search.

        ``low`` and ``high`` are the ranges of what follows each pattern, if anything does.
        """
        if low is None:
            low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        for symbols in patterns.T[::-1]:
            shift = self.starts[symbols] - self.origins[symbols]
            low, high = self._descend(symbols, low) + shift, self._descend(symbols, high) + shift
        return low, high


def first_documents(segments: list[np.ndarray], documents: np.ndarray) -> list[np.ndarray]:
    """For each window of each segment, the smallest document of any segment that has it."""
    lengths = np.array([len(s) for s in segments])
    words = np.unique(np.concatenate(segments), return_inverse=True)[1] + 1
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    text = np.zeros(starts[-1], np.int64)
    owner = np.repeat(np.arange(len(segments)), lengths + 1)
    inside = np.ones(len(text), bool)
    inside[starts[1:] - 1] = False
    text[inside] = words
    index = FMIndex(text)
    by_suffix = np.append(documents[owner[index.suffixes]], np.iinfo(np.int64).max)
    counts = lengths - WINDOW + 1
    at = np.repeat(starts[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    first = documents[owner[at]]
    ahead = WINDOW - SEED_WORDS
    low, high = index.seed_ranges(at + ahead)
    # A window whose last words have one place occurs nowhere else.
    several = np.flatnonzero(high - low > 1)
    for k in range(0, len(several), 1 << 16):
        part = several[k : k + (1 << 16)]
        begin, end = index.search(text[at[part][:, None] + np.arange(ahead)], low[part], high[part])
        begin, where = np.unique(begin, return_inverse=True)
        ends = np.empty_like(begin)
        ends[where] = end
        first[part] = np.minimum.reduceat(by_suffix, np.stack([begin, ends], 1).ravel())[::2][where]
    return np.split(first, np.cumsum(counts)[:-1])


def _segments(block: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, first word, windows, anchor; and all word hashes."""
    with np.errstate(over="ignore"):
        words = split_words(block.column("text"))
        grams, bounds = windows(words, ANCHOR_WORDS)
    span = WINDOW - ANCHOR_WORDS + 1
    if len(grams) < span:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), words)
    least = grams[: len(grams) - span + 1].copy()
    for k in range(1, span):
        np.minimum(least, grams[k : len(grams) - span + 1 + k], out=least)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    valid = np.flatnonzero(owner[: len(least)] == owner[span - 1 :])
    least, owner, word = least[valid], owner[valid], valid - bounds[owner[valid]]
    new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])])[: len(least)])
    return owner[new], word[new], np.diff(np.append(new, len(least))), least[new] & ANCHOR_MASK, words


def _originals(docs: DataFrame) -> DataFrame:
    """The smallest document of each whole text, with ``original`` set."""
    digests = docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    return digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").agg(F.lit(True).alias("original"))


def _anchors(marked: DataFrame) -> DataFrame:
    def anchors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.filter(batch.column("original"))):
                owner, _, _, anchor, _ = _segments(block)
                yield pa.RecordBatch.from_arrays([block.column("doc_id").take(pa.array(owner)), pa.array(anchor.view(np.int64))], ["doc_id", "anchor"])

    return marked.mapInArrow(anchors_of, "doc_id long, anchor long")


def _repeated_segments(docs: DataFrame) -> DataFrame:
    """(doc_id, start, anchor, words) of originals' segments whose anchor occurs in several of them.

    Common anchors have ``COMMON_BIT`` set, and each of their windows is a segment.
    """
    # All joins with the texts are outer ones, so that Spark shuffles the texts once for them.
    anchors = _anchors(docs.join(_originals(docs).hint("merge"), "doc_id", "left"))
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n")).where("a < b")
    marked = F.when(F.col("n") >= COMMON_ANCHOR, F.col("anchor") + F.lit(COMMON_BIT)).otherwise(F.col("anchor")).alias("marked")
    wanted = anchors.join(shared.select("anchor", marked).hint("merge"), "anchor").groupBy("doc_id").agg(F.collect_set("marked").alias("anchors"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                if block.column("anchors").null_count == block.num_rows:
                    continue
                owner, start, count, anchor, words = _segments(block)
                chosen = block.column("anchors").flatten().to_numpy()
                keep = np.isin(anchor.view(np.int64), chosen & (COMMON_BIT - 1))
                owner, start, count, anchor = owner[keep], start[keep], count[keep], anchor[keep].view(np.int64)
                common = np.isin(anchor + COMMON_BIT, chosen)
                anchor = np.where(common, anchor + COMMON_BIT, anchor)
                parts = np.where(common, count, 1)
                inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                owner, start, anchor = np.repeat(owner, parts), np.repeat(start, parts) + inner, np.repeat(anchor, parts)
                count = np.repeat(np.where(common, 1, count), parts)
                codes = (words.hashes >> np.uint64(32)).astype(np.uint32)
                at = words.bounds[owner] + start
                pieces = [codes[a : a + n + WINDOW - 1].tobytes() for a, n in zip(at, count, strict=True)]
                columns = [block.column("doc_id").take(pa.array(owner)), pa.array(start), pa.array(anchor), pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "anchor", "words"])

    chosen = docs.join(wanted.hint("merge"), "doc_id", "left")
    return chosen.mapInArrow(cut, "doc_id long, start long, anchor long, words binary")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Per document the first words of all windows that a smaller doc_id also has, as ``starts``.

    Only the smallest document of each whole text is looked at.
    """
    docs = docs.select("doc_id", "text")
    shards = 1 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // SHARD_CHARS
    segments = _repeated_segments(docs)
    distinct = segments.groupBy("anchor", "words").agg(F.min("doc_id").alias("doc_id"))

    def search(table: pa.Table) -> pa.Table:
        pieces = [np.frombuffer(w.as_py(), np.uint32) for w in table.column("words")]
        first = first_documents(pieces, table.column("doc_id").to_numpy())
        return pa.table({"anchor": table.column("anchor"), "key": table.column("key"), "first": pa.array([f.tolist() for f in first], pa.list_(pa.int64()))})

    dealt_by = F.when(F.col("anchor") >= COMMON_BIT, F.xxhash64("words")).otherwise(F.xxhash64("anchor"))
    found = (
        distinct.withColumns({"key": F.xxhash64("words"), "shard": F.pmod(dealt_by, F.lit(shards))})
        .groupBy("shard")
        .applyInArrow(search, "anchor long, key long, first array<long>")
    )
    places = segments.select("doc_id", "start", "anchor", F.xxhash64("words").alias("key")).join(found.hint("merge"), ["anchor", "key"])
    earlier = F.filter(F.transform("first", lambda d, i: F.when(d < F.col("doc_id"), F.col("start") + i)), lambda s: s.isNotNull())
    starts = places.select("doc_id", earlier.alias("starts")).where("size(starts) > 0")
    return starts.groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def _has_ambiguous_ids(docs: DataFrame) -> bool:
    texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text"))
    return not texts.groupBy("doc_id").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a <> b").isEmpty()


def _numbered_texts(docs: DataFrame) -> DataFrame:
    """(row, doc_id, text): each row under a new id, which follows the order of the old ids and names one text."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    key = ["doc_id", "digest"]
    ordered = rows.where("doc_id is not null").select(*key).distinct().repartitionByRange(*key).sortWithinPartitions(*key)
    # Written, since the numbers depend on how the rows are partitioned.
    numbers = Materializer(docs.sparkSession, "texts").put(ordered.withColumn("number", F.monotonically_increasing_id()))
    return rows.join(numbers, key, "left").select("row", F.col("number").alias("doc_id"), "row.text")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Add ``kept`` (the words left, joined by spaces), ``n_words`` and ``n_removed``.

    A word goes if it lies in a window of 13 words that also starts in a document
    with a smaller ``doc_id``. Null texts have no words, and rows without an id are
    kept whole. Rows that repeat an id and its text count as one document.
    Different texts under one id are documents of their own, in the order of their
    SHA-256 digests.
    """
    docs = docs.drop("n_words", "n_removed", "kept")
    if _has_ambiguous_ids(docs):
        return remove_repeated_passages(_numbered_texts(docs)).select("row.*", "n_words", "n_removed", "kept")

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def drop(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, removed, copies in batches:
            totals, gone, kept = [], [], []
            for text, starts, copy in zip(texts, removed, copies.to_pylist(), strict=True):
                words = (text.as_py() or "").encode().split()  # at ASCII white space, as bytes
                totals.append(len(words))
                if copy:
                    words = words if len(words) < WINDOW else []
                elif starts.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    at = np.unique(starts.values.to_numpy())
                    edges[at] += 1
                    np.add.at(edges, at + WINDOW, -1)
                    words = [w for w, n in zip(words, np.cumsum(edges), strict=False) if n == 0]
                gone.append(totals[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])

    originals = _originals(docs).join(repeated_windows(docs).hint("merge"), "doc_id", "left")
    joined = docs.join(originals.select("doc_id", F.struct("starts").alias("kept")).hint("merge"), "doc_id", "left")
    copy = F.col("kept").isNull() & F.col("doc_id").isNotNull()
    return joined.withColumn("kept", drop("text", "kept.starts", copy)).select(*docs.columns, "kept.*")


def passage_digests(docs: DataFrame) -> DataFrame:
    """Word counts and the digest of what is left of each document."""
    left = remove_repeated_passages(docs.select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
