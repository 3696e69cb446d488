"""Near-duplicate texts by SimHash, with distances counted over bit planes.

A text's fingerprint has 64 bits, each set if it is set in over half the hashes
of the text's three-word shingles. Fingerprints that differ in ``RADIUS`` bits or
fewer are linked. Of ``PIECES`` equal pieces of a fingerprint, such a pair has
all but ``RADIUS`` in common, so it meets under the bits of at least one choice
of pieces. Those leave 16 bits open: however many texts there are, no more than
65,536 distinct fingerprints can meet in one place.

Fingerprints that meet are compared in blocks of 64, stored as bit planes: one
64-bit word has the same bit of all 64. One comparison with a whole plane then
advances 64 distances, kept in bitwise counters with carries. A block is
abandoned once all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.operators.graph import label_components
from itinera.session import Materializer

SHINGLE_WORDS = 3
HASH_SEED = 42
BITS = 64
RADIUS = 2
PIECES = 8
#: Bit planes compared between two looks for blocks to abandon, and comparisons made at a time.
PLANES_AT_ONCE = 8
COMPARISONS = 1 << 17

_ALL = np.uint64(2**64 - 1)


def fingerprint(text: str | None) -> int:
    """The SimHash of a text; A-Z count as a-z, and a text without words has 0."""
    # Bytes are lower-cased and split as ASCII only.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE_WORDS)))) if len(words) >= SHINGLE_WORDS else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 14):
        part = hashes[k : k + (1 << 14)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Blocks of 64 values as rows of 64 words; word b holds bit b of all the block's values."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    planes = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(planes).view(np.uint64)[:, :, 0]


def lanes_within(queries: np.ndarray, blocks: np.ndarray, planes: np.ndarray, skipped: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Comparisons (query k with block ``blocks[k]``) and lanes whose distance is within the radius.

    ``skipped`` has the lanes to leave out as set bits. The counters start such
    that the distance radius + 1 carries out of the last one.
    """
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    counters = [np.full(len(queries), _ALL if start >> j & 1 else 0, np.uint64) for j in range(width)]
    exceeded, rows = skipped.copy(), np.arange(len(queries))
    for first in range(0, BITS, PLANES_AT_ONCE):
        for b in range(first, first + PLANES_AT_ONCE):
            carry = planes[blocks, b] ^ (np.uint64(0) - (queries >> np.uint64(b) & np.uint64(1)))
            for j in range(width):
                counters[j], carry = counters[j] ^ carry, counters[j] & carry
            exceeded |= carry
        open_ = exceeded != _ALL
        queries, blocks, exceeded, rows = queries[open_], blocks[open_], exceeded[open_], rows[open_]
        counters = [c[open_] for c in counters]
    near = np.unpackbits((~exceeded).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, lanes = np.nonzero(near)
    return rows[at], lanes


def close_pairs(values: np.ndarray, sizes: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b), a before b, of values within the radius in the same group; ``sizes`` has the groups' lengths."""
    n_blocks = -(-sizes // 64)
    first_block = np.cumsum(n_blocks) - n_blocks
    group = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - (np.cumsum(sizes) - sizes)[group]
    slots = first_block[group] * 64 + place
    padded = np.zeros(int(n_blocks.sum()) * 64, np.uint64)
    padded[slots] = values
    planes = np.concatenate([np.zeros((0, 64), np.uint64), *(bit_planes(padded[k : k + (1 << 16)]) for k in range(0, len(padded), 1 << 16))])
    position = np.full(len(padded), -1)
    position[slots] = np.arange(len(values))
    unused = np.packbits(position.reshape(-1, 64) < 0, axis=1, bitorder="little").view(np.uint64)[:, 0]
    # Each value meets its own block, behind its own lane, and all later blocks of its group.
    meets = n_blocks[group] - place // 64
    pairs, done = [np.zeros((2, 0), np.int64)], 0
    ends = np.cumsum(meets)
    while done < len(values):
        stop = max(done + 1, int(np.searchsorted(ends, ends[done] + COMPARISONS)))
        query = np.repeat(np.arange(done, stop), meets[done:stop])
        later = np.arange(len(query)) - np.repeat(np.cumsum(meets[done:stop]) - meets[done:stop], meets[done:stop])
        blocks = slots[query] // 64 + later
        passed = _ALL >> (np.uint64(63) - (slots[query] % 64).astype(np.uint64))
        skipped = unused[blocks] | np.where(later == 0, passed, np.uint64(0))
        rows, lanes = lanes_within(values[query], blocks, planes, skipped, radius)
        pairs.append(np.stack([query[rows], position[blocks[rows] * 64 + lanes]]))
        done = stop
    return tuple(np.concatenate(pairs, axis=1))


def connect(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` positions is connected to by the links (a, b)."""
    label = np.arange(n)
    while len(a):
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        label = label[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    while (label[label] != label).any():
        label = label[label]
    return label


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per row: doc_id and its text's SimHash as a signed 64-bit ``print``."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([fingerprint(t.as_py()) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col("doc_id").cast("long"), simhash("text").alias("print"))


def link_fingerprints(prints: DataFrame, radius: int = RADIUS, pieces: int = PIECES) -> DataFrame:
    """Links (a, b) that connect all distinct ``print`` values within the radius of each other, directly or in steps."""
    width = BITS // pieces
    masks = [
        sum(((1 << width) - 1) << (width * piece) for piece in chosen) for chosen in combinations(range(pieces), pieces - radius)
    ]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    keys = F.explode(F.array(*[F.struct(F.lit(k).alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(signed)]))
    # At most 2 ** (width * radius) distinct values share a key.
    met = prints.select("print", keys.alias("key")).groupBy("key").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def links(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            values, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            a, b = close_pairs(values.view(np.uint64), sizes.astype(np.int64), radius)
            label = connect(len(values), a, b)
            linked = label != np.arange(len(values))
            rows = pa.StructArray.from_arrays([pa.array(values[linked]), pa.array(values[label[linked]])], ["a", "b"])
            offsets = np.concatenate([[0], np.cumsum(linked)])[np.concatenate([[0], np.cumsum(sizes)])]
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)

    return met.select(F.explode(links("prints")).alias("link")).select("link.*").distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, ``fingerprint`` (16 hexadecimal digits) and component_id, the smallest linked doc_id.

    Null texts and texts without words have the fingerprint 0, which is linked
    like any other. Rows are linked by their own texts, so an id that occurs with
    several texts can have several components. Rows without an id are judged too,
    but name no component; where no linked row has an id, component_id is null.
    """
    store = Materializer(docs.sparkSession, "simhash")
    rows = store.put(fingerprints(docs), pinned=True)
    distinct = store.put(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), pinned=True)
    labels = label_components(link_fingerprints(distinct))
    labelled = distinct.join(labels.withColumnRenamed("node", "print"), "print", "left").withColumn("label", F.coalesce("label", "print"))
    first = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = store.put(labelled.join(first, "label").select("print", "component_id"), pinned=True)
    return rows.join(components, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
