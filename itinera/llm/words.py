"""Words of whole texts as 64-bit hashes, computed column-wise inside a task.

A word is a maximal run of characters other than the ASCII white space
``[\\x20\\x09-\\x0D]``. Those separators are single bytes in UTF-8, so words are
found and hashed straight from an Arrow string column's byte buffer: a few numpy
passes per block instead of Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Code points of scripts written without spaces: Thai to Tibetan, Burmese, Khmer, Chinese and Japanese.
UNSPACED = ((0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x312F), (0x3190, 0xA4CF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1B000, 0x1B16F), (0x20000, 0x3FFFF))
#: Spaces and punctuation: Latin, general, Chinese and Japanese, and full-width.
PUNCTUATION = ((0xA0, 0xA9), (0xAB, 0xB1), (0xB4, 0xB4), (0xB6, 0xB8), (0xBB, 0xBB), (0xBF, 0xBF), (0x2000, 0x206F), (0x3000, 0x3004), (0x3008, 0x3020), (0x3030, 0x3030), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65))
#: Bytes hashed in one go, and texts gathered in one go; both bound a task's memory.
HASH_BLOCK = 1 << 19
TEXT_BLOCK = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    @staticmethod
    def _powers(base: int, size: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, HASH_BLOCK * 2)
            self.up, self.down = (self._powers(b, size) for b in (_BASE, pow(_BASE, -1, 2**64)))
        return self.up[:n], self.down


_powers = _Powers()


@dataclass
class Words:
    """Words of a run of texts: text ``i`` owns ``[bounds[i], bounds[i + 1])``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, first + HASH_BLOCK)))
        block = values[data[first : ends[j - 1]]]
        up, down = _powers.get(len(block))
        block *= up
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block, out=total[1:])
        s, e = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (total[e] - total[s]) * down[s]
        i = j
    return mix(out)


def _wide_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, byte length and code point of each character outside ASCII."""
    at = np.flatnonzero(data >= 0xC0)
    lead = data[at].astype(np.int64)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    code = lead & (0x7F >> size)
    for k in range(1, 4):
        more = size > k
        code[more] = code[more] << 6 | data[at[more] + k] & 0x3F
    return at, size, code


def _within(codes: np.ndarray, ranges: tuple[tuple[int, int], ...]) -> np.ndarray:
    return np.logical_or.reduce([(codes >= a) & (codes <= b) for a, b in ranges])


def split_words(texts: pa.Array, lower: bool = False, separators: bytes = WHITE_SPACE, scripts: bool = False) -> Words:
    """Find and hash the words of each text; ``lower`` folds A-Z to a-z first.

    With ``scripts``, each character of a script written without spaces is a word,
    and punctuation outside ASCII separates words too.
    """
    data, at = text_buffer(texts)
    gap = np.zeros(256, bool)
    gap[list(separators)] = True
    inside = ~gap[data]
    if scripts:
        wide, size, code = _wide_characters(data)
        marks = _within(code, PUNCTUATION)
        for k in range(4):
            inside[wide[marks & (size > k)] + k] = False
        alone = _within(code, UNSPACED) & ~marks
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    if scripts:
        edges = np.concatenate([edges, wide[alone], wide[alone] + size[alone]])
        edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = _hash_words(data, starts, ends, _LOWER_VALUES if lower else _BYTE_VALUES)
    return Words(hashes, starts, ends, np.searchsorted(starts, at), data)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and their bounds by text.

    The run at position ``p`` of a text starts at its word ``p``; a text with
    fewer words has none.
    """
    n = np.maximum(words.counts() - size + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(n)])
    if not bounds[-1]:
        return np.zeros(0, np.uint64), bounds
    h = words.hashes
    total = h[: len(h) - size + 1].copy()
    for k in range(1, size):
        total *= _STEP
        total += h[k : len(h) - size + 1 + k]
    keep = np.ones(len(total), bool)
    if size > 1:
        # The last size - 1 words of each text start no run.
        tail = (words.bounds[1:, None] - np.arange(1, size)).ravel()
        tail = tail[(tail >= np.repeat(words.bounds[:-1], size - 1)) & (tail < len(total))]
        keep[tail] = False
    return mix(total[keep]), bounds


def text_blocks(batch: pa.RecordBatch, column: str = "text", rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``rows`` rows whose texts hold about ``TEXT_BLOCK`` bytes, one text at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(total, (total[i - 1] if i else 0) + TEXT_BLOCK)))
        j = min(j, i + rows)
        yield batch.slice(i, j - i)
        i = j
