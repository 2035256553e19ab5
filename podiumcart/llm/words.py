"""The words of whole text columns as flat numpy arrays.

Every function here works on a slice of an Arrow batch at once: the UTF-8 bytes of all its texts
lie in one array, and each word is a pair of byte offsets, the number of its text and a 64-bit
hash. White space is the ASCII blank and the characters U+0009 to U+000D, so words can be found
on bytes. A null text has no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
LONG_SPAN = 256

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_MIX_1 = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xBF58476D1CE4E5B9)
_TAIL = np.array([0] + [(1 << (8 * n)) - 1 for n in range(1, 9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that sums and low bits of them behave as random."""
    x = (x ^ (x >> np.uint64(32))) * _MIX_2
    x ^= x >> np.uint64(29)
    x *= _MIX_1
    x ^= x >> np.uint64(32)
    return x


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows so that a slice holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        sizes = batch.column(text).cast(pa.large_binary())
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, with eight zero bytes after them, and each text's offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.zeros(offsets[-1] - offsets[0] + 8, np.uint8)
    if len(data) > 8:
        data[:-8] = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts: byte offsets, the number of each word's text, and hashes."""

    data: np.ndarray     # bytes of all texts, then eight zero bytes
    offsets: np.ndarray  # of the texts
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, weights: np.ndarray | None = None, of: np.ndarray | None = None) -> np.ndarray:
        """Counts words, or sums ``weights``, per text; ``of`` names the texts of the values."""
        out = np.bincount(self.text if of is None else of, weights, self.texts)
        return out.astype(np.int64) if weights is None or weights.dtype.kind in "biu" else out


def runs(solid: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and number of text of the longest runs of marked bytes; no run crosses the end of a text."""
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads], last[tails] = solid[heads], solid[tails]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))


def scan(texts: pa.Array, lower: bool = False) -> Words:
    """Finds and hashes all words; ``lower`` turns A-Z into a-z first."""
    data, offsets = flat_bytes(texts)
    if lower:
        data = LOWER[data]
    start, end, text = runs(~IS_SPACE[data[:-8]], offsets)
    return Words(data, offsets, start, end, text, hash_spans(data, start, end))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans: eight bytes of every span at a time, long spans one by one."""
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    size = end - start
    out = size.astype(np.uint64) * _MIX_1
    left = np.flatnonzero(size <= LONG_SPAN)
    at = 0
    while len(left):
        rest = size[left] - at
        chunk = eights[start[left] + at] & _TAIL[np.clip(rest, 0, 8)]
        out[left] = mix(out[left] ^ chunk)
        at += 8
        left = left[rest > 8]
    for i in np.flatnonzero(size > LONG_SPAN):
        digest = hashlib.blake2b(data[start[i]:end[i]], digest_size=8).digest()
        out[i] = np.frombuffer(digest, np.uint64)[0]
    return out


def grams(words: Words, n: int, shorter: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the ``n`` words from each word on, one word longer than ``shorter``'s.

    The last ``n - 1`` values of each text run over its end; ``whole_grams`` tells which don't.
    """
    if n == 1:
        return words.hash
    shorter = grams(words, n - 1) if shorter is None else shorter
    out = shorter * _MIX_2
    out[:max(0, len(out) - n + 1)] += words.hash[n - 1:]
    return out ^ (out >> np.uint64(31))


def whole_grams(words: Words, n: int) -> np.ndarray:
    """Positions whose ``n`` words lie in one text."""
    last = len(words.text) - n + 1
    return np.flatnonzero(words.text[:last] == words.text[n - 1:]) if last > 0 else np.zeros(0, np.int64)


def ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions ``start[i] .. start[i] + size[i] - 1`` of all i, one after the other."""
    before = np.cumsum(size) - size
    return np.repeat(start - before, size) + np.arange(int(size.sum()))
