"""Words of a batch of texts as flat numpy arrays, hashed without a Python loop.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Words never span two texts. Hashes are polynomial
over random byte values, modulo 2**64, taken from one running sum, so hashing a
span costs the same whatever its length; the same holds for runs of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Texts are worked on in pieces of about this many bytes, so that a task's
#: memory does not depend on the size of the batches it is handed.
PIECE_BYTES = 4 << 20
_SLICE_BYTES = 1 << 20
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


@lru_cache(maxsize=8)
def _powers(bits: int, lane: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below 2**bits."""
    out = []
    for base in (_BASES[lane], pow(_BASES[lane], -1, 2**64)):
        powers = np.ones(1, dtype=np.uint64)
        for doubling in range(bits):
            powers = np.concatenate([powers, powers * np.uint64(pow(base, 1 << doubling, 2**64))])
        out.append(powers)
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, lane: int = 0) -> np.ndarray:
    """Hash of values[start:end] for each pair; equal runs get equal hashes wherever they stand."""
    power, inverse = _powers(max(10, int(len(values)).bit_length()), lane)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


class Words:
    """The words of an Arrow array of texts (null: no words).

    ``first[i]:first[i + 1]`` are the words of text i; ``start`` and ``end``
    are their byte positions in ``data``.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]] if len(offsets) else data[:0]
        self.offsets = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)
        inside = ~SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.offsets] = True
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= ~inside[:-1]
        after[:-1] |= ~inside[1:]
        self.start = np.flatnonzero(inside & before)
        self.end = np.flatnonzero(inside & after) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def text_index(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, byte_map: np.ndarray | None = None, lane: int = 0) -> np.ndarray:
        """A 64-bit hash of each word; ``byte_map`` translates bytes first (for example to lower case)."""
        table = _BYTE_VALUES if byte_map is None else _BYTE_VALUES[byte_map]
        out = np.empty(len(self), dtype=np.uint64)
        at = 0
        while at < len(self):
            low = self.start[at]
            to = max(at + 1, int(np.searchsorted(self.end, low + _SLICE_BYTES)))
            values = table[self.data[low : self.end[to - 1]]]
            out[at:to] = span_hashes(values, self.start[at:to] - low, self.end[at:to] - low, lane)
            at = to
        return out

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()

    def windows(self, size: int) -> np.ndarray:
        """Positions at which ``size`` consecutive words of one text start."""
        last = np.repeat(self.first[1:], self.counts) - size
        return np.flatnonzero(np.arange(len(self)) <= last)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows holding about ``size`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // size
        cuts = np.flatnonzero(np.diff(piece)) + 1
        for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
            if high > low:
                yield batch.slice(low, high - low)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` consecutive values."""
    if len(values) < size:
        return values[:0]
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def joined(words: Words, keep: np.ndarray) -> list[bytes]:
    """Each text's kept words, in order, with one space between them."""
    text_end = np.repeat(words.offsets[1:], words.counts)
    change = np.zeros(len(words.data) + 2, dtype=np.int8)
    change[words.start[keep]] += 1
    change[np.minimum(words.end + 1, text_end)[keep]] -= 1
    chosen = np.cumsum(change[: len(words.data)], dtype=np.int8) > 0
    data = np.where(SPACE[words.data], np.uint8(0x20), words.data)[chosen].tobytes()
    before = np.concatenate([[0], np.cumsum(chosen)])[words.offsets]
    return [data[a:b].rstrip(b" ") for a, b in zip(before[:-1].tolist(), before[1:].tolist())]
