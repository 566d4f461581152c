"""Words of Arrow text columns as numpy arrays: spans, counts per document and rolling hashes.

A text is seen as UTF-8 bytes. Hashes are polynomials modulo 2**64 taken from prefix sums, so the
hash of any run of consecutive words costs the same whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Numpy works on slices of about this many text bytes; a longer document forms a slice of its own.
SLICE_BYTES = 2_000_000

# Odd constants: bases of the byte polynomial and of the word polynomial, one pair per hash lane.
BASES = ((0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93), (0xC2B2AE3D27D4EB4F, 0xA0761D6478BD642F))
MIX = np.uint64(0xFF51AFD7ED558CCD)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; kept and extended between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of the low bits over all 64."""
    h = (h ^ (h >> np.uint64(33))) * MIX
    return h ^ (h >> np.uint64(29))


def ranges_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """One hash per half-open range of ``values``, equal for equal contents wherever they lie."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    back = powers(pow(base, -1, 1 << 64), len(values) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts])


def byte_class(chars: Iterable[int]) -> np.ndarray:
    """Lookup table over byte values, True for those given."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


# Everything but ASCII white space.
NOT_SPACE = ~byte_class([0x20, *range(0x09, 0x0E)])
# ASCII letters and digits, and every byte of a non-ASCII character.
LETTERS_DIGITS = byte_class([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def slices(batches: Iterable[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text, so that memory stays bounded."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text_col)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


class Words:
    """The words of a text column; word ``i`` is ``data[starts[i]:ends[i]]``.

    ``first[d]`` is the index of the first word of document ``d``; ``first`` has one entry more
    than there are documents. A null text has no words.
    """

    def __init__(self, texts: pa.Array, is_word: np.ndarray, lower: bool) -> None:
        raw = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(raw.buffers()[1], dtype=np.int64)[raw.offset : raw.offset + len(raw) + 1]
        values = raw.buffers()[2]
        data = np.frombuffer(values, dtype=np.uint8) if values else np.zeros(0, dtype=np.uint8)
        data = data[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        inside = is_word[data]
        before = np.zeros(len(data) + 1, dtype=bool)
        before[1:] = inside
        before[offsets] = False  # a word ends with its document
        after = np.zeros(len(data) + 1, dtype=bool)
        after[:-1] = inside
        after[offsets] = False
        self.data = _LOWER[data] if lower else data
        self.starts = np.flatnonzero(inside & ~before[:-1])
        self.ends = np.flatnonzero(inside & ~after[1:]) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self._hashes: dict[int, np.ndarray] = {}

    def counts(self) -> np.ndarray:
        """Words per document."""
        return np.diff(self.first)

    def hashes(self, lane: int = 0) -> np.ndarray:
        """One hash per word."""
        if lane not in self._hashes:
            self._hashes[lane] = ranges_hash(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends, BASES[lane][0])
        return self._hashes[lane]

    def document(self, d: int) -> list[bytes]:
        """The words of one document, as bytes."""
        a, b = self.first[d], self.first[d + 1]
        if a == b:
            return []
        low = self.starts[a]
        text = self.data[low : self.ends[b - 1]].tobytes()
        return [text[s:e] for s, e in zip((self.starts[a:b] - low).tolist(), (self.ends[a:b] - low).tolist())]

    def run_starts(self, length: int) -> np.ndarray:
        """Indexes of the words that begin a run of ``length`` words inside one document."""
        room = np.repeat(self.first[1:], self.counts()) - np.arange(len(self.starts))
        return np.flatnonzero(room >= length)


def run_hashes(word_hashes: np.ndarray, starts: np.ndarray, length: int, lane: int = 0) -> np.ndarray:
    """Hash of the ``length`` consecutive words from each start."""
    return ranges_hash(word_hashes, starts, starts + length, BASES[lane][1])
