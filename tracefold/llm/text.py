"""Words and word n-grams of whole Arrow text columns as 64-bit hashes.

Everything here works on the bytes of a column at once: one table lookup per
byte, one running sum, and two reads of that sum per word. A null text counts
as an empty one and has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SPACE, WORD, MARK = 0, 1, 2
MULTIPLIER = 0x9E3779B97F4A7C15

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
_SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
_WORD_BYTES = np.ones(256, np.uint8)
_WORD_BYTES[_SPACES] = SPACE
#: As above, but ASCII punctuation forms tokens of its own.
_MARKED_BYTES = np.array([MARK if c < 128 and not chr(c).isalnum() else WORD for c in range(256)], np.uint8)
_MARKED_BYTES[_SPACES] = SPACE

_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


class Words(NamedTuple):
    """hashes: of all words in order; counts: words of each text; starts, ends: byte positions; sums: see `prefix_hashes`."""

    hashes: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `most` bytes of text; a longer text is alone in its batch."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each begins; the last entry is the end."""
    plain = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(plain.buffers()[1], np.int64)[plain.offset : plain.offset + len(plain) + 1]
    data = plain.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, SLICE_BYTES + 1)
        factors = np.full(n, MULTIPLIER, np.uint64)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
        factors[1:] = pow(MULTIPLIER, -1, 1 << 64)
        _inverses = np.multiply.accumulate(factors)


def words(texts: pa.Array, fold: bool = False, marks: bool = False) -> Words:
    """Words of each text. fold: A-Z count as a-z; marks: runs of ASCII punctuation are tokens of their own."""
    data, offsets = text_bytes(texts)
    n = len(data)
    _grow(n + 1)
    kind = np.zeros(n + 2, np.uint8)
    kind[1:-1] = (_MARKED_BYTES if marks else _WORD_BYTES)[data]
    change = kind[1:] != kind[:-1]
    change[offsets] = True
    cuts = np.flatnonzero(change)
    inside = kind[1:][cuts] != SPACE
    if len(cuts):
        inside[-1] = False
    starts, ends = cuts[inside], cuts[np.flatnonzero(inside) + 1]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold else _BYTE_VALUES)[data] * _powers[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _inverses[starts])
    return Words(hashes, np.diff(np.searchsorted(starts, offsets)), starts, ends, sums)


def prefix_hashes(found: Words, length: int) -> np.ndarray:
    """Hashes of each word's first `length` bytes, or of the whole word if it is shorter."""
    stops = np.minimum(found.starts + length, found.ends)
    return mix((found.sums[stops] - found.sums[found.starts]) * _inverses[found.starts] + np.uint64(length))


def ngrams(hashes: np.ndarray, counts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words in each text, and how many each text has.

    A text with fewer words, but at least one, has a single run of all its words.
    """
    stops = np.cumsum(counts)
    starts = stops - counts
    stop_of = np.repeat(stops, counts)
    at = np.arange(len(hashes))
    total = np.zeros(len(hashes), np.uint64)
    for j in range(size):
        here = hashes[j:] * np.uint64((2 * j + 1) * MULTIPLIER % (1 << 64))
        total[: len(here)] += np.where(at[: len(here)] + j < stop_of[: len(here)], here, np.uint64(0))
    keep = at + size <= stop_of
    keep[starts[(counts > 0) & (counts < size)]] = True
    return mix(total[keep]), np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
