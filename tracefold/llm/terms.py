"""Words of texts under other rules than white space alone, with their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tracefold.llm.chunks import ragged
from tracefold.llm.text import Words, mix, text_bytes, text_slices, words

#: Distinct words held before they are passed on, and rows passed on at once.
HELD_WORDS = 1_000_000
BATCH_ROWS = 1 << 16

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def split(texts: pa.Array, apart: np.ndarray) -> tuple[Words, np.ndarray]:
    """Words with A-Z lowered, and all bytes as lowered. `apart` says for each of the 256 byte values whether it parts words."""
    data, offsets = text_bytes(texts)
    lowered = LOWER[data]
    spaced = np.where(apart[data], np.uint8(32), lowered)
    column = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(spaced)])
    return words(column), lowered


def in_language(found: Words, language: np.ndarray) -> np.ndarray:
    """Hashes of the words that differ between languages; `language` has a hash for each text."""
    return mix(found.hashes ^ np.repeat(language.view(np.uint64), found.counts))


def written(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words between these places as strings."""
    letters, sizes = ragged(data, starts, ends - starts)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(letters))]).cast(pa.string())


COUNTED = "lang string, key long, word string, n long"


def count_words(batches: Iterator[pa.RecordBatch], apart: np.ndarray, by_text: bool = False) -> Iterator[pa.RecordBatch]:
    """Rows of `COUNTED` for the words of batches (text, lang, language), with the number of occurrences or of texts.

    `key` is the word's hash in its language. A word may come several times, to be added up.
    """
    held: list[tuple] = []

    def merged() -> Iterator[pa.RecordBatch]:
        all_keys, n = np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held])
        keys, at, key = np.unique(all_keys, return_index=True, return_inverse=True)
        total = np.bincount(key, n, len(keys)).astype(np.int64)
        lang, word = (pa.concat_arrays([x[i] for x in held]) for i in (2, 3))
        held.clear()
        for i in range(0, len(keys), BATCH_ROWS):
            some = slice(i, i + BATCH_ROWS)
            rows = pa.array(at[some])
            yield pa.RecordBatch.from_arrays([lang.take(rows), pa.array(keys[some].view(np.int64)), word.take(rows), pa.array(total[some])], names=["lang", "key", "word", "n"])

    for batch in text_slices(batches):
        found, data = split(batch.column("text"), apart)
        keys, at, key, n = np.unique(in_language(found, batch.column("language").to_numpy()), return_index=True, return_inverse=True, return_counts=True)
        text = np.repeat(np.arange(len(found.counts)), found.counts)
        if by_text:
            n = np.bincount(np.unique(key * len(found.counts) + text) // max(1, len(found.counts)), minlength=len(keys))
        held.append((keys, n, batch.column("lang").take(pa.array(text[at])), written(data, found.starts[at], found.ends[at])))
        if sum(len(x[0]) for x in held) >= HELD_WORDS:
            yield from merged()
    if held:
        yield from merged()
