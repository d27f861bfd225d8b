"""Cut texts at single spaces, so that tokenizers meet each distinct chunk once."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CUT = "\0"


def chunks(texts: pa.Array, unsafe: str, cut: re.Pattern, marks: str | None = None, whole: str | None = None) -> tuple[pa.StringArray, np.ndarray]:
    """Chunks of all texts in order, each with the space before it, and how many each text has.

    Texts are cut before every space. Those that match the RE2 pattern `unsafe`,
    or hold a zero character, are cut where `cut` matches instead. `marks` is an RE2
    pattern with two groups; the other texts are cut between these too. Texts that match
    `whole` are not cut at all.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    odd = pc.match_substring_regex(texts, "|".join([unsafe, r"\x00", *([whole] if whole else [])])).to_numpy(zero_copy_only=False)
    spaced = pc.replace_substring(texts, " ", f"{CUT} ")
    parts = pc.split_pattern(pc.replace_substring_regex(spaced, marks, f"\\1{CUT}\\2") if marks else spaced, CUT)
    if odd.any():
        kept = re.compile(whole) if whole else None
        places = np.flatnonzero(odd)
        own = pa.array([[x] if kept and kept.search(x) else cut.split(x) for x in (texts[i].as_py() for i in places.tolist())], parts.type)
        order = np.arange(len(texts))
        order[places] = len(texts) + np.arange(len(places))
        parts = pa.concat_arrays([parts, own]).take(pa.array(order))
    return parts.flatten(), pc.list_value_length(parts).to_numpy(zero_copy_only=False)


class ChunkCache:
    """Token ids of chunks seen before. `encode` gives the ids of a list of chunks, end to end, and the number for each."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 1_000_000):
        self.encode, self.most = encode, most
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def lookup(self, found: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks, end to end, and the number for each. Beyond `most` chunks the cache starts anew."""
        coded = found.dictionary_encode()
        names = coded.dictionary.to_pylist()
        if len(self.places) > self.most:
            self.clear()
        if new := [x for x in names if x not in self.places]:
            ids, counts = self.encode(new)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        at = np.fromiter((self.places[x] for x in names), np.int64, len(names))[coded.indices.to_numpy(zero_copy_only=False)]
        return ragged(self.ids, self.starts[at], self.starts[at + 1] - self.starts[at])


def ragged(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """values[starts[i] : starts[i] + counts[i]] for all i, end to end, with the counts."""
    ends = np.cumsum(counts)
    return values[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)], counts


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each run of `counts` values."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
