"""Document fingerprints: every word n-gram hash below a fixed threshold.

The threshold is the same for all documents, so a long document has a long
fingerprint, a fingerprint of joined documents is the union of theirs, and the
share of a short document found in a long one can be told from fingerprints
alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tracefold.llm.text import ngrams, text_slices, words

FRACTION = 0.25


def sketch(texts: pa.Array, fraction: float = FRACTION, size: int = 5) -> pa.ListArray:
    """Ascending 32-bit n-gram hashes below `fraction` of their range, for each text.

    If none is below, the least one stands for the text; so only texts without
    words have an empty fingerprint.
    """
    found = words(texts)
    grams, counts = ngrams(found.hashes, found.counts, size)
    value = (grams >> np.uint64(32)).astype(np.int64)
    ends = np.cumsum(counts)
    keep = value < fraction * 2**32
    kept = np.concatenate([[0], np.cumsum(keep)])
    for i in np.flatnonzero((kept[ends] == kept[ends - counts]) & (counts > 0)).tolist():
        keep[ends[i] - counts[i] + np.argmin(value[ends[i] - counts[i] : ends[i]])] = True
    owner = np.repeat(np.arange(len(counts)), counts)[keep]
    unique = np.unique(owner << 32 | value[keep])
    offsets = np.searchsorted(unique, np.arange(len(counts) + 1) << 32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(unique & 0xFFFFFFFF))


def with_fingerprints(docs: DataFrame, columns: dict[str, str], fraction: float = FRACTION, size: int = 5) -> DataFrame:
    """Replace text columns by fingerprints (array<long>); `columns` maps each to its fingerprint's name.

    All other columns stay. A null text has the fingerprint of an empty one.
    """
    rest = [f for f in docs.schema.fields if f.name not in columns]
    schema = StructType(rest + [StructField(new, ArrayType(LongType(), False), False) for new in columns.values()])
    first = next(iter(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, first):
            arrays = [batch.column(f.name) for f in rest] + [sketch(batch.column(c), fraction, size) for c in columns]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.mapInArrow(run, schema)


def merged(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """The fingerprint of two documents taken together."""
    both = F.array_sort(F.array_union(a, b))
    below = F.filter(both, lambda x: x < fraction * 2**32)
    return F.when(F.size(below) > 0, below).otherwise(F.slice(both, 1, 1))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller document's n-grams that the other has too, from 0 to 1.

    Two texts without words are alike (1); one without words is like no other (0).
    """
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_text(fingerprint: Column) -> Column:
    """The hashes as lower-case hexadecimal numbers of eight digits each, end to end."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")
