"""Bounded-memory summaries computed inside tasks.

`misra_gries` keeps at most `capacity` counters per task whatever the number
of distinct values, and undercounts any value by at most n / (capacity + 1)
for a task that saw n rows. Summaries of different tasks add up: the sum of
per-task counts undercounts by at most N / (capacity + 1) overall, N the
total number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def _shrink(counters: dict, capacity: int) -> dict:
    if len(counters) <= capacity:
        return counters
    # Subtract the (capacity+1)-th largest count from every counter, drop the non-positive.
    cut = sorted(counters.values(), reverse=True)[capacity]
    return {k: v - cut for k, v in counters.items() if v > cut}


def misra_gries_batches(column: str, capacity: int):
    """A `mapInArrow` body emitting one (value, count) summary per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict = {}
        for batch in batches:
            counts = pc.value_counts(batch.column(column))
            values = counts.field("values").to_pylist()
            ns = counts.field("counts").to_pylist()
            for v, n in zip(values, ns):
                if v is None:
                    continue
                counters[v] = counters.get(v, 0) + n
            counters = _shrink(counters, capacity)
        yield pa.RecordBatch.from_pydict(
            {"value": list(counters.keys()), "count": list(counters.values())},
            schema=pa.schema([pa.field("value", pa.string()), pa.field("count", pa.int64())]),
        )

    return run
