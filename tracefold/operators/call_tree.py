"""Who called whom inside a trace, and where its time goes.

Spans carry no parent id, but a call lies within the time of its caller. So a
span's caller is the shortest span of its trace that encloses it. Walking a trace
backwards from its end, always into the callee that ended last, gives the critical
path: the calls that set the trace's length.

One shuffle brings the spans of each trace together, sorted so that every span
comes after those that enclose it. Both passes over a trace are sequential, so they
are done in Python, for many traces of a batch at a time. A task holds one trace and
one batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREE = (
    "trace_id string, record_offset long, operation_name string, start_ns long, end_ns long, "
    "caller_offset long, caller_operation string, depth int, callees long, self_ns long, critical_ns long"
)


def callers(starts: list[int], ends: list[int]) -> list[int]:
    """For each span of a trace, the place of its caller, -1 without one.

    Spans come by start, then by descending end, then by arrival, so only earlier
    ones enclose a span. Of equally short ones the later in this order is the caller.
    """
    out, running = [], []
    for i, (start, end) in enumerate(zip(starts, ends)):
        running = [j for j in running if ends[j] >= start]
        best, shortest = -1, None
        for j in running:
            length = ends[j] - starts[j]
            if ends[j] >= end and (shortest is None or length <= shortest):
                best, shortest = j, length
        out.append(best)
        running.append(i)
    return out


def own_times(starts: list[int], ends: list[int], callees: list[list[int]]) -> list[int]:
    """For each span, the time in which none of its callees, given by start, runs."""
    out = []
    for start, end, below in zip(starts, ends, callees):
        free, reached = end - start, start
        for j in below:
            free -= max(0, ends[j] - max(starts[j], reached))
            reached = max(reached, ends[j])
        out.append(free)
    return out


def critical_times(starts: list[int], ends: list[int], callees: list[list[int]], root: int) -> list[int]:
    """For each span, its time on the critical path that starts at the end of `root`; 0 beside the path."""
    out, waiting = [0] * len(starts), [root]
    while waiting:
        i = waiting.pop()
        moment, own = ends[i], ends[i] - starts[i]
        for j in sorted(callees[i], key=lambda j: -ends[j]):
            if ends[j] <= moment and ends[j] > starts[j]:
                own -= ends[j] - starts[j]
                moment = starts[j]
                waiting.append(j)
        out[i] = own
    return out


def trace_rows(trace: str, offsets: list, names: list, starts: list[int], ends: list[int]) -> list[tuple]:
    """Rows of `TREE` for one trace: its spans, and the trace itself as caller of those without one."""
    caller = callers(starts, ends)
    n = len(caller)
    callees: list[list[int]] = [[] for _ in range(n + 1)]
    depth = []
    for i, j in enumerate(caller):
        callees[j].append(i)  # -1 is the trace
        depth.append(0 if j < 0 else depth[j] + 1)
    starts, ends = [*starts, starts[0]], [*ends, max(ends)]
    own, critical = own_times(starts, ends, callees), critical_times(starts, ends, callees, n)
    rows = [
        (trace, offsets[i], names[i], starts[i], ends[i], offsets[j] if j >= 0 else None, names[j] if j >= 0 else None, depth[i], len(callees[i]), own[i], critical[i])
        for i, j in enumerate(caller)
    ]
    return [*rows, (trace, None, None, starts[n], ends[n], None, None, None, len(callees[n]), own[n], critical[n])]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of batches sorted by `key` in tables that hold all rows of each of their keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        if held and held[0].column(key)[0] != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        last = keys[len(keys) - 1]
        if keys[0] == last:
            held.append(batch)
            continue
        cut = keys.index(last).as_py()
        yield pa.Table.from_batches([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def call_trees(spans: DataFrame) -> DataFrame:
    """Rows of `TREE` for spans (trace_id, record_offset, operation_name, start_ns, end_ns, content).

    Of spans with equal `content` in a trace only the first counts. There is one row
    for each span, and one without a record_offset for each trace, from its earliest
    start to its latest end. An end must not lie before its start.
    """
    schema = pa.schema(
        [(n, pa.string() if t == "string" else pa.int32() if t == "int" else pa.int64()) for n, t in (f.split() for f in TREE.split(", "))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "trace_id"):
            columns = {c: table.column(c).to_pylist() for c in table.column_names}
            traces, content = columns["trace_id"], columns["content"]
            rows, begin = [], 0
            while begin < len(traces):
                stop, seen, kept = begin, set(), []
                while stop < len(traces) and traces[stop] == traces[begin]:
                    if content[stop] not in seen:
                        seen.add(content[stop])
                        kept.append(stop)
                    stop += 1
                rows += trace_rows(traces[begin], *([columns[c][i] for i in kept] for c in ("record_offset", "operation_name", "start_ns", "end_ns")))
                begin = stop
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    together = spans.select("trace_id", "record_offset", "operation_name", "start_ns", "end_ns", "content").repartition("trace_id")
    return together.sortWithinPartitions("trace_id", "start_ns", F.desc("end_ns"), "record_offset").mapInArrow(run, TREE)
