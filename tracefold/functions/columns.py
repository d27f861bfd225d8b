"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. Time arithmetic is done on integers: nanosecond starts do not
fit a double exactly, so a `/` would round.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NANOS_PER_MS = 1_000_000
NANOS_PER_SECOND = 1_000_000_000

# The trace id a span carries when its context was lost: 32 zero characters.
ZERO_TRACE_ID = "0" * 32


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: str | Column, b: str | Column | int) -> Column:
    """Integral division (SQL `div`), truncating toward zero."""
    b = F.lit(b) if isinstance(b, int) else col(b)
    return F.call_function("div", col(a), b)


def floor_div(a: str | Column, b: int) -> Column:
    """Exact floor division of a long by a positive constant."""
    a = col(a)
    return int_div(a - F.pmod(a, F.lit(b)), b)


def timestamp_ns(ts: str | Column, nanos_field: str = "nano_adjust") -> Column:
    """Epoch nanoseconds of a `{seconds, nano_adjust}` record (null if it is null)."""
    ts = col(ts)
    return ts["seconds"] * F.lit(NANOS_PER_SECOND) + ts[nanos_field].cast("long")


def ns_to_ms(ns: str | Column) -> Column:
    """Floor of nanoseconds to milliseconds."""
    return floor_div(ns, NANOS_PER_MS)


def window_start_ms(event_time_ms: str | Column, size_ms: int) -> Column:
    """Start of the epoch-aligned, half-open tumbling window holding the time."""
    return floor_div(event_time_ms, size_ms) * F.lit(size_ms)


def is_zero_trace(trace_id: str | Column) -> Column:
    return col(trace_id) == F.lit(ZERO_TRACE_ID)


def ms_to_timestamp(ms: str | Column) -> Column:
    return F.timestamp_millis(col(ms))


def timestamp_to_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp, floored."""
    return floor_div(F.unix_micros(col(ts)), 1000)
