"""Span validation, event time, tumbling windows and the late-data rule.

Reconstruction works on a canonical span row (`tracefold.schemas.SPANS`):
`seq` is the arrival order, `start_ns` the exact start in nanoseconds and
`end_ms` the end in epoch milliseconds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.functions.columns import floor_div, ns_to_ms, timestamp_ns, window_start_ms
from tracefold.operators.prefix_scan import Running, prefix_scan
from tracefold.sources.tables import stored

WINDOW_MS = 4_000
GRACE_MS = 2_000
DAY_MS = 86_400_000

# Reasons a span record cannot take part in reconstruction, in the order they are tested.
REJECT_REASONS = ("null_trace_id", "null_start", "negative_start", "null_operation")


def reject_reason(trace_id: str = "trace_id", start_time: str = "start_time", start_ns: str = "start_ns", operation: str = "operation_name") -> F.Column:
    """First reason that applies to a span record, or null for a valid one."""
    return (
        F.when(F.col(trace_id).isNull(), F.lit("null_trace_id"))
        .when(F.col(start_time).isNull(), F.lit("null_start"))
        .when(F.col(start_ns) < 0, F.lit("negative_start"))
        .when(F.col(operation).isNull(), F.lit("null_operation"))
    )


def with_reject_reason(records: DataFrame, fallback_ns: F.Column | None = None) -> DataFrame:
    """Span records with `start_ns` and the rejection `reason` (null when valid).

    A record without a start is rejected unless `fallback_ns` names a column
    (say, the publish time in ns) to stand in for it; the wall clock is never read.
    """
    start = timestamp_ns("start_time")
    if fallback_ns is not None:
        start = F.coalesce(start, fallback_ns)
        records = records.withColumn("start_time", F.coalesce(F.col("start_time"), F.struct(
            floor_div(fallback_ns, 1_000_000_000).alias("seconds"),
            F.pmod(fallback_ns, F.lit(1_000_000_000)).cast("int").alias("nano_adjust"),
        )))
    return records.withColumn("start_ns", start).withColumn("reason", reject_reason())


def split_span_records(records: DataFrame, fallback_ns: F.Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(valid records with start_ns, quarantine of (record_offset, reason))."""
    staged = with_reject_reason(records, fallback_ns)
    valid = staged.filter(F.col("reason").isNull()).drop("reason")
    rejected = staged.filter(F.col("reason").isNotNull()).select("record_offset", "reason")
    return valid, rejected


def valid_span_records(records: DataFrame) -> DataFrame:
    return split_span_records(records)[0]


def records_to_spans(valid_records: DataFrame) -> DataFrame:
    """Canonical spans from valid span records (`seq` = record_offset)."""
    return valid_records.select(
        F.col("record_offset").alias("seq"),
        "trace_id",
        "span_id",
        "start_ns",
        F.col("end_time_ms").alias("end_ms"),
        "duration_ms",
        "operation_name",
        F.col("request_count").cast("long").alias("request_count"),
        "hostname",
        "app_name",
    )


def assign_windows(spans: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Add `event_time_ms` (start floored to ms) and the epoch-aligned tumbling window."""
    return (
        spans.withColumn("event_time_ms", ns_to_ms("start_ns"))
        .withColumn("window_start_ms", window_start_ms("event_time_ms", size_ms))
        .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
    )


def with_stream_time(windowed: DataFrame, seq: str = "seq", bucket_width: int | None = None) -> DataFrame:
    """Add `stream_time_ms`: the largest event time among rows with order <= this row's.

    This is the clock of a single-partition stream: it moves with every record.
    It is computed as a two-level prefix scan, so no task sorts the whole table;
    by default the bucket width is picked from the range of `seq`.
    """
    return prefix_scan(windowed, [], seq, [Running("stream_time_ms", "max", "event_time_ms")], bucket_width)


def window_closings(windowed: DataFrame, grace_ms: int = GRACE_MS, window_ms: int = WINDOW_MS, seq: str = "seq", by: Sequence[str] = ()) -> DataFrame:
    """(*by, window_start_ms, closed_seq): the arrival that closes each window, for windows that something closed.

    Rows that differ in the columns `by`, which must not be null, have clocks of their own.

    A window closes when the first span arrives whose event time is `grace_ms` or
    more after its end. So it is enough to know the first arrival in each short slot
    of event time, and the least of those from a window's closing time on. Both are
    as long as the data's range of time, not as its number of spans.
    """
    slot = math.gcd(window_ms, grace_ms)
    at = (floor_div("event_time_ms", slot) * slot).alias("at")
    firsts = windowed.groupBy(*by, at).agg(F.min(seq).alias("seq"))
    start = window_start_ms("at", window_ms)
    none = F.lit(None).cast("long")
    row = lambda at, seq, window: F.struct((-at).alias("before"), seq.alias("seq"), window.alias("window_start_ms"))
    # A slot's own arrival, and a question at the time that closes its window.
    points = firsts.select(*by, F.inline(F.array(row(F.col("at"), F.col("seq"), none), row(start + window_ms + grace_ms, none, start))))
    closed = prefix_scan(points, by, "before", [Running("closed_seq", "min", "seq")], DAY_MS, frame="peers")
    closed = closed.filter(F.col("window_start_ms").isNotNull() & F.col("closed_seq").isNotNull())
    return stored(closed.groupBy(*by, "window_start_ms").agg(F.min("closed_seq").alias("closed_seq")), "window-closings")


def flag_late(windowed: DataFrame, grace_ms: int = GRACE_MS, window_ms: int = WINDOW_MS, seq: str = "seq", by: Sequence[str] = ()) -> DataFrame:
    """Add `late`: the span arrived after its window, of `window_ms`, had closed.

    The table of closings is written first, so Spark knows its size when it plans
    the join: spans stay where they are unless that table is too large to broadcast.
    """
    closings = window_closings(windowed, grace_ms, window_ms, seq, by)
    joined = windowed.join(closings, [*by, "window_start_ms"], "left")
    return joined.withColumn("late", F.coalesce(F.col(seq) >= F.col("closed_seq"), F.lit(False))).drop("closed_seq")


def drop_late_spans(windowed: DataFrame, grace_ms: int | None = GRACE_MS, window_ms: int = WINDOW_MS, seq: str = "seq") -> DataFrame:
    """Keep spans whose window is still open by the exact single-clock rule.

    With `grace_ms=None` nothing is dropped (a closed history).
    """
    if grace_ms is None:
        return windowed
    return flag_late(windowed, grace_ms, window_ms, seq).filter(~F.col("late")).drop("late")


def late_spans(windowed: DataFrame, grace_ms: int = GRACE_MS, seq: str = "seq") -> DataFrame:
    """The spans the late rule drops, with the stream time and how late their window was.

    The stream time needs a scan in arrival order, so select few columns first.
    """
    timed = with_stream_time(windowed, seq)
    return timed.filter(F.col("window_end_ms") <= F.col("stream_time_ms") - F.lit(grace_ms)).withColumn(
        "lateness_ms", F.col("stream_time_ms") - F.col("window_end_ms")
    )
