"""Record-by-record update feeds: the trace and its reduction as they stand after each span.

A streaming reduction that forwards every update emits, for each accepted span
s of trace t in window w, the snapshot of t over its spans with seq <= s, and
then the running reduction of that snapshot's (window, shape) group. Here both
feeds are computed in batch with no per-group collection of records:

1. For each span s, the operations of t already seen at s (first arrival <= s)
   are listed; these (s, operation) pairs are exactly the merged spans of the
   snapshots, so their number is the size of the output, not a cross product.
2. The state of each (w, t, operation) at s (least start, greatest end, number
   of records) is a running aggregate read off at s: the pairs are unioned with
   the operation's own records and one window in arrival order fills them in.
3. Snapshot spans are grouped per s; the reduction of snapshots per
   (w, shape) is another window, ordered by seq.

Every key holds the event-time window, so a task never sorts more for one key
than what arrived for it in a few seconds of event time.

The output itself grows with the square of a trace's records per window; that
is the nature of an update feed, which is why `final` reconstruction is the
default elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefold.functions.columns import NANOS_PER_MS
from tracefold.operators.traces import shape_of, sorted_trace_spans

_WT = ["window_start_ms", "trace_id"]
_WTO = ["window_start_ms", "trace_id", "operation_name"]


_FIRST_FIELDS = ("span_id", "duration_ms", "hostname", "app_name", "request_count")

# Layout of carried operation state: one row per (window, trace, operation) seen in
# earlier input, standing for all its records (`weight` of them).
CARRIED_OPS = [*_WTO, "seq", "start_ns", "end_ms", *_FIRST_FIELDS, "weight"]


def snapshot_spans(
    accepted: DataFrame,
    carried_ops: DataFrame | None = None,
) -> DataFrame:
    """One row per (span s, operation of its trace already seen at s): the merged span at s.

    `carried_ops` (layout `CARRIED_OPS`) continues traces from earlier input:
    each row acts as one record at the operation's first arrival that already
    holds the bounds and record count seen so far.
    """
    records = accepted.select(*_WTO, "seq", "start_ns", "end_ms", *_FIRST_FIELDS, F.lit(1).cast("long").alias("weight"))
    if carried_ops is not None:
        records = records.unionByName(carried_ops.select(*CARRIED_OPS))
    first = records.groupBy(*_WTO).agg(
        F.min("seq").alias("first_seq"),
        F.min_by(F.struct(*_FIRST_FIELDS), "seq").alias("_first"),
    )
    points = (
        accepted.select(*_WT, F.col("seq").alias("at_seq"))
        .join(first.select(*_WTO, "first_seq"), _WT)
        .filter(F.col("first_seq") <= F.col("at_seq"))
        .select(*_WTO, F.col("at_seq").alias("seq"), F.lit(True).alias("_is_point"))
    )
    union = records.select(*_WTO, "seq", "start_ns", "end_ms", "weight", F.lit(False).alias("_is_point")).unionByName(
        points, allowMissingColumns=True
    )
    so_far = Window.partitionBy(*_WTO).orderBy("seq").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    state = union.withColumns(
        {"_start": F.min("start_ns").over(so_far), "_end": F.max("end_ms").over(so_far), "_n": F.sum("weight").over(so_far)}
    ).filter(F.col("_is_point"))
    return state.join(first, _WTO).select(
        *_WTO,
        F.col("seq").alias("at_seq"),
        "first_seq",
        F.col("_first.span_id").alias("span_id"),
        F.col("_start").alias("start_ns"),
        F.col("_end").alias("end_ms"),
        F.col("_first.duration_ms").alias("duration_ms"),
        (F.col("_first.request_count") + F.col("_n") - F.lit(1)).alias("request_count"),
        F.col("_first.hostname").alias("hostname"),
        F.col("_first.app_name").alias("app_name"),
    )


def carry_ops(accepted: DataFrame, carried_ops: DataFrame | None = None) -> DataFrame:
    """Operation state after `accepted` (and earlier state): the `CARRIED_OPS` layout."""
    records = accepted.select(*_WTO, "seq", "start_ns", "end_ms", *_FIRST_FIELDS, F.lit(1).cast("long").alias("weight"))
    if carried_ops is not None:
        records = records.unionByName(carried_ops.select(*CARRIED_OPS))
    merged = records.groupBy(*_WTO).agg(
        F.min("seq").alias("seq"),
        F.min("start_ns").alias("start_ns"),
        F.max("end_ms").alias("end_ms"),
        F.min_by(F.struct(*_FIRST_FIELDS), "seq").alias("_first"),
        F.sum("weight").alias("weight"),
    )
    return merged.select(*_WTO, "seq", "start_ns", "end_ms", *[F.col(f"_first.{c}").alias(c) for c in _FIRST_FIELDS], "weight")


def trace_snapshots(
    accepted: DataFrame,
    carried_ops: DataFrame | None = None,
) -> DataFrame:
    """One row per accepted span: its trace over the spans that arrived up to it."""
    entry = F.struct(
        "first_seq", "operation_name", "hostname", "app_name", "span_id", "start_ns", "end_ms", "duration_ms", "request_count"
    )
    snaps = snapshot_spans(accepted, carried_ops).groupBy(*_WT, "at_seq").agg(
        F.min("start_ns").alias("start_ns"),
        F.max("end_ms").alias("end_ms"),
        F.count(F.lit(1)).cast("int").alias("span_count"),
        F.array_sort(F.collect_list(entry)).alias("_entries"),
    )
    return snaps.select(
        F.col("at_seq").alias("seq"),
        *_WT,
        "start_ns",
        "end_ms",
        (F.col("end_ms") * F.lit(NANOS_PER_MS) - F.col("start_ns")).alias("duration_ns"),
        "span_count",
        shape_of(F.col("_entries")).alias("shape"),
        sorted_trace_spans(F.col("_entries"), F.col("trace_id")).alias("spans"),
    )


# Layout of carried reduction state: one row per (window, shape) seen in earlier
# input: the earliest snapshot (seq, trace id, duration), bounds and snapshot count.
CARRIED_GROUPS = ["window_start_ms", "shape", "seq", "trace_id", "duration_ns", "start_ns", "end_ms", "weight"]


def reduced_trace_updates(
    snapshots: DataFrame,
    carried_groups: DataFrame | None = None,
) -> DataFrame:
    """For each snapshot, the running reduction of its (window, shape) group up to it.

    trace_count counts snapshots (so a trace seen twice with the same shape
    counts twice); trace id and duration are those of the group's earliest
    snapshot; spans are the current snapshot's. Nothing is retracted.
    `carried_groups` (layout `CARRIED_GROUPS`) continues groups from earlier input.
    """
    rows = snapshots.withColumn("weight", F.lit(1).cast("long")).withColumn("_carried", F.lit(False))
    if carried_groups is not None:
        rows = rows.unionByName(
            carried_groups.select(*CARRIED_GROUPS).withColumn("_carried", F.lit(True)), allowMissingColumns=True
        )
    so_far = Window.partitionBy("window_start_ms", "shape").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = rows.withColumns(
        {
            "trace_count": F.sum("weight").over(so_far),
            "_start": F.min("start_ns").over(so_far),
            "_end": F.max("end_ms").over(so_far),
            "_rep": F.min(F.struct("seq", "trace_id", "duration_ns")).over(so_far),
        }
    ).filter(~F.col("_carried"))
    return scanned.select(
        "seq",
        "window_start_ms",
        "shape",
        F.col("_rep.trace_id").alias("trace_id"),
        "trace_count",
        F.col("_start").alias("start_ns"),
        F.col("_end").alias("end_ms"),
        F.col("_rep.duration_ns").alias("duration_ns"),
        "spans",
    )


def carry_groups(snapshots: DataFrame, carried_groups: DataFrame | None = None) -> DataFrame:
    """Reduction state after `snapshots` (and earlier state): the `CARRIED_GROUPS` layout."""
    rows = snapshots.select(
        "window_start_ms", "shape", "seq", "trace_id", "duration_ns", "start_ns", "end_ms", F.lit(1).cast("long").alias("weight")
    )
    if carried_groups is not None:
        rows = rows.unionByName(carried_groups.select(*CARRIED_GROUPS))
    g = rows.groupBy("window_start_ms", "shape").agg(
        F.min(F.struct("seq", "trace_id", "duration_ns")).alias("_rep"),
        F.min("start_ns").alias("start_ns"),
        F.max("end_ms").alias("end_ms"),
        F.sum("weight").alias("weight"),
    )
    return g.select("window_start_ms", "shape", "_rep.seq", "_rep.trace_id", "_rep.duration_ns", "start_ns", "end_ms", "weight")
