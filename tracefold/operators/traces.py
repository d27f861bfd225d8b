"""Trace reconstruction: merge repeated operations, assemble traces, reduce by call shape.

Input is windowed canonical spans (`window_start_ms` plus the columns of
`tracefold.schemas.SPANS`). Arrival order (`seq`) decides every "first" and
"last": Spark has no record order, so it is always an explicit column.

Shuffles: merge groups by (window, trace, operation), assembly by (window,
trace) and reduction by (window, shape). Each is a partial + final aggregate,
so a hot trace or a popular shape is folded map-side before it is shuffled.
Assembly collects one trace's merged spans, which are bounded by its number of
distinct operations, not by its number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.functions.columns import NANOS_PER_MS

_SPAN_VALUE_FIELDS = ("span_id", "duration_ms", "hostname", "app_name", "request_count")


def merge_spans(windowed: DataFrame, window_cols: tuple[str, ...] = ("window_start_ms",)) -> DataFrame:
    """One span per (window, trace, operation name).

    Bounds widen (least start, greatest end). The request count is the first
    arrival's plus one per further record (not a sum). Id, duration, host and
    app stay those of the first arrival.
    """
    first = F.min_by(F.struct(*_SPAN_VALUE_FIELDS), "seq")
    merged = windowed.groupBy(*window_cols, "trace_id", "operation_name").agg(
        F.min("start_ns").alias("start_ns"),
        F.max("end_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("_n"),
        first.alias("_first"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return _merged_columns(merged, window_cols)


def fold_spans(windowed: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """`merge_spans` in a form that later spans can be folded into: pass the result as `earlier`."""
    rows = windowed.select(
        "window_start_ms", "trace_id", "operation_name", "start_ns", "end_ms", F.lit(1).cast("long").alias("_n"),
        F.struct(*_SPAN_VALUE_FIELDS).alias("_first"), F.col("seq").alias("first_seq"), F.col("seq").alias("last_seq"),
    )
    if earlier is not None:
        rows = rows.unionByName(earlier)
    return rows.groupBy("window_start_ms", "trace_id", "operation_name").agg(
        F.min("start_ns").alias("start_ns"),
        F.max("end_ms").alias("end_ms"),
        F.sum("_n").alias("_n"),
        F.min_by("_first", "first_seq").alias("_first"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )


def folded_as_merged(folded: DataFrame) -> DataFrame:
    """The result of `fold_spans` with the columns of `merge_spans`."""
    return _merged_columns(folded, ("window_start_ms",))


def _merged_columns(merged: DataFrame, window_cols: tuple[str, ...]) -> DataFrame:
    return merged.select(
        *window_cols,
        "trace_id",
        "operation_name",
        F.col("_first.span_id").alias("span_id"),
        "start_ns",
        "end_ms",
        F.col("_first.duration_ms").alias("duration_ms"),
        (F.col("_first.request_count") + F.col("_n") - F.lit(1)).alias("request_count"),
        F.col("_first.hostname").alias("hostname"),
        F.col("_first.app_name").alias("app_name"),
        "first_seq",
        "last_seq",
    )


def _merged_entry() -> Column:
    # Sorting these structs orders merged spans by first arrival (first_seq is unique).
    return F.struct(
        "first_seq",
        "operation_name",
        "hostname",
        "app_name",
        "span_id",
        "start_ns",
        "end_ms",
        "duration_ms",
        "request_count",
    )


def shape_of(entries: Column) -> Column:
    """Call shape: (operation, host, app) of each merged span, in the entries' order."""
    return F.transform(
        entries,
        lambda e: F.struct(
            e["operation_name"].alias("operation_name"),
            e["hostname"].alias("hostname"),
            e["app_name"].alias("app_name"),
        ),
    )


def assemble_traces(
    merged: DataFrame, keep_spans: bool = True, window_cols: tuple[str, ...] = ("window_start_ms",)
) -> DataFrame:
    """One trace per (window, trace id) with bounds, duration (ns) and shape.

    `_entries` keeps the merged spans in first-arrival order for reduction;
    pass `keep_spans=False` when only the trace header is needed.
    """
    aggs = [
        F.min("start_ns").alias("start_ns"),
        F.max("end_ms").alias("end_ms"),
        F.count(F.lit(1)).cast("int").alias("span_count"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.sum("request_count").alias("requests"),
        F.array_sort(F.collect_list(_merged_entry())).alias("_entries"),
    ]
    traces = merged.groupBy(*window_cols, "trace_id").agg(*aggs)
    traces = traces.select(
        *window_cols,
        "trace_id",
        "start_ns",
        "end_ms",
        (F.col("end_ms") * F.lit(NANOS_PER_MS) - F.col("start_ns")).alias("duration_ns"),
        "span_count",
        shape_of(F.col("_entries")).alias("shape"),
        "first_seq",
        "last_seq",
        F.lit(1).cast("long").alias("overall_request_count"),
        F.lit(1).cast("long").alias("trace_count"),
        "requests",
        "_entries",
    )
    return traces if keep_spans else traces.drop("_entries")


def sorted_trace_spans(entries: Column, trace_id: Column) -> Column:
    """Output spans of a trace, sorted by start (ns) with ties in first-arrival order."""
    keyed = F.array_sort(
        F.transform(entries, lambda e: F.struct(e["start_ns"].alias("k"), e["first_seq"].alias("q"), e.alias("e")))
    )
    return F.transform(
        keyed,
        lambda x: F.struct(
            x["e"]["span_id"].alias("span_id"),
            trace_id.alias("trace_id"),
            x["e"]["start_ns"].alias("start_ns"),
            x["e"]["end_ms"].alias("end_ms"),
            x["e"]["duration_ms"].alias("duration_ms"),
            x["e"]["operation_name"].alias("operation_name"),
            x["e"]["request_count"].alias("request_count"),
            x["e"]["hostname"].alias("hostname"),
            x["e"]["app_name"].alias("app_name"),
        ),
    )


def reduce_traces(traces: DataFrame, window_cols: tuple[str, ...] = ("window_start_ms",)) -> DataFrame:
    """One counted representative per (window, shape).

    trace_count = traces of that shape; bounds widen; trace id and duration come
    from the trace that arrived first (least first_seq); the span list from the
    trace that was updated last (greatest last_seq), sorted by start.
    """
    reduced = traces.groupBy(*window_cols, "shape").agg(
        F.count(F.lit(1)).alias("trace_count"),
        F.min("start_ns").alias("start_ns"),
        F.max("end_ms").alias("end_ms"),
        F.min_by(F.struct("trace_id", "duration_ns"), "first_seq").alias("_rep"),
        F.max_by(F.struct(F.col("trace_id").alias("tid"), F.col("_entries").alias("entries")), "last_seq").alias("_last"),
    )
    return reduced.select(
        *window_cols,
        "shape",
        F.col("_rep.trace_id").alias("trace_id"),
        "trace_count",
        "start_ns",
        "end_ms",
        F.col("_rep.duration_ns").alias("duration_ns"),
        F.lit(1).cast("long").alias("overall_request_count"),
        sorted_trace_spans(F.col("_last.entries"), F.col("_last.tid")).alias("spans"),
    )
