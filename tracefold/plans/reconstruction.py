"""Trace reconstruction jobs over the span topic.

Each public function here takes `(spark, folder)` where `folder` holds the
topic tables, and returns the job's result as a DataFrame. The SQL constants
state the same results in DuckDB's dialect over the raw tables; the tests run
both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.operators import spans as sp
from tracefold.operators import traces as tr
from tracefold.sources import tables

TRACE_COLUMNS = [
    "window_start_ms",
    "trace_id",
    "start_ns",
    "end_ms",
    "duration_ns",
    "span_count",
    "shape",
    "first_seq",
    "last_seq",
    "overall_request_count",
    "trace_count",
]


# ---------------------------------------------------------------- composable stages


def windowed_spans(records: DataFrame, window_ms: int = sp.WINDOW_MS) -> DataFrame:
    """Valid span records as canonical spans stamped with event time and window."""
    return sp.assign_windows(sp.records_to_spans(sp.valid_span_records(records)), window_ms)


def accepted_spans(windowed: DataFrame, grace_ms: int | None = sp.GRACE_MS, window_ms: int = sp.WINDOW_MS) -> DataFrame:
    return sp.drop_late_spans(windowed, grace_ms, window_ms)


def reconstruct(
    spans: DataFrame, window_ms: int = sp.WINDOW_MS, grace_ms: int | None = sp.GRACE_MS, mode: str = "final"
) -> DataFrame:
    """Canonical spans to reduced traces: windows, late rule, merge, assemble, reduce.

    `mode="final"` reduces every finished trace once, so trace_count is a
    number of traces. `mode="updates"` gives the record-by-record feed: one
    running (window, shape) result per accepted span, with a `seq` column.
    """
    accepted = accepted_spans(sp.assign_windows(spans, window_ms), grace_ms, window_ms)
    if mode == "updates":
        from tracefold.operators import updates as up

        return up.reduced_trace_updates(up.trace_snapshots(accepted))
    if mode != "final":
        raise ValueError(f"unknown mode {mode!r}")
    return tr.reduce_traces(tr.assemble_traces(tr.merge_spans(accepted)))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_span_records(spark, tables.table_path(folder, "span_records"))


def merged_spans_of(spark: SparkSession, folder: str, grace_ms: int | None = sp.GRACE_MS) -> DataFrame:
    return tr.merge_spans(accepted_spans(windowed_spans(_records(spark, folder)), grace_ms))


def traces_of(spark: SparkSession, folder: str, grace_ms: int | None = sp.GRACE_MS, keep_spans: bool = False) -> DataFrame:
    return tr.assemble_traces(merged_spans_of(spark, folder, grace_ms), keep_spans=keep_spans)


def reduced_traces_of(spark: SparkSession, folder: str, grace_ms: int | None = sp.GRACE_MS) -> DataFrame:
    return tr.reduce_traces(tr.assemble_traces(merged_spans_of(spark, folder, grace_ms)))


# ---------------------------------------------------------------- jobs


def validate_span_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine span records reconstruction cannot use, one reason each.

    Writes the valid records and the quarantine as two tables and returns the
    quarantine as read back.
    """
    valid, rejected = sp.split_span_records(_records(spark, folder))
    out = tables.run_folder(spark, "validate_span_records")
    tables.write_table(valid, f"{out}/valid")
    tables.write_table(rejected, f"{out}/rejected")
    return tables.read_back(spark, f"{out}/rejected", rejected)


def span_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid span with its event time and 4-second tumbling window."""
    w = windowed_spans(_records(spark, folder))
    return w.select(
        F.col("seq").alias("record_offset"), "trace_id", "start_ns", "event_time_ms", "window_start_ms", "window_end_ms"
    )


def late_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Valid spans whose window closed (2 s grace) before they arrived."""
    late = sp.late_spans(windowed_spans(_records(spark, folder)))
    return late.select(F.col("seq").alias("record_offset"), "window_start_ms", "stream_time_ms", "lateness_ms")


def merge_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Merged spans per (window, trace, operation) of the accepted spans."""
    return merged_spans_of(spark, folder)


def assemble_traces(spark: SparkSession, folder: str) -> DataFrame:
    """One trace per (window, trace id) with bounds, duration and call shape."""
    return traces_of(spark, folder).select(*TRACE_COLUMNS)


def reconstruct_traces(spark: SparkSession, folder: str) -> DataFrame:
    """The reconstruction job: quarantine invalid spans, write reduced traces keyed by id.

    Returns the reduced traces as read back from the written table.
    """
    valid, rejected = sp.split_span_records(_records(spark, folder))
    reduced = reconstruct(sp.records_to_spans(valid))
    out = tables.run_folder(spark, "reconstruct_traces")
    tables.write_table(rejected, f"{out}/rejected")
    tables.write_traces(reduced, f"{out}/traces")
    return tables.read_back(spark, f"{out}/traces", reduced)


def reconstruct_traces_all_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruction of a closed history: no span is dropped as late."""
    return reduced_traces_of(spark, folder, grace_ms=None)


def window_reconstruction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per window: valid spans, late spans, merged spans, traces and reduced traces."""
    tables.shared_folder(spark)
    # Both the per-window counts and the merge chain read the flagged spans: run the late rule once.
    flagged = sp.flag_late(windowed_spans(_records(spark, folder))).checkpoint()
    per_window = flagged.groupBy("window_start_ms").agg(
        F.count(F.lit(1)).alias("spans"), F.count(F.when(F.col("late"), 1)).alias("late")
    )
    merged = tr.merge_spans(flagged.filter(~F.col("late")).drop("late"))
    traces = tr.assemble_traces(merged, keep_spans=False)
    # One chain of aggregates: per (window, shape) the traces and their merged spans,
    # then per window; the counts of every stage fall out of it.
    shapes = traces.groupBy("window_start_ms", "shape").agg(
        F.count(F.lit(1)).alias("n"), F.sum("span_count").alias("m")
    )
    r = shapes.groupBy("window_start_ms").agg(
        F.sum("m").alias("merged_spans"),
        F.sum("n").alias("traces"),
        F.count(F.lit(1)).alias("reduced"),
        F.max("n").alias("max_trace_count"),
    )
    joined = per_window.join(r, "window_start_ms", "left")
    return joined.select(
        "window_start_ms",
        "spans",
        "late",
        F.coalesce("merged_spans", F.lit(0)).alias("merged_spans"),
        F.coalesce("traces", F.lit(0)).alias("traces"),
        F.coalesce("reduced", F.lit(0)).alias("reduced"),
        "max_trace_count",
    )


# ---------------------------------------------------------------- DuckDB statements of the same results

_WINDOWED_SQL = """
valid AS (
  SELECT record_offset AS seq, trace_id, span_id,
         start_time.seconds * 1000000000 + start_time.nano_adjust AS start_ns,
         end_time_ms AS end_ms, duration_ms, operation_name,
         request_count::BIGINT AS request_count, hostname, app_name
  FROM span_records
  WHERE trace_id IS NOT NULL AND start_time IS NOT NULL
    AND start_time.seconds * 1000000000 + start_time.nano_adjust >= 0
    AND operation_name IS NOT NULL
),
windowed AS (
  SELECT *, start_ns // 1000000 AS event_time_ms,
         (start_ns // 1000000) // 4000 * 4000 AS window_start_ms,
         (start_ns // 1000000) // 4000 * 4000 + 4000 AS window_end_ms
  FROM valid
)
"""

_TIMED_SQL = """
timed AS (
  SELECT *, max(event_time_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time_ms
  FROM windowed
),
accepted AS (SELECT * FROM timed WHERE window_end_ms > stream_time_ms - 2000)
"""

_VALID_SPANS_SQL = _WINDOWED_SQL + "," + _TIMED_SQL

_MERGE_SQL = """
merged AS (
  SELECT window_start_ms, trace_id, operation_name,
         arg_min({{'v': span_id}}, seq).v AS span_id,
         min(start_ns) AS start_ns, max(end_ms) AS end_ms,
         arg_min({{'v': duration_ms}}, seq).v AS duration_ms,
         arg_min({{'v': request_count}}, seq).v + count(*) - 1 AS request_count,
         arg_min({{'v': hostname}}, seq).v AS hostname,
         arg_min({{'v': app_name}}, seq).v AS app_name,
         min(seq) AS first_seq, max(seq) AS last_seq
  FROM {source} GROUP BY window_start_ms, trace_id, operation_name
)
"""

_TRACE_SQL = """
traces AS (
  SELECT window_start_ms, trace_id, min(start_ns) AS start_ns, max(end_ms) AS end_ms,
         max(end_ms) * 1000000 - min(start_ns) AS duration_ns,
         count(*)::INTEGER AS span_count,
         list({'operation_name': operation_name, 'hostname': hostname, 'app_name': app_name} ORDER BY first_seq) AS shape,
         min(first_seq) AS first_seq, max(last_seq) AS last_seq,
         1::BIGINT AS overall_request_count, 1::BIGINT AS trace_count,
         list({'span_id': span_id, 'trace_id': trace_id, 'start_ns': start_ns, 'end_ms': end_ms,
               'duration_ms': duration_ms, 'operation_name': operation_name, 'request_count': request_count,
               'hostname': hostname, 'app_name': app_name} ORDER BY start_ns, first_seq) AS spans
  FROM merged GROUP BY window_start_ms, trace_id
)
"""

_REDUCE_SQL = """
SELECT window_start_ms, shape,
       arg_min(trace_id, first_seq) AS trace_id, count(*) AS trace_count,
       min(start_ns) AS start_ns, max(end_ms) AS end_ms,
       arg_min(duration_ns, first_seq) AS duration_ns, 1::BIGINT AS overall_request_count,
       arg_max(spans, last_seq) AS spans
FROM traces GROUP BY window_start_ms, shape
"""

SPAN_WINDOWS_SQL = "WITH " + _WINDOWED_SQL + """
SELECT seq AS record_offset, trace_id, start_ns, event_time_ms, window_start_ms, window_end_ms FROM windowed
"""

LATE_SPANS_SQL = "WITH " + _VALID_SPANS_SQL + """
SELECT seq AS record_offset, window_start_ms, stream_time_ms, stream_time_ms - window_end_ms AS lateness_ms
FROM timed WHERE window_end_ms <= stream_time_ms - 2000
"""

VALIDATE_SPAN_RECORDS_SQL = """
SELECT record_offset,
  CASE WHEN trace_id IS NULL THEN 'null_trace_id'
       WHEN start_time IS NULL THEN 'null_start'
       WHEN start_time.seconds * 1000000000 + start_time.nano_adjust < 0 THEN 'negative_start'
       WHEN operation_name IS NULL THEN 'null_operation' END AS reason
FROM span_records
WHERE trace_id IS NULL OR start_time IS NULL OR operation_name IS NULL
   OR start_time.seconds * 1000000000 + start_time.nano_adjust < 0
"""

MERGE_SPANS_SQL = "WITH " + _VALID_SPANS_SQL + "," + _MERGE_SQL.format(source="accepted") + "SELECT * FROM merged"

ASSEMBLE_TRACES_SQL = (
    "WITH " + _VALID_SPANS_SQL + "," + _MERGE_SQL.format(source="accepted") + "," + _TRACE_SQL
    + "SELECT window_start_ms, trace_id, start_ns, end_ms, duration_ns, span_count, shape, first_seq, last_seq, "
    "overall_request_count, trace_count FROM traces"
)

RECONSTRUCT_TRACES_SQL = (
    "WITH " + _VALID_SPANS_SQL + "," + _MERGE_SQL.format(source="accepted") + "," + _TRACE_SQL + _REDUCE_SQL
)

RECONSTRUCT_TRACES_ALL_SPANS_SQL = (
    "WITH " + _VALID_SPANS_SQL + "," + _MERGE_SQL.format(source="windowed") + "," + _TRACE_SQL + _REDUCE_SQL
)

WINDOW_RECONSTRUCTION_SUMMARY_SQL = (
    "WITH " + _VALID_SPANS_SQL + "," + _MERGE_SQL.format(source="accepted") + "," + _TRACE_SQL
    + ", reduced AS (" + _REDUCE_SQL + """),
per_window AS (
  SELECT window_start_ms, count(*) AS spans,
         count(*) FILTER (WHERE window_end_ms <= stream_time_ms - 2000) AS late
  FROM timed GROUP BY window_start_ms
)
SELECT p.window_start_ms, p.spans, p.late,
  coalesce((SELECT count(*) FROM merged m WHERE m.window_start_ms = p.window_start_ms), 0) AS merged_spans,
  coalesce((SELECT count(*) FROM traces t WHERE t.window_start_ms = p.window_start_ms), 0) AS traces,
  coalesce((SELECT count(*) FROM reduced r WHERE r.window_start_ms = p.window_start_ms), 0) AS reduced,
  (SELECT max(trace_count) FROM reduced r WHERE r.window_start_ms = p.window_start_ms) AS max_trace_count
FROM per_window p
"""
)
