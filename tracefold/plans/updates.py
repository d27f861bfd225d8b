"""Update-feed jobs: per-span trace snapshots, the running reduction, and its keyed table.

Each public function takes `(spark, folder)` where `folder` holds the topic
tables and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.operators import updates as up
from tracefold.plans import reconstruction as rc
from tracefold.sources import tables
from tracefold.sources.keyed_table import KeyedTable

REDUCED_TABLE_COLUMNS = [
    "window_start_ms",
    "shape",
    "trace_id",
    "trace_count",
    "start_ns",
    "end_ms",
    "duration_ns",
    "last_seq",
]


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_span_records(spark, tables.table_path(folder, "span_records"))


def snapshots_of(spark: SparkSession, folder: str) -> DataFrame:
    # The accepted spans feed three branches of the snapshot plan, whose column
    # sets differ, so Spark cannot reuse one exchange for them: write them to the
    # shared folder once instead of running the late rule three times.
    accepted = tables.stored(rc.accepted_spans(rc.windowed_spans(_records(spark, folder))), "accepted-spans")
    return up.trace_snapshots(accepted)


def trace_updates(spark: SparkSession, folder: str) -> DataFrame:
    """For every accepted span, its trace as it stands right after that span arrived."""
    return snapshots_of(spark, folder).select(
        "seq", "window_start_ms", "trace_id", "start_ns", "end_ms", "duration_ns", "span_count", "shape"
    )


def reconstruct_trace_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The record-by-record reduction: one running (window, shape) result per accepted span."""
    return up.reduced_trace_updates(snapshots_of(spark, folder))


def reduced_trace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the update feed into a table keyed by (window, shape); the newest update wins."""
    updates = reconstruct_trace_updates(spark, folder)
    table = KeyedTable(spark, tables.run_folder(spark, "reduced_trace_table"), ["window_start_ms", "shape"], "last_seq")
    batch = updates.select(*REDUCED_TABLE_COLUMNS[:-1], F.col("seq").alias("last_seq"))
    return table.merge(batch).select(*REDUCED_TABLE_COLUMNS)


# ---------------------------------------------------------------- DuckDB statements of the same results

_SNAPSHOTS_SQL = (
    "WITH "
    + rc._VALID_SPANS_SQL
    + """,
pairs AS (
  SELECT s.seq AS at_seq, r.window_start_ms, r.trace_id, r.operation_name, r.seq, r.span_id, r.start_ns, r.end_ms,
         r.duration_ms, r.request_count, r.hostname, r.app_name
  FROM accepted s JOIN accepted r
    ON r.window_start_ms = s.window_start_ms AND r.trace_id = s.trace_id AND r.seq <= s.seq
),
m AS (
  SELECT at_seq, window_start_ms, trace_id, operation_name,
         arg_min({'v': span_id}, seq).v AS span_id, min(start_ns) AS start_ns, max(end_ms) AS end_ms,
         arg_min({'v': duration_ms}, seq).v AS duration_ms,
         arg_min({'v': request_count}, seq).v + count(*) - 1 AS request_count,
         arg_min({'v': hostname}, seq).v AS hostname, arg_min({'v': app_name}, seq).v AS app_name,
         min(seq) AS first_seq
  FROM pairs GROUP BY at_seq, window_start_ms, trace_id, operation_name
),
snap AS (
  SELECT at_seq AS seq, window_start_ms, trace_id, min(start_ns) AS start_ns, max(end_ms) AS end_ms,
         max(end_ms) * 1000000 - min(start_ns) AS duration_ns, count(*)::INTEGER AS span_count,
         list({'operation_name': operation_name, 'hostname': hostname, 'app_name': app_name} ORDER BY first_seq) AS shape,
         list({'span_id': span_id, 'trace_id': trace_id, 'start_ns': start_ns, 'end_ms': end_ms,
               'duration_ms': duration_ms, 'operation_name': operation_name, 'request_count': request_count,
               'hostname': hostname, 'app_name': app_name} ORDER BY start_ns, first_seq) AS spans
  FROM m GROUP BY at_seq, window_start_ms, trace_id
)
"""
)

TRACE_UPDATES_SQL = _SNAPSHOTS_SQL + """
SELECT seq, window_start_ms, trace_id, start_ns, end_ms, duration_ns, span_count, shape FROM snap
"""

_RECONSTRUCT_TRACE_UPDATES_BODY = """
upd AS (
  SELECT a.seq, a.window_start_ms, a.shape, arg_min(b.trace_id, b.seq) AS trace_id, count(*) AS trace_count,
         min(b.start_ns) AS start_ns, max(b.end_ms) AS end_ms, arg_min(b.duration_ns, b.seq) AS duration_ns,
         any_value(a.spans) AS spans
  FROM snap a JOIN snap b ON b.window_start_ms = a.window_start_ms AND b.shape = a.shape AND b.seq <= a.seq
  GROUP BY a.seq, a.window_start_ms, a.shape
)
"""

RECONSTRUCT_TRACE_UPDATES_SQL = _SNAPSHOTS_SQL + "," + _RECONSTRUCT_TRACE_UPDATES_BODY + "SELECT * FROM upd"

REDUCED_TRACE_TABLE_SQL = _SNAPSHOTS_SQL + "," + _RECONSTRUCT_TRACE_UPDATES_BODY + """
SELECT window_start_ms, shape, arg_max(trace_id, seq) AS trace_id, arg_max(trace_count, seq) AS trace_count,
       arg_max(start_ns, seq) AS start_ns, arg_max(end_ms, seq) AS end_ms, arg_max(duration_ns, seq) AS duration_ns,
       max(seq) AS last_seq
FROM upd GROUP BY window_start_ms, shape
"""
