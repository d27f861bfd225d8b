"""Consumer jobs over the reduced trace topic: validation, compaction, audits and reports.

Each public function takes `(spark, folder)` where `folder` holds the topic
tables and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracefold.operators import feed as fd
from tracefold.sources import tables
from tracefold.sources.keyed_table import KeyedTable


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_trace_feed(spark, tables.table_path(folder, "trace_feed"))


def validate_trace_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine received trace records that break the producer's schema, one reason each.

    Valid records and the quarantine are written as separate tables; the
    quarantine is returned as read back.
    """
    valid, rejected = fd.split_trace_feed(_feed(spark, folder))
    out = tables.run_folder(spark, "validate_trace_feed")
    tables.write_table(valid, f"{out}/valid")
    tables.write_table(rejected, f"{out}/rejected")
    return tables.read_back(spark, f"{out}/rejected", rejected)


LATEST_STATE_COLUMNS = ["trace_id", "record_offset", "trace_count", "end_time_ms", "duration_ns", "span_count"]


def latest_trace_state_table(spark: SparkSession, path: str) -> KeyedTable:
    """The compacted trace table: latest record per trace id, with how many versions were seen."""
    return KeyedTable(spark, path, keys=["trace_id"], order="record_offset", count_column="versions")


def feed_state_rows(feed: DataFrame) -> DataFrame:
    return feed.select(
        "trace_id", "record_offset", "trace_count", "end_time_ms", "duration_ns", fd.span_count().alias("span_count")
    )


def latest_trace_state(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the trace topic into a table keyed by trace id (newest record wins)."""
    table = latest_trace_state_table(spark, tables.run_folder(spark, "latest_trace_state"))
    return table.merge(feed_state_rows(_feed(spark, folder))).select(*LATEST_STATE_COLUMNS, "versions")


def foreign_span_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose span list belongs (partly) to other traces than the record's id."""
    return fd.foreign_span_records(_feed(spark, folder))


def feed_operation_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per (operation, app) in the latest record of each trace, weighted by trace_count."""
    return fd.operation_requests(fd.latest_per_trace(_feed(spark, folder)))


def feed_duration_recheck(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's duration recomputed from its bounds; stale and negative flags."""
    return fd.duration_recheck(_feed(spark, folder))


def trace_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-record summary lines, written to a report table and returned as read back."""
    report = fd.trace_summary(_feed(spark, folder))
    out = tables.run_folder(spark, "trace_summary_report")
    tables.write_table(report, out)
    return tables.read_back(spark, out, report)


def span_detail_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-span lines of every record, in start order."""
    return fd.span_details(_feed(spark, folder))


# ---------------------------------------------------------------- DuckDB statements of the same results

FEED_DURATION_RECHECK_SQL = """
SELECT record_offset, trace_id, duration_ns,
       end_time_ms * 1000000 - (start_time.seconds * 1000000000 + start_time.nano_adjust) AS recomputed_ns,
       duration_ns <> end_time_ms * 1000000 - (start_time.seconds * 1000000000 + start_time.nano_adjust) AS stale,
       end_time_ms * 1000000 - (start_time.seconds * 1000000000 + start_time.nano_adjust) < 0 AS negative
FROM trace_feed
"""

VALIDATE_TRACE_FEED_SQL = """
SELECT record_offset, trace_id,
  CASE WHEN span_list IS NULL THEN 'null_span_list'
       WHEN len(span_list) = 0 THEN 'empty_span_list'
       WHEN len(list_filter(span_list, lambda s: s IS NULL OR s.span_id IS NULL OR s.trace_id IS NULL
              OR s.start_time IS NULL OR s.operation_name IS NULL OR s.hostname IS NULL OR s.app_name IS NULL)) > 0
         THEN 'null_span_field'
       WHEN start_time.seconds * 1000000000 + start_time.nano_adjust
              <> list_min(list_transform(span_list, lambda s: s.start_time.seconds * 1000000000 + s.start_time.nano_adjust))
         OR end_time_ms <> list_max(list_transform(span_list, lambda s: s.end_time_ms))
         THEN 'bounds_mismatch' END AS reason
FROM trace_feed
WHERE reason IS NOT NULL
"""

LATEST_TRACE_STATE_SQL = """
SELECT trace_id, arg_max(record_offset, record_offset) AS record_offset,
       arg_max(trace_count, record_offset) AS trace_count,
       arg_max(end_time_ms, record_offset) AS end_time_ms,
       arg_max(duration_ns, record_offset) AS duration_ns,
       arg_max({'n': len(span_list)::INTEGER}, record_offset).n AS span_count,
       count(*) AS versions
FROM trace_feed GROUP BY trace_id
"""

FOREIGN_SPAN_RECORDS_SQL = """
WITH f AS (
  SELECT record_offset, trace_id, len(span_list)::INTEGER AS spans,
         list_filter(span_list, lambda s: s.trace_id IS NULL OR s.trace_id <> trace_id) AS foreign_list
  FROM trace_feed
)
SELECT record_offset, trace_id, spans, len(foreign_list)::INTEGER AS foreign_spans,
       list_sort(list_distinct(list_filter(list_transform(foreign_list, lambda s: s.trace_id), lambda t: t IS NOT NULL))) AS foreign_ids
FROM f WHERE len(foreign_list) > 0
"""

FEED_OPERATION_REQUESTS_SQL = """
WITH latest AS (
  SELECT trace_id, arg_max({'tc': trace_count, 'sl': span_list}, record_offset) AS r FROM trace_feed GROUP BY trace_id
), spans AS (
  SELECT r.tc AS trace_count, unnest(r.sl) AS s FROM latest
)
SELECT s.operation_name AS operation_name, s.app_name AS app_name, count(*) AS records,
       sum(s.request_count)::BIGINT AS requests,
       sum(s.request_count::BIGINT * trace_count)::BIGINT AS weighted_requests
FROM spans GROUP BY 1, 2
"""

TRACE_SUMMARY_REPORT_SQL_KEYS = """
SELECT record_offset, trace_id, len(span_list)::INTEGER AS span_count, trace_count FROM trace_feed
"""

SPAN_DETAIL_REPORT_SQL_KEYS = """
WITH e AS (
  SELECT record_offset, trace_id AS record_trace_id, unnest(span_list) AS s, generate_subscripts(span_list, 1) AS i
  FROM trace_feed
)
SELECT record_offset,
       (row_number() OVER (PARTITION BY record_offset
          ORDER BY s.start_time.seconds * 1000000000 + s.start_time.nano_adjust NULLS FIRST, i) - 1)::INTEGER AS position,
       record_trace_id, s.trace_id AS span_trace_id,
       (s.start_time.seconds * 1000000000 + s.start_time.nano_adjust) // 1000000 AS start_ms,
       s.end_time_ms AS end_ms, s.operation_name AS operation_name, s.request_count AS request_count
FROM e
"""
