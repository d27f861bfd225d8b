"""What a deployment changed in the patterns of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.functions.columns import NANOS_PER_MS, ZERO_TRACE_ID, floor_div, is_zero_trace
from tracefold.operators import spans as sp
from tracefold.operators.patterns import nearest_earlier
from tracefold.sources import tables

HOUR_MS = 3_600_000


def pattern_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each pattern of requests that is new after the first hour, the most similar earlier one, and the operations that came and went.

    A pattern is the set of operations of a whole trace, which counts in the hour (UTC) of its earliest start.
    """
    records = tables.read_span_records(spark, tables.table_path(folder, "span_records"))
    spans = sp.valid_span_records(records).filter((F.col("start_ns") > 0) & ~is_zero_trace("trace_id"))
    traces = spans.groupBy("trace_id").agg(F.min("start_ns").alias("start_ns"), F.array_sort(F.collect_set("operation_name")).alias("operations"))
    hourly = traces.groupBy("operations", (floor_div("start_ns", HOUR_MS * NANOS_PER_MS) * HOUR_MS).alias("hour")).agg(F.count(F.lit(1)).alias("traces"))
    return nearest_earlier(hourly).select(
        "operations", F.col("hour").alias("hour_start_ms"), "traces", "nearest", "similarity",
        F.when(F.col("nearest").isNull(), F.col("operations")).otherwise(F.array_except("operations", "nearest")).alias("added"),
        F.array_except("nearest", "operations").alias("removed"),
    )


PATTERN_CHANGES_SQL = f"""
WITH spans AS (
  SELECT trace_id, operation_name, start_time.seconds * 1000000000 + start_time.nano_adjust AS start_ns
  FROM span_records
  WHERE trace_id IS NOT NULL AND trace_id <> '{ZERO_TRACE_ID}' AND operation_name IS NOT NULL
    AND start_time.seconds * 1000000000 + start_time.nano_adjust > 0
),
traces AS (
  SELECT trace_id, min(start_ns) // 3600000000000 * 3600000 AS hour, list_sort(list(DISTINCT operation_name)) AS operations
  FROM spans GROUP BY trace_id
),
hourly AS (SELECT operations, hour, count(*) AS traces FROM traces GROUP BY ALL),
fresh AS (
  SELECT operations, min(hour) AS hour, arg_min(traces, hour) AS traces FROM hourly GROUP BY operations
  HAVING min(hour) > (SELECT min(hour) FROM hourly)
),
pairs AS (
  SELECT f.operations, h.operations AS old, sum(h.traces) AS past,
         len(list_intersect(f.operations, h.operations)) / len(list_distinct(list_concat(f.operations, h.operations))) AS similarity
  FROM fresh f JOIN hourly h ON h.hour < f.hour GROUP BY f.operations, h.operations
),
best AS (
  SELECT * FROM pairs WHERE similarity > 0
  QUALIFY row_number() OVER (PARTITION BY operations ORDER BY similarity DESC, past DESC, old) = 1
)
SELECT operations, f.hour::BIGINT AS hour_start_ms, f.traces, b.old AS nearest, coalesce(b.similarity, 0) AS similarity,
       CASE WHEN b.old IS NULL THEN operations ELSE list_filter(operations, lambda x: NOT list_contains(b.old, x)) END AS added,
       list_filter(b.old, lambda x: NOT list_contains(operations, x)) AS removed
FROM fresh f LEFT JOIN best b USING (operations)
"""
