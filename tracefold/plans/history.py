"""Jobs that keep the past: every state of merged spans, and latency summaries of past periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracefold.functions.columns import NANOS_PER_MS, floor_div
from tracefold.operators import spans as sp
from tracefold.plans import reconstruction as rc
from tracefold.sources import tables

SLOT_MS = 600_000
#: Size of a summary. Its ranks are off by less than 0.5% of the values with a chance of 99%.
SKETCH_SIZE = 800


def span_history(accepted: DataFrame) -> DataFrame:
    """Every state of the merged spans of accepted spans, with the arrivals from and up to which it held.

    The rows that hold at an arrival are the merged spans of all spans up to it. There
    is one row for each span, so the history of a trace grows with its spans, while a
    feed of whole traces grows with their square.
    """
    operation = Window.partitionBy("window_start_ms", "trace_id", "operation_name").orderBy("seq")
    so_far = operation.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = lambda c: F.first(c).over(so_far)
    return accepted.select(
        F.col("seq").alias("valid_from_seq"),
        F.lead("seq").over(operation).alias("valid_to_seq"),
        "window_start_ms",
        "trace_id",
        "operation_name",
        first("span_id").alias("span_id"),
        F.min("start_ns").over(so_far).alias("start_ns"),
        F.max("end_ms").over(so_far).alias("end_ms"),
        first("duration_ms").alias("duration_ms"),
        (first("request_count") + F.count(F.lit(1)).over(so_far) - 1).alias("request_count"),
        first("hostname").alias("hostname"),
        first("app_name").alias("app_name"),
        first("seq").alias("first_seq"),
    )


def as_of(history: DataFrame, seq: int) -> DataFrame:
    """The merged spans as they stood after the arrival `seq`."""
    return history.filter((F.col("valid_from_seq") <= seq) & (F.col("valid_to_seq").isNull() | (F.col("valid_to_seq") > seq)))


def merged_span_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that each merged span of the span table went through."""
    records = tables.read_span_records(spark, tables.table_path(folder, "span_records"))
    return span_history(rc.accepted_spans(rc.windowed_spans(records)))


MERGED_SPAN_HISTORY_SQL = "WITH " + rc._VALID_SPANS_SQL + """
SELECT seq AS valid_from_seq, lead(seq) OVER w AS valid_to_seq, window_start_ms, trace_id, operation_name,
       first_value(span_id) OVER w AS span_id, min(start_ns) OVER w AS start_ns, max(end_ms) OVER w AS end_ms,
       first_value(duration_ms) OVER w AS duration_ms, first_value(request_count) OVER w + count(*) OVER w - 1 AS request_count,
       first_value(hostname) OVER w AS hostname, first_value(app_name) OVER w AS app_name, first_value(seq) OVER w AS first_seq
FROM accepted WINDOW w AS (PARTITION BY window_start_ms, trace_id, operation_name ORDER BY seq)
"""


def latency_summaries(spans: DataFrame, slot_ms: int = SLOT_MS) -> DataFrame:
    """(operation_name, slot_start_ms, spans, sketch): one summary of bounded size for each operation and slot of time.

    `spans` has operation_name, start_ns and duration_ms.
    """
    slot = (floor_div("start_ns", slot_ms * NANOS_PER_MS) * slot_ms).alias("slot_start_ms")
    return spans.groupBy("operation_name", slot).agg(
        F.count(F.lit(1)).alias("spans"), F.kll_sketch_agg_bigint("duration_ms", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def merged_summaries(kept: DataFrame, added: DataFrame) -> DataFrame:
    """The kept summaries with those of further spans; no span is read again."""
    both = kept.unionByName(added)
    return both.groupBy("operation_name", "slot_start_ms").agg(F.sum("spans").alias("spans"), F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))


def period_percentiles(summaries: DataFrame, slots: int = 6, slot_ms: int = SLOT_MS) -> DataFrame:
    """Percentiles of each operation in every run of `slots` slots that holds any of its spans, from summaries alone."""
    starts = F.sequence(F.col("slot_start_ms") - (slots - 1) * slot_ms, F.col("slot_start_ms"), F.lit(slot_ms).cast("long"))
    periods = summaries.select("operation_name", "spans", "sketch", F.explode(starts).alias("period_start_ms"))
    merged = periods.groupBy("operation_name", "period_start_ms").agg(F.sum("spans").alias("spans"), F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    at = lambda rank: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
    return merged.select("operation_name", "period_start_ms", "spans", at(0.5).alias("p50_ms"), at(0.95).alias("p95_ms"), at(0.99).alias("p99_ms"))


def operation_latency_history(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly latency percentiles of each operation, every ten minutes, from a kept table of summaries."""
    records = tables.read_span_records(spark, tables.table_path(folder, "span_records"))
    spans = sp.valid_span_records(records).filter(F.col("start_ns") > 0)
    return period_percentiles(tables.stored(latency_summaries(spans), "latency-summaries"))
