"""Jobs on the calls inside traces: call trees, critical paths, repeated calls and causes of slow requests.

They take whole traces, without windows or a late rule, and leave out spans whose
trace id or start is missing. Re-delivered copies count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracefold.functions.columns import NANOS_PER_MS, is_zero_trace
from tracefold.operators import spans as sp
from tracefold.operators.call_tree import call_trees
from tracefold.operators.prefix_scan import Running, prefix_scan
from tracefold.operators.stats import content_digest
from tracefold.plans.analytics import SPAN_CONTENT_COLUMNS
from tracefold.sources import tables

#: Traces of one kind are ranked by length in slices of about 17 ms.
LENGTH_SLICE_NS = 1 << 24


def trees_of(spark: SparkSession, folder: str) -> DataFrame:
    """Call trees of all traces in a folder's span table."""
    records = tables.read_span_records(spark, tables.table_path(folder, "span_records"))
    spans = sp.valid_span_records(records.withColumn("content", content_digest(SPAN_CONTENT_COLUMNS))).filter((F.col("start_ns") > 0) & ~is_zero_trace("trace_id"))
    return call_trees(spans.withColumn("end_ns", F.greatest("start_ns", F.col("end_time_ms") * NANOS_PER_MS)))


def trace_call_tree(spark: SparkSession, folder: str) -> DataFrame:
    """For every span, the span that called it, its depth in the tree and its number of callees."""
    spans = trees_of(spark, folder).filter(F.col("record_offset").isNotNull())
    return spans.select("record_offset", "trace_id", "operation_name", "caller_offset", "caller_operation", "depth", "callees")


def trace_critical_path(spark: SparkSession, folder: str) -> DataFrame:
    """For every span and every trace, its own time and its time on the critical path."""
    length = (F.col("end_ns") - F.col("start_ns")).alias("length_ns")
    return trees_of(spark, folder).select("trace_id", "record_offset", "operation_name", length, "self_ns", "critical_ns")


def repeated_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Operations that one caller runs again and again, with the time that this takes."""
    calls = trees_of(spark, folder).filter(F.col("caller_offset").isNotNull())
    group = ["caller_offset", "caller_operation", "operation_name"]
    before = Window.partitionBy(*group).orderBy("start_ns", "record_offset").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start_ns", F.max("end_ns").over(before))
    covered = calls.withColumn("covered", F.greatest(F.col("end_ns") - reached, F.lit(0)))
    groups = covered.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.sum("covered").alias("covered"))
    repeating = F.col("n") > 1
    found = groups.groupBy("caller_operation", "operation_name").agg(
        F.count(F.lit(1)).alias("callers"),
        F.count_if(repeating).alias("repeating_callers"),
        F.sum("n").alias("calls"),
        F.max("n").alias("max_calls"),
        F.sum(F.when(repeating, F.col("covered"))).alias("repeat_ns"),
    )
    return found.filter(F.col("repeating_callers") > 0)


def tail_latency_causes(spark: SparkSession, folder: str) -> DataFrame:
    """For each kind of request, the mean critical time of its operations in the slowest twentieth of traces and in the others.

    A trace's kind is the operation that starts first. A null operation stands for
    the time in which no span of the trace ran.
    """
    trees = tables.stored(trees_of(spark, folder), "call-trees")
    is_span = F.col("record_offset").isNotNull()
    traces = trees.groupBy("trace_id").agg(
        F.min_by(F.when(is_span, F.col("operation_name")), F.when(is_span, F.struct("start_ns", "record_offset"))).alias("entry_operation"),
        F.max(F.when(~is_span, F.col("end_ns") - F.col("start_ns"))).alias("length_ns"),
    )
    ranked = prefix_scan(tables.stored(traces, "traces"), ["entry_operation"], "length_ns", [Running("shorter", "sum", F.lit(1))], LENGTH_SLICE_NS, frame="before")
    kinds = traces.groupBy("entry_operation").agg(F.count(F.lit(1)).alias("traces"))
    # A trace is slow if it is longer than the one at rank ceil(19 n / 20), so if that many are shorter.
    slow = F.coalesce("shorter", F.lit(0)) >= F.ceil(F.col("traces") * 19 / 20)
    judged = tables.stored(ranked.join(kinds, "entry_operation").select("trace_id", "entry_operation", "traces", slow.alias("slow")), "judged")
    counts = judged.groupBy("entry_operation").agg(F.count_if("slow").alias("slow_traces")).filter(F.col("slow_traces") > 0)
    sums = trees.join(judged, "trace_id").groupBy("entry_operation", "traces", "operation_name").agg(
        F.sum(F.when(F.col("slow"), F.col("critical_ns")).otherwise(0)).alias("slow_ns"), F.sum(F.when(F.col("slow"), 0).otherwise(F.col("critical_ns"))).alias("other_ns")
    )
    return sums.join(counts, "entry_operation").select(
        "entry_operation", "operation_name", "traces", "slow_traces",
        (F.col("slow_ns") / F.col("slow_traces")).alias("slow_mean_ns"), (F.col("other_ns") / (F.col("traces") - F.col("slow_traces"))).alias("other_mean_ns"),
    )
