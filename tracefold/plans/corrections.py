"""Repair a published trace table once late spans are known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.operators import spans as sp
from tracefold.operators import traces as tr
from tracefold.plans import reconstruction as rc
from tracefold.sources import tables

KEYS = ["window_start_ms", "shape"]


def _reduced(spans: DataFrame) -> DataFrame:
    return tr.reduce_traces(tr.assemble_traces(tr.merge_spans(spans.drop("late", "stream_time_ms"))))


def trace_corrections(flagged: DataFrame) -> DataFrame:
    """Reduced traces to add, replace or remove so that late spans count too.

    `flagged` holds windowed spans with their `late` mark. Only windows with a
    late span can change, so only those are reconstructed, once without and once
    with the late ones.
    """
    touched = flagged.join(flagged.filter("late").select("window_start_ms").distinct(), "window_start_ms", "left_semi")
    complete = _reduced(touched)
    values = [c for c in complete.columns if c not in KEYS]
    old = _reduced(touched.filter(~F.col("late"))).select(*KEYS, F.struct(*values).alias("old"))
    new = complete.select(*KEYS, F.struct(*values).alias("new"))
    action = F.when(F.col("old").isNull(), "add").when(F.col("new").isNull(), "remove").otherwise("replace")
    return (
        old.join(new, KEYS, "full_outer")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(*KEYS, action.alias("action"), F.col("old.trace_count").alias("old_trace_count"), *[F.col(f"new.{c}").alias(c) for c in values])
    )


def apply_corrections(traces: DataFrame, corrections: DataFrame) -> DataFrame:
    """The trace table with its corrections; applying them again changes nothing."""
    kept = traces.join(corrections.select(*KEYS), KEYS, "left_anti").select(*traces.columns)
    return kept.unionByName(corrections.filter(F.col("action") != "remove").select(*traces.columns))


def late_trace_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find the corrections that late spans call for, and write the corrected trace table beside them."""
    records = tables.read_span_records(spark, tables.table_path(folder, "span_records"))
    flagged = tables.stored(sp.flag_late(rc.windowed_spans(records)), "flagged-spans")
    corrections = tables.stored(trace_corrections(flagged), "trace-corrections")
    published = _reduced(flagged.filter(~F.col("late")))
    tables.write_traces(apply_corrections(published, corrections), f"{tables.run_folder(spark, 'corrected-traces')}/traces")
    return corrections


LATE_TRACE_CORRECTIONS_SQL = f"""
WITH published AS ({rc.RECONSTRUCT_TRACES_SQL}), complete AS ({rc.RECONSTRUCT_TRACES_ALL_SPANS_SQL})
SELECT coalesce(p.window_start_ms, c.window_start_ms) AS window_start_ms, coalesce(p.shape, c.shape) AS shape,
       CASE WHEN p.trace_count IS NULL THEN 'add' WHEN c.trace_count IS NULL THEN 'remove' ELSE 'replace' END AS action,
       p.trace_count AS old_trace_count, c.trace_id, c.trace_count, c.start_ns, c.end_ms, c.duration_ns, c.overall_request_count, c.spans
FROM published p FULL JOIN complete c ON p.window_start_ms = c.window_start_ms AND p.shape = c.shape
WHERE (p.trace_id, p.trace_count, p.start_ns, p.end_ms, p.duration_ns, p.overall_request_count, p.spans)
  IS DISTINCT FROM (c.trace_id, c.trace_count, c.start_ns, c.end_ms, c.duration_ns, c.overall_request_count, c.spans)
"""
