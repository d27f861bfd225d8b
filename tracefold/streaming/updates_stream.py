"""The record-by-record update feed as a continuous job with expiring state.

The batch operators run once per micro-batch inside `foreachBatch`. The state
carried from batch to batch is small and expires by event time: the merged
operations of every trace in a still-open window, the running reduction of every
(window, shape) in a still-open window, and the stream clock. Windows close under
the exact single-clock late rule, so the feed equals the batch feed row for row,
and each batch's outputs and state are written under its batch id with overwrite,
so a replayed batch reproduces its own files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracefold import schemas
from tracefold.operators import spans as sp
from tracefold.operators import updates as up
from tracefold.sources import tables
from tracefold.streaming import jobs as sj


def updates_batch_writer(out: str, window_ms: int = sp.WINDOW_MS, grace_ms: int = sp.GRACE_MS):
    """foreachBatch body of the update feed: batch operators continued from carried state."""
    clock_table = sj.CarriedTable(os.path.join(out, "_clock"))
    ops_table = sj.CarriedTable(os.path.join(out, "_ops"))
    groups_table = sj.CarriedTable(os.path.join(out, "_groups"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = sj.previous_clock(spark, clock_table, batch_id)
        valid = sp.assign_windows(sp.records_to_spans(sp.valid_span_records(batch)), window_ms)
        timed = sj.timed_batch(valid, prev).persist()
        snaps = None
        try:
            accepted = timed.filter(F.col("window_end_ms") > F.col("stream_time_ms") - F.lit(grace_ms)).drop(
                "stream_time_ms"
            )
            ops = ops_table.before(spark, batch_id)
            groups = groups_table.before(spark, batch_id)
            snaps = up.trace_snapshots(accepted, carried_ops=ops).persist()
            sj.write_batch(up.reduced_trace_updates(snaps, carried_groups=groups), os.path.join(out, "updates"), batch_id)
            clock = timed.agg(F.max("event_time_ms")).first()[0]
            clock = prev if clock is None else (clock if prev is None else max(clock, prev))
            still_open = F.lit(True) if clock is None else (
                F.col("window_start_ms") + F.lit(window_ms) > F.lit(clock - grace_ms)
            )
            ops_table.write(up.carry_ops(accepted, ops).filter(still_open), batch_id)
            groups_table.write(up.carry_groups(snaps, groups).filter(still_open), batch_id)
            sj.write_clock(timed, prev, clock_table, batch_id)
        finally:
            timed.unpersist()
            if snaps is not None:
                snaps.unpersist()

    return write


def updates_schema(spark: SparkSession) -> T.StructType:
    empty = sp.assign_windows(sp.records_to_spans(sp.valid_span_records(spark.createDataFrame([], schemas.SPAN_RECORDS))))
    return up.reduced_trace_updates(up.trace_snapshots(empty)).schema


def reconstruct_trace_updates_stream_job(records: DataFrame, out: str, available_now: bool = True):
    """The update feed over a stream of span records, equal to the batch feed."""
    writer = records.writeStream.foreachBatch(updates_batch_writer(out)).option(
        "checkpointLocation", os.path.join(out, "_checkpoint")
    )
    return sj.run(writer, available_now)


def reconstruct_trace_updates_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = tables.run_folder(spark, "reconstruct_trace_updates_stream")
    records = sj.read_stream(spark, tables.table_path(folder, "span_records"), schemas.SPAN_RECORDS, max_bytes_per_trigger=sj.BATCH_BYTES)
    reconstruct_trace_updates_stream_job(records, out)
    return sj.read_batches(spark, os.path.join(out, "updates"), updates_schema(spark))
