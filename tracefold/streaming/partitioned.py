"""Trace reconstruction from a live topic with several partitions.

A topic keeps its records in order within a partition only. So each partition has a
clock of its own, the latest event time among its records so far, and it decides
which of its spans are late. A window is reduced once the clocks of all partitions
have passed its end and the grace period; from then on any span of it is late. The
result therefore depends neither on how partitions interleave nor on where
micro-batches end.

Between micro-batches only the clocks and the merged spans of open windows remain.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.operators import spans as sp
from tracefold.operators import traces as tr
from tracefold.sources.topic_records import span_records
from tracefold.streaming.jobs import CarriedTable, run, write_batch


def partition_batch_writer(out: str, partitions: int, window_ms: int = sp.WINDOW_MS, grace_ms: int = sp.GRACE_MS):
    """foreachBatch body for span records of a topic with this number of partitions.

    Writes the reduced traces of windows that closed, keyed by the representative's
    id, and invalid records with a reason. Offsets must rise within each partition
    from one micro-batch to the next.
    """
    clocks, folded = CarriedTable(os.path.join(out, "_clocks")), CarriedTable(os.path.join(out, "_open"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = sp.with_reject_reason(span_records(batch)).persist()
        try:
            rejected = staged.filter(F.col("reason").isNotNull()).select("partition", F.col("record_offset").alias("offset"), "reason")
            write_batch(rejected, os.path.join(out, "rejected"), batch_id)
            valid = staged.filter(F.col("reason").isNull())
            # Arrival order over all partitions: by offset, then by partition.
            ordered = F.col("record_offset") * partitions + F.col("partition")
            spans = sp.records_to_spans(valid.withColumn("record_offset", ordered)).withColumn("partition", F.pmod("seq", F.lit(partitions)).cast("int"))
            windowed = sp.assign_windows(spans, window_ms)
            flagged = sp.flag_late(windowed, grace_ms, window_ms, by=["partition"])

            latest = windowed.groupBy("partition").agg(F.max("event_time_ms").alias("clock"))
            before = clocks.before(spark, batch_id)
            if before is not None:
                flagged = flagged.join(F.broadcast(before), "partition", "left")
                flagged = flagged.withColumn("late", F.col("late") | F.coalesce(F.col("window_end_ms") <= F.col("clock") - grace_ms, F.lit(False)))
                latest = latest.unionByName(before).groupBy("partition").agg(F.max("clock").alias("clock"))
            clocks.write(latest, batch_id)
            seen, slowest = clocks.before(spark, batch_id + 1).agg(F.count(F.lit(1)), F.min("clock")).first()

            merged = tr.fold_spans(flagged.filter(~F.col("late")), folded.before(spark, batch_id)).persist()
            closed = F.col("window_start_ms") + window_ms + grace_ms <= F.lit(slowest if seen == partitions else None).cast("long")
            closed = F.coalesce(closed, F.lit(False))
            folded.write(merged.filter(~closed), batch_id)
            reduced = tr.reduce_traces(tr.assemble_traces(tr.folded_as_merged(merged.filter(closed))))
            write_batch(reduced.sortWithinPartitions("trace_id"), os.path.join(out, "traces"), batch_id)
            merged.unpersist()
        finally:
            staged.unpersist()

    return write


def partitioned_traces_job(topic: DataFrame, out: str, partitions: int, available_now: bool = True):
    """Reduced traces of a stream of topic records (partition, offset, value), continued from its checkpoint.

    `out` gets the folders `traces` and `rejected`.
    """
    writer = topic.writeStream.foreachBatch(partition_batch_writer(out, partitions)).option("checkpointLocation", os.path.join(out, "_checkpoint"))
    return run(writer, available_now)
