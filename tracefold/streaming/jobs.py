"""Continuous forms of the jobs, on Structured Streaming.

Any streaming DataFrame with the columns of a topic table can be the source: a
file stream (`read_stream`), or a topic read by `tracefold.sources.kafka`.

Exactly-once output comes from Spark's checkpoints. Single-output queries use
the file sink (its commit log makes it exactly-once). Jobs with two outputs
use `foreachBatch` and write each micro-batch to a folder named by its batch
id with overwrite, so a batch replayed after a failure replaces its own files
instead of adding to them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracefold import schemas
from tracefold.functions.columns import ns_to_ms
from tracefold.operators import feed as fd
from tracefold.operators import ingest as ig
from tracefold.operators import spans as sp
from tracefold.operators import traces as tr
from tracefold.sources import tables

BATCH_FOLDER = "batch_id"

#: Size of the files that a micro-batch takes. Each batch costs the driver the same few MB, however small it is.
BATCH_BYTES = 128 << 20


# ---------------------------------------------------------------- sources and sinks


def read_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None, fmt: str = "parquet", max_bytes_per_trigger: int | None = None
) -> DataFrame:
    return tables.stream_table(spark, path, schema, fmt, max_files_per_trigger, max_bytes_per_trigger)


def run(query_writer, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a configured `DataStreamWriter` and, for an `availableNow` run, wait for it to finish."""
    if available_now:
        q = query_writer.trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        return q
    return query_writer.trigger(processingTime=processing_time or "2 seconds").start()


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Idempotent write of one micro-batch's rows: a replay overwrites the same folder."""
    df.write.mode("overwrite").parquet(os.path.join(root, f"{BATCH_FOLDER}={batch_id}"))


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All micro-batch folders of an output, without the batch id column."""
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


# ---------------------------------------------------------------- span records


def event_time(spans: DataFrame) -> DataFrame:
    """Add the event-time timestamp of a canonical span: its start floored to ms."""
    return spans.withColumn("event_time", F.timestamp_millis(ns_to_ms("start_ns")))


def valid_spans_stream(records: DataFrame) -> DataFrame:
    """Valid span records of a stream as canonical spans with event time."""
    return event_time(sp.records_to_spans(sp.valid_span_records(records)))


def reconstruct_stream(spans: DataFrame, window: str = "4 seconds", grace: str = "2 seconds") -> DataFrame:
    """Trace reconstruction as chained event-time aggregations, emitted once per closed window.

    All three aggregations group by the same `window` column, so one watermark
    closes them together; in append mode each (window, shape) row is emitted
    once, after the watermark passes the window's end, and its state is then
    dropped. Spans arriving after their window closed are dropped by the
    watermark (stream time advances per micro-batch).
    """
    windowed = spans.withWatermark("event_time", grace).withColumn("window", F.window("event_time", window))
    windowed = windowed.withColumn("window_start_ms", F.unix_millis(F.col("window.start")))
    keys = ("window", "window_start_ms")
    merged = tr.merge_spans(windowed, keys)
    traces = tr.assemble_traces(merged, window_cols=keys)
    reduced = tr.reduce_traces(traces, keys)
    return reduced.select(*schemas.REDUCED_TRACE_COLUMNS)


def window_app_counts(spans: DataFrame, window: str = "4 seconds", grace: str = "2 seconds") -> DataFrame:
    """Spans and requests per (window, application), emitted when the window closes."""
    w = spans.withWatermark("event_time", grace).groupBy(F.window("event_time", window).alias("window"), "app_name")
    return w.agg(F.count(F.lit(1)).alias("spans"), F.sum("request_count").alias("requests")).select(
        F.unix_millis(F.col("window.start")).alias("window_start_ms"), "app_name", "spans", "requests"
    )


DEDUP_COLUMNS = [
    "record_offset",
    "trace_id",
    "span_id",
    "start_ns",
    "end_time_ms",
    "duration_ms",
    "operation_name",
    "request_count",
    "hostname",
    "app_name",
    "published_at",
]

# ---------------------------------------------------------------- jobs with two outputs


def translate_batch_writer(out: str):
    """foreachBatch body of the streaming translator: spans and rejects to their own outputs."""

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = ig.decode_span_dumps(batch).persist()
        try:
            spans, rejected = ig.translate(decoded)
            write_batch(spans, os.path.join(out, "spans"), batch_id)
            write_batch(rejected, os.path.join(out, "rejected"), batch_id)
        finally:
            decoded.unpersist()

    return write


def consumer_batch_writer(out: str):
    """foreachBatch body of the streaming consumer: summary lines and span lines."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(fd.trace_summary(batch), os.path.join(out, "summary"), batch_id)
        write_batch(fd.span_details(batch), os.path.join(out, "spans"), batch_id)

    return write


class CarriedTable:
    """A small table that every micro-batch hands to the next one.

    Batch ids have no gaps, so a batch reads the folder of the id before its own.
    That folder stays until the next batch is written, for a replay; older ones
    that this object wrote are removed.
    """

    def __init__(self, root: str):
        self.root = root
        self.written: list[int] = []

    def path(self, batch_id: int) -> str:
        return os.path.join(self.root, f"{BATCH_FOLDER}={batch_id}")

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """What the batch before this one wrote; None for the first batch."""
        return spark.read.parquet(self.path(batch_id - 1)) if batch_id > 0 else None

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.root, batch_id)
        self.written.append(batch_id)
        while self.written[0] < batch_id - 1:
            old = df.sparkSession._jvm.org.apache.hadoop.fs.Path(self.path(self.written.pop(0)))
            old.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(old, True)


def previous_clock(spark: SparkSession, clock: CarriedTable, batch_id: int) -> int | None:
    """Stream time (largest event time so far) at the end of the previous micro-batch."""
    before = clock.before(spark, batch_id)
    return None if before is None else before.first()["stream_time_ms"]


def timed_batch(valid_windowed: DataFrame, prev: int | None) -> DataFrame:
    """Add `stream_time_ms` continuing the previous batch's clock (exact single-clock rule)."""
    timed = sp.with_stream_time(valid_windowed)
    if prev is not None:
        timed = timed.withColumn("stream_time_ms", F.greatest(F.col("stream_time_ms"), F.lit(prev).cast("long")))
    return timed


def write_clock(timed: DataFrame, prev: int | None, clock: CarriedTable, batch_id: int) -> None:
    latest = F.greatest(F.max("event_time_ms"), F.lit(prev).cast("long"))
    clock.write(timed.agg(latest.alias("stream_time_ms")), batch_id)


def late_monitor_batch_writer(out: str, window_ms: int = sp.WINDOW_MS, grace_ms: int = sp.GRACE_MS):
    """foreachBatch body that applies the exact single-clock late rule across micro-batches.

    Stream time (the largest event time seen so far) is carried from batch to
    batch in a one-row file per batch id, so each batch continues the clock of
    the previous one; inside a batch it is a two-level prefix scan. Late spans
    are counted per application and minute of arrival.
    """
    clock_table = CarriedTable(os.path.join(out, "_clock"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = previous_clock(spark, clock_table, batch_id)
        valid = sp.valid_span_records(batch)
        spans = sp.assign_windows(
            valid.select(F.col("record_offset").alias("seq"), "start_ns", "app_name", "published_at"), window_ms
        )
        timed = timed_batch(spans, prev).persist()
        try:
            late = timed.filter(F.col("window_end_ms") <= F.col("stream_time_ms") - F.lit(grace_ms))
            counts = late.groupBy("app_name", F.date_trunc("minute", "published_at").alias("arrival_minute")).agg(
                F.count(F.lit(1)).alias("late_spans")
            )
            write_batch(counts, os.path.join(out, "counts"), batch_id)
            write_clock(timed, prev, clock_table, batch_id)
        finally:
            timed.unpersist()

    return write


def dedup_batch_writer(out: str, content_columns: list[str], window_ms: int = sp.WINDOW_MS, grace_ms: int = sp.GRACE_MS):
    """foreachBatch body that drops re-delivered span records, keeping each content's first delivery.

    Within a micro-batch the earliest record of each content key is chosen
    deterministically (least record_offset). Keys already delivered in earlier
    batches are kept in a small state table; a key is forgotten once its window
    has closed under the exact single-clock late rule, because any later copy
    would then be late and dropped anyway. State, clock and output are written
    per batch id with overwrite, so a replayed batch reproduces its own files.
    """
    from tracefold.operators.stats import content_digest

    clock_table = CarriedTable(os.path.join(out, "_clock"))
    seen_table = CarriedTable(os.path.join(out, "_seen"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = previous_clock(spark, clock_table, batch_id)
        keyed = batch.withColumn("_digest", content_digest(content_columns))
        valid = sp.assign_windows(sp.valid_span_records(keyed).withColumn("seq", F.col("record_offset")), window_ms)
        timed = timed_batch(valid, prev).persist()
        try:
            flagged = timed.withColumn("_late", F.col("window_end_ms") <= F.col("stream_time_ms") - F.lit(grace_ms))
            firsts = flagged.groupBy("_digest").agg(
                F.min_by(F.struct(*DEDUP_COLUMNS, "window_end_ms", "_late"), "record_offset").alias("_r")
            ).select("_digest", "_r.*")
            seen = seen_table.before(spark, batch_id)
            fresh = firsts if seen is None else firsts.join(seen.select("_digest"), "_digest", "left_anti")
            write_batch(fresh.filter(~F.col("_late")).select(*DEDUP_COLUMNS), os.path.join(out, "spans"), batch_id)
            clock = timed.agg(F.max("event_time_ms")).first()[0]
            clock = prev if clock is None else (clock if prev is None else max(clock, prev))
            state = firsts.select("_digest", "window_end_ms")
            if seen is not None:
                state = state.unionByName(seen)
            if clock is not None:
                state = state.filter(F.col("window_end_ms") > F.lit(clock - grace_ms))
            seen_table.write(state.dropDuplicates(["_digest"]), batch_id)
            write_clock(timed, prev, clock_table, batch_id)
        finally:
            timed.unpersist()

    return write
