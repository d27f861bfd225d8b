"""Continuous jobs: each runs a Structured Streaming query over a topic table read as a stream.

The `*_job` functions take a streaming DataFrame with the columns of a topic table
and an output folder, and run as long-running queries with `available_now=False`.
The `(spark, folder)` functions run them over a folder's tables with an
`availableNow` trigger and return what the sinks hold afterwards.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracefold import schemas
from tracefold.operators import feed as fd
from tracefold.operators import ingest as ig
from tracefold.sources import tables
from tracefold.streaming import jobs as sj


def _checkpoint(out: str) -> str:
    return os.path.join(out, "_checkpoint")


def topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A topic table of a folder as a stream, in micro-batches of `BATCH_BYTES`."""
    schema = {"span_dumps": schemas.SPAN_DUMPS, "trace_feed": schemas.TRACE_FEED, "span_records": schemas.SPAN_RECORDS}[name]
    return sj.read_stream(spark, tables.table_path(folder, name), schema, max_bytes_per_trigger=sj.BATCH_BYTES)


# ---------------------------------------------------------------- translator


def translated_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], schemas.SPAN_DUMPS)
    return ig.translate(ig.decode_span_dumps(empty))[0].schema


def rejected_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], schemas.SPAN_DUMPS)
    return ig.translate(ig.decode_span_dumps(empty))[1].schema


def translate_span_dumps_stream_job(dumps: DataFrame, out: str, available_now: bool = True):
    """The translator over the dump topic as a stream: spans and rejects to their own outputs."""
    writer = dumps.writeStream.foreachBatch(sj.translate_batch_writer(out)).option("checkpointLocation", _checkpoint(out))
    return sj.run(writer, available_now)


def translate_span_dumps_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = tables.run_folder(spark, "translate_span_dumps_stream")
    translate_span_dumps_stream_job(topic(spark, folder, "span_dumps"), out)
    return sj.read_batches(spark, os.path.join(out, "spans"), translated_schema(spark))


# ---------------------------------------------------------------- consumer


def summary_schema(spark: SparkSession) -> T.StructType:
    return fd.trace_summary(spark.createDataFrame([], schemas.TRACE_FEED)).schema


def span_lines_schema(spark: SparkSession) -> T.StructType:
    return fd.span_details(spark.createDataFrame([], schemas.TRACE_FEED)).schema


def trace_feed_consumer_stream_job(feed: DataFrame, out: str, available_now: bool = True):
    """The consumer over the trace topic as a stream: summary lines and span lines, exactly once."""
    writer = feed.writeStream.foreachBatch(sj.consumer_batch_writer(out)).option("checkpointLocation", _checkpoint(out))
    return sj.run(writer, available_now)


def trace_feed_consumer_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = tables.run_folder(spark, "trace_feed_consumer_stream")
    trace_feed_consumer_stream_job(topic(spark, folder, "trace_feed"), out)
    return sj.read_batches(spark, os.path.join(out, "spans"), span_lines_schema(spark))


# ---------------------------------------------------------------- span topic


def dedup_spans_stream_job(records: DataFrame, out: str, available_now: bool = True):
    """Continuously drop re-delivered span records; the output holds each span once.

    Exact: a content group's first delivery is output when it is valid and not
    late under the single-clock rule, and never again.
    """
    from tracefold.plans.analytics import SPAN_CONTENT_COLUMNS

    writer = records.writeStream.foreachBatch(sj.dedup_batch_writer(out, SPAN_CONTENT_COLUMNS)).option(
        "checkpointLocation", _checkpoint(out)
    )
    return sj.run(writer, available_now)


def dedup_spans_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = tables.run_folder(spark, "dedup_spans_stream")
    dedup_spans_stream_job(topic(spark, folder, "span_records"), out)
    return sj.read_batches(spark, os.path.join(out, "spans"), dedup_schema(spark))


def dedup_schema(spark: SparkSession) -> T.StructType:
    from tracefold.operators import spans as sp

    valid = sp.valid_span_records(spark.createDataFrame([], schemas.SPAN_RECORDS))
    return valid.select(*sj.DEDUP_COLUMNS).schema


LATE_COUNTS = T.StructType(
    [
        T.StructField("app_name", T.StringType()),
        T.StructField("arrival_minute", T.TimestampType()),
        T.StructField("late_spans", T.LongType()),
    ]
)


def late_span_monitor_stream_job(records: DataFrame, out: str, available_now: bool = True):
    """Continuously count spans dropped as late, per application and minute of arrival."""
    writer = records.writeStream.foreachBatch(sj.late_monitor_batch_writer(out)).option(
        "checkpointLocation", _checkpoint(out)
    )
    return sj.run(writer, available_now)


def late_span_monitor_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = tables.run_folder(spark, "late_span_monitor_stream")
    late_span_monitor_stream_job(topic(spark, folder, "span_records"), out)
    counts = sj.read_batches(spark, os.path.join(out, "counts"), LATE_COUNTS)
    return counts.groupBy("app_name", "arrival_minute").agg(F.sum("late_spans").alias("late_spans"))


def reconstruct_traces_stream_job(records: DataFrame, out: str, available_now: bool = True):
    """Trace reconstruction over the span topic as a stream; reduced traces appended per closed window."""
    writer = (
        sj.reconstruct_stream(sj.valid_spans_stream(records))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", os.path.join(out, "traces"))
        .option("checkpointLocation", _checkpoint(out))
    )
    return sj.run(writer, available_now)


def window_app_counts_stream_job(records: DataFrame, out: str, available_now: bool = True):
    """Per-window, per-application span counts with a 2 s watermark, appended as windows close."""
    writer = (
        sj.window_app_counts(sj.valid_spans_stream(records))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", os.path.join(out, "counts"))
        .option("checkpointLocation", _checkpoint(out))
    )
    return sj.run(writer, available_now)


CLOSING_GAP_SECONDS = 600


def closing_span(records: DataFrame) -> DataFrame:
    """One span record that starts long after all others, so that every window before it can close."""
    last = records.agg(
        F.max("record_offset").alias("offset"), F.max("start_time.seconds").alias("second"), F.max("published_at").alias("published_at")
    )
    second = F.coalesce("second", F.lit(0)) + CLOSING_GAP_SECONDS
    values = {
        "record_offset": F.coalesce("offset", F.lit(0)) + 1,
        "trace_id": F.lit("f" * 32),
        "span_id": F.lit("f" * 16),
        "start_time": F.struct(second.alias("seconds"), F.lit(0).alias("nano_adjust")),
        "end_time_ms": second * 1000,
        "duration_ms": F.lit(0),
        "operation_name": F.lit("closing"),
        "request_count": F.lit(1),
        "published_at": F.col("published_at"),
    }
    return last.select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.SPAN_RECORDS.fields))


def run_until_closed(spark: SparkSession, folder: str, job, out: str) -> None:
    """Run a windowed job over a folder's span table until every window with data has closed.

    The last windows stay open until a later span arrives. It comes from a second
    source, which is empty while the job reads the table; then the job goes on
    from its checkpoint. The window of that span itself never closes.
    """
    path = tables.table_path(folder, "span_records")
    records = tables.read_span_records(spark, path)
    closing = os.path.join(out, "closing")
    records.limit(0).write.parquet(closing)

    def both() -> DataFrame:
        return sj.read_stream(spark, path, schemas.SPAN_RECORDS).unionByName(sj.read_stream(spark, closing, schemas.SPAN_RECORDS))

    job(both(), out)
    closing_span(records).write.mode("append").parquet(closing)
    job(both(), out)


def reconstruct_traces_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = tables.run_folder(spark, "reconstruct_traces_stream")
    run_until_closed(spark, folder, reconstruct_traces_stream_job, out)
    return spark.read.parquet(os.path.join(out, "traces")).select(*schemas.REDUCED_TRACE_COLUMNS)


def window_app_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = tables.run_folder(spark, "window_app_counts_stream")
    run_until_closed(spark, folder, window_app_counts_stream_job, out)
    return spark.read.parquet(os.path.join(out, "counts")).select("window_start_ms", "app_name", "spans", "requests")
