"""Span and trace records with the producer's field names, as table columns and back.

A topic record has a `partition`, an `offset`, a `timestamp` and a `value` with
the fields of the producer's schema. Readers of live topics give this form once the
value is decoded (`tracefold.sources.kafka`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold import schemas
from tracefold.functions.columns import NANOS_PER_SECOND, floor_div

#: Column names of the span table and the producer's names for them.
SPAN_FIELDS = {
    "span_id": "spanId",
    "trace_id": "traceId",
    "start_time": "startTime",
    "end_time_ms": "endTime",
    "duration_ms": "duration",
    "operation_name": "operationName",
    "request_count": "requestCount",
    "hostname": "hostname",
    "app_name": "appName",
}
#: The same for traces.
TRACE_FIELDS = {
    "trace_id": "traceId",
    "start_time": "startTime",
    "end_time_ms": "endTime",
    "duration_ns": "duration",
    "overall_request_count": "overallRequestCount",
    "trace_count": "traceCount",
    "span_list": "spanList",
}


def _times_from(start: Column) -> Column:
    return F.struct(start["seconds"].alias("seconds"), start["nanoAdjust"].alias("nano_adjust"))


def _columns(value: Column, fields: dict[str, str], types) -> list[Column]:
    found = []
    for name, field in fields.items():
        c = value[field]
        if name == "start_time":
            c = F.when(c.isNotNull(), _times_from(c))
        elif name == "span_list":
            c = F.transform(c, lambda s: F.struct(*_columns(s, SPAN_FIELDS, schemas.FEED_SPAN)))
        found.append(c.cast(types[name].dataType).alias(name))
    return found


def _read(topic: DataFrame, fields: dict[str, str], schema) -> DataFrame:
    published = F.col("timestamp") if "timestamp" in topic.columns else F.lit(None).cast("timestamp")
    return topic.select("partition", F.col("offset").alias("record_offset"), *_columns(F.col("value"), fields, schema), published.alias("published_at"))


def span_records(topic: DataFrame) -> DataFrame:
    """Columns of the span table, and the partition, from span records of a topic."""
    return _read(topic, SPAN_FIELDS, schemas.SPAN_RECORDS)


def trace_records(topic: DataFrame) -> DataFrame:
    """Columns of the trace table, and the partition, from trace records of a topic."""
    return _read(topic, TRACE_FIELDS, schemas.TRACE_FEED)


def _start(ns: Column) -> Column:
    return F.struct(floor_div(ns, NANOS_PER_SECOND).alias("seconds"), F.pmod(ns, F.lit(NANOS_PER_SECOND)).cast("int").alias("nanoAdjust"))


def _span_value(span) -> Column:
    """A canonical span, given by a function from names to columns, as the producer writes it."""
    columns = {"start_time": _start(span("start_ns")), "end_time_ms": span("end_ms"), "request_count": span("request_count").cast("int")}
    return F.struct(*((columns[name] if name in columns else span(name)).alias(field) for name, field in SPAN_FIELDS.items()))


def span_values(spans: DataFrame) -> DataFrame:
    """(key, value) of canonical spans for the span topic, keyed by trace id."""
    return spans.select(F.col("trace_id").alias("key"), _span_value(F.col).alias("value"))


def trace_values(traces: DataFrame) -> DataFrame:
    """(key, value) of reduced traces for the trace topic, keyed by the representative's id."""
    value = F.struct(
        F.col("trace_id").alias("traceId"),
        _start(F.col("start_ns")).alias("startTime"),
        F.col("end_ms").alias("endTime"),
        F.col("duration_ns").alias("duration"),
        F.col("overall_request_count").cast("int").alias("overallRequestCount"),
        F.col("trace_count").cast("int").alias("traceCount"),
        F.transform("spans", lambda s: _span_value(lambda name: s[name])).alias("spanList"),
    )
    return traces.select(F.col("trace_id").alias("key"), value.alias("value"))
