"""Fixed schemas of the three topics and of the tables the jobs produce.

Every reader applies one of these schemas explicitly: nothing is inferred, so a
file that drifts from the producer's layout fails at read time instead of
silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

TIMESTAMP_STRUCT = T.StructType(
    [
        T.StructField("seconds", T.LongType()),
        T.StructField("nano_adjust", T.IntegerType()),
    ]
)

# The typed span topic: one record per span, in topic order.
SPAN_RECORDS = T.StructType(
    [
        T.StructField("record_offset", T.LongType()),
        T.StructField("trace_id", T.StringType()),
        T.StructField("span_id", T.StringType()),
        T.StructField("start_time", TIMESTAMP_STRUCT),
        T.StructField("end_time_ms", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("operation_name", T.StringType()),
        T.StructField("request_count", T.IntegerType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

# The raw dump topic: serialized DumpSpans protobuf messages.
SPAN_DUMPS = T.StructType(
    [
        T.StructField("payload_seq", T.LongType()),
        T.StructField("record_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FEED_SPAN = T.StructType(
    [
        T.StructField("span_id", T.StringType()),
        T.StructField("trace_id", T.StringType()),
        T.StructField("start_time", TIMESTAMP_STRUCT),
        T.StructField("end_time_ms", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("operation_name", T.StringType()),
        T.StructField("request_count", T.IntegerType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("app_name", T.StringType()),
    ]
)

# The reduced trace topic as the producer writes it (start times are records).
TRACE_FEED = T.StructType(
    [
        T.StructField("record_offset", T.LongType()),
        T.StructField("trace_id", T.StringType()),
        T.StructField("start_time", TIMESTAMP_STRUCT),
        T.StructField("end_time_ms", T.LongType()),
        T.StructField("duration_ns", T.LongType()),
        T.StructField("overall_request_count", T.IntegerType()),
        T.StructField("trace_count", T.IntegerType()),
        T.StructField("span_list", T.ArrayType(FEED_SPAN)),
        T.StructField("published_at", T.TimestampType()),
    ]
)

# The canonical span row every reconstruction operator works on. `seq` is the
# arrival order (topic offset, or payload_seq * 2^20 + position after ingest).
SPANS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("trace_id", T.StringType()),
        T.StructField("span_id", T.StringType()),
        T.StructField("start_ns", T.LongType()),
        T.StructField("end_ms", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("operation_name", T.StringType()),
        T.StructField("request_count", T.LongType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("app_name", T.StringType()),
    ]
)

SHAPE_ENTRY = T.StructType(
    [
        T.StructField("operation_name", T.StringType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("app_name", T.StringType()),
    ]
)

SHAPE = T.ArrayType(SHAPE_ENTRY)

TRACE_SPAN = T.StructType(
    [
        T.StructField("span_id", T.StringType()),
        T.StructField("trace_id", T.StringType()),
        T.StructField("start_ns", T.LongType()),
        T.StructField("end_ms", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("operation_name", T.StringType()),
        T.StructField("request_count", T.LongType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("app_name", T.StringType()),
    ]
)

# Column order of a translated span row (the span topic written by ingest).
TRANSLATED_SPAN_COLUMNS = [
    "arrival_seq",
    "trace_id",
    "span_id",
    "start_ns",
    "end_ms",
    "duration_ms",
    "operation_name",
    "request_count",
    "hostname",
    "app_name",
]

# Column order of a reduced trace.
REDUCED_TRACE_COLUMNS = [
    "window_start_ms",
    "shape",
    "trace_id",
    "trace_count",
    "start_ns",
    "end_ms",
    "duration_ns",
    "overall_request_count",
    "spans",
]
