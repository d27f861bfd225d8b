"""Decoding of span-batch payloads (protobuf `DumpSpans`) inside Spark tasks.

The installed PySpark has no `from_protobuf`, so payloads are parsed with the
protobuf runtime in an Arrow-batched `mapInArrow`: one call per record batch,
never per row on the driver. The message classes are built at run time from a
descriptor, so no generated code or `protoc` is needed.

The wire layout (field numbers) of the dump topic:

    DumpSpans          { repeated Span spans = 1; }
    Span               { bytes trace_id = 1; bytes span_id = 2; bytes parent_span_id = 3;
                         TruncatableString name = 4; Timestamp start_time = 5;
                         Timestamp end_time = 6; Attributes attributes = 7; }
    Timestamp          { int64 seconds = 1; int32 nanos = 2; }
    Attributes         { map<string, AttributeValue> attribute_map = 1; }
    AttributeValue     { oneof value { TruncatableString string_value = 1; int64 int_value = 2; } }
    TruncatableString  { string value = 1; }

Fields the message does not name are skipped, as protobuf parsers do.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import types as T

_PACKAGE = "tracefold.dump"
_MESSAGES: dict[str, type] = {}

# Arrow/Spark layout of a decoded payload.
SPAN_STRUCT = T.StructType(
    [
        T.StructField("trace_id", T.BinaryType()),
        T.StructField("span_id", T.BinaryType()),
        T.StructField("start_seconds", T.LongType()),
        T.StructField("start_nanos", T.IntegerType()),
        T.StructField("end_seconds", T.LongType()),
        T.StructField("end_nanos", T.IntegerType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("non_string_keys", T.ArrayType(T.StringType())),
    ]
)

DECODED = T.StructType(
    [
        T.StructField("payload_seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("n_bytes", T.IntegerType()),
        T.StructField("span_count", T.IntegerType()),
        T.StructField("spans", T.ArrayType(SPAN_STRUCT)),
    ]
)

_ARROW_SPAN = pa.struct(
    [
        pa.field("trace_id", pa.binary()),
        pa.field("span_id", pa.binary()),
        pa.field("start_seconds", pa.int64()),
        pa.field("start_nanos", pa.int32()),
        pa.field("end_seconds", pa.int64()),
        pa.field("end_nanos", pa.int32()),
        pa.field("attributes", pa.map_(pa.string(), pa.string())),
        pa.field("non_string_keys", pa.list_(pa.string())),
    ]
)

_ARROW_DECODED = pa.schema(
    [
        pa.field("payload_seq", pa.int64()),
        pa.field("received_at", pa.timestamp("us", tz="UTC")),
        pa.field("status", pa.string()),
        pa.field("error", pa.string()),
        pa.field("n_bytes", pa.int32()),
        pa.field("span_count", pa.int32()),
        pa.field("spans", pa.list_(_ARROW_SPAN)),
    ]
)


def _file_descriptor():
    from google.protobuf import descriptor_pb2

    FD = descriptor_pb2.FieldDescriptorProto
    f = descriptor_pb2.FileDescriptorProto(name="tracefold_dump.proto", package=_PACKAGE, syntax="proto3")

    def message(name, fields, nested=(), oneofs=()):
        m = f.message_type.add(name=name)
        for o in oneofs:
            m.oneof_decl.add(name=o)
        for fname, number, ftype, label, type_name, oneof in fields:
            fd = m.field.add(name=fname, number=number, type=ftype, label=label)
            if type_name:
                fd.type_name = type_name
            if oneof is not None:
                fd.oneof_index = oneof
        for n in nested:
            m.nested_type.append(n)
        return m

    opt, rep = FD.LABEL_OPTIONAL, FD.LABEL_REPEATED
    p = f".{_PACKAGE}."
    message("TruncatableString", [("value", 1, FD.TYPE_STRING, opt, None, None)])
    message("Timestamp", [("seconds", 1, FD.TYPE_INT64, opt, None, None), ("nanos", 2, FD.TYPE_INT32, opt, None, None)])
    message(
        "AttributeValue",
        [
            ("string_value", 1, FD.TYPE_MESSAGE, opt, p + "TruncatableString", 0),
            ("int_value", 2, FD.TYPE_INT64, opt, None, 0),
        ],
        oneofs=("value",),
    )
    entry = descriptor_pb2.DescriptorProto(name="AttributeMapEntry")
    entry.field.add(name="key", number=1, type=FD.TYPE_STRING, label=opt)
    entry.field.add(name="value", number=2, type=FD.TYPE_MESSAGE, label=opt, type_name=p + "AttributeValue")
    entry.options.map_entry = True
    message(
        "Attributes",
        [("attribute_map", 1, FD.TYPE_MESSAGE, rep, p + "Attributes.AttributeMapEntry", None)],
        nested=(entry,),
    )
    message(
        "Span",
        [
            ("trace_id", 1, FD.TYPE_BYTES, opt, None, None),
            ("span_id", 2, FD.TYPE_BYTES, opt, None, None),
            ("parent_span_id", 3, FD.TYPE_BYTES, opt, None, None),
            ("name", 4, FD.TYPE_MESSAGE, opt, p + "TruncatableString", None),
            ("start_time", 5, FD.TYPE_MESSAGE, opt, p + "Timestamp", None),
            ("end_time", 6, FD.TYPE_MESSAGE, opt, p + "Timestamp", None),
            ("attributes", 7, FD.TYPE_MESSAGE, opt, p + "Attributes", None),
        ],
    )
    message("DumpSpans", [("spans", 1, FD.TYPE_MESSAGE, rep, p + "Span", None)])
    return f


def message_class(name: str) -> type:
    """The runtime message class of one of the dump messages (built once per process)."""
    if not _MESSAGES:
        from google.protobuf import descriptor_pool, message_factory

        pool = descriptor_pool.DescriptorPool()
        pool.Add(_file_descriptor())
        for n in ("DumpSpans", "Span", "Timestamp", "Attributes", "AttributeValue", "TruncatableString"):
            _MESSAGES[n] = message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{_PACKAGE}.{n}"))
    return _MESSAGES[name]


def _span_row(span) -> dict:
    attrs = {}
    non_string = []
    for key, value in span.attributes.attribute_map.items():
        if value.WhichOneof("value") == "string_value":
            attrs[key] = value.string_value.value
        else:
            attrs[key] = ""
            non_string.append(key)
    return {
        "trace_id": span.trace_id,
        "span_id": span.span_id,
        "start_seconds": span.start_time.seconds,
        "start_nanos": span.start_time.nanos,
        "end_seconds": span.end_time.seconds,
        "end_nanos": span.end_time.nanos,
        "attributes": list(attrs.items()),
        "non_string_keys": non_string,
    }


def decode_payload(value: bytes | None) -> tuple[str, str | None, int | None, list | None]:
    """(status, error, span_count, spans) of one payload."""
    if value is None:
        return "null", "payload is null", None, None
    msg = message_class("DumpSpans")()
    try:
        msg.ParseFromString(value)
    except Exception as exc:  # any parse failure marks the payload corrupt
        return "corrupt", f"{type(exc).__name__}: {exc}", None, None
    spans = [_span_row(s) for s in msg.spans]
    return "ok", None, len(spans), spans


#: Bytes of payloads that a worker decodes at once; parsed spans take many times as much.
PIECE_BYTES = 1 << 20


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about `PIECE_BYTES` of payloads, at least one payload each."""
    start = size = 0
    for i, n in enumerate(pc.binary_length(batch.column("value")).to_pylist()):
        if i > start and size + (n or 0) > PIECE_BYTES:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n or 0
    yield batch.slice(start)


def _decode_piece(piece: pa.RecordBatch) -> pa.RecordBatch:
    received = piece.column("received_at").cast(pa.timestamp("us", tz="UTC"))
    out = {"payload_seq": piece.column("payload_seq"), "received_at": received, "status": [], "error": [], "n_bytes": [], "span_count": [], "spans": []}
    for v in piece.column("value").to_pylist():
        status, error, count, spans = decode_payload(v)
        out["status"].append(status)
        out["error"].append(error)
        out["n_bytes"].append(None if v is None else len(v))
        out["span_count"].append(count)
        out["spans"].append(spans)
    return pa.RecordBatch.from_pydict(out, schema=_ARROW_DECODED)


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`mapInArrow` body: (payload_seq, received_at, value) batches to decoded payload batches.

    A worker holds the spans of one small piece at a time, however many payloads a batch has.
    """
    for batch in batches:
        yield from map(_decode_piece, _pieces(batch))


def encode_dump(spans: list[dict]) -> bytes:
    """Serialize spans to a `DumpSpans` payload (used to build test payloads and fixtures).

    Each span is a dict with optional keys trace_id, span_id (bytes),
    start/end as (seconds, nanos) and attributes {key: str | int}.
    """
    dump = message_class("DumpSpans")()
    for s in spans:
        m = dump.spans.add()
        if "trace_id" in s:
            m.trace_id = s["trace_id"]
        if "span_id" in s:
            m.span_id = s["span_id"]
        if s.get("start") is not None:
            m.start_time.seconds, m.start_time.nanos = s["start"]
        if s.get("end") is not None:
            m.end_time.seconds, m.end_time.nanos = s["end"]
        for k, v in (s.get("attributes") or {}).items():
            av = m.attributes.attribute_map[k]
            if isinstance(v, int):
                av.int_value = v
            else:
                av.string_value.value = v
    return dump.SerializeToString()
