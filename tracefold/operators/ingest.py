"""Translation of span-batch payloads into typed span rows.

Only the protobuf parse runs in Python (Arrow-batched `mapInArrow`, see
`tracefold.functions.span_dump_codec`); flattening, id and time normalisation,
attribute lookup and rejection are built-in expressions. None of it shuffles:
translation is one narrow stage, like the topic-to-topic job it replaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefold.functions import span_dump_codec as codec
from tracefold.functions.columns import NANOS_PER_SECOND, floor_div, ns_to_ms
from tracefold.operators.prefix_scan import Running, prefix_scan

# Payload position bits in arrival_seq: payload_seq * 2^20 + position.
POSITION_BITS = 20
MAX_SPANS_PER_PAYLOAD = 1 << POSITION_BITS

# Attribute keys of the operation, host and application of a span.
OPERATION_KEY = "method_fqn"
HOST_KEY = "host"
APP_KEY = "application_name"

# Rejection reasons of translation. Payload-level first, then span-level in test order.
PAYLOAD_REASONS = ("null_payload", "corrupt_payload", "oversized_payload")
SPAN_REASONS = ("missing_attribute", "short_trace_id", "short_span_id", "time_out_of_range")


def decode_span_dumps(dumps: DataFrame) -> DataFrame:
    """One row per payload: status ('ok', 'null', 'corrupt'), error, size and parsed spans.

    Parsing is the CPU-heavy step and runs in Python workers, where the scan's splits lie.
    """
    return dumps.select("payload_seq", "received_at", "value").mapInArrow(codec.decode_batches, codec.DECODED)


def _span_columns() -> list[F.Column]:
    """The fields of an exploded span `s` beside its 0-based position."""
    return [
        F.col("position").cast("int").alias("position"),
        F.col("s.trace_id").alias("trace_id_bytes"),
        F.col("s.span_id").alias("span_id_bytes"),
        *[F.col(f"s.{c}").alias(c) for c in ("start_seconds", "start_nanos", "end_seconds", "end_nanos", "attributes", "non_string_keys")],
    ]


def explode_spans(decoded: DataFrame) -> DataFrame:
    """One raw span row per span of every parsed payload, with its 0-based position."""
    ok = decoded.filter(F.col("status") == "ok")
    return ok.select("payload_seq", F.posexplode("spans").alias("position", "s")).select("payload_seq", *_span_columns())


def lower_hex(b: F.Column) -> F.Column:
    return F.lower(F.hex(b))


def payload_reject_reason() -> tuple[F.Column, F.Column]:
    """Why a whole payload cannot be translated, and a detail text; nulls for one that can."""
    reason = (
        F.when(F.col("status") == "null", F.lit("null_payload"))
        .when(F.col("status") == "corrupt", F.lit("corrupt_payload"))
        .when(F.col("span_count") > MAX_SPANS_PER_PAYLOAD, F.lit("oversized_payload"))
    )
    detail = F.when(F.col("status") == "ok", F.format_string("payload holds %d spans", F.col("span_count"))).otherwise(
        F.col("error")
    )
    return reason, F.when(reason.isNotNull(), detail)


def extract_attributes(
    raw: DataFrame, operation_key: str = OPERATION_KEY, host_key: str = HOST_KEY, app_key: str = APP_KEY
) -> DataFrame:
    """Add operation, host and app from the attribute map (null when absent, '' when not a string)."""
    return (
        raw.withColumn("operation_name", F.try_element_at("attributes", F.lit(operation_key)))
        .withColumn("hostname", F.try_element_at("attributes", F.lit(host_key)))
        .withColumn("app_name", F.try_element_at("attributes", F.lit(app_key)))
    )


def epoch_ns(bound: str) -> F.Column:
    """The start or end of a raw span in nanoseconds, null if 64 bits can't hold them."""
    return F.try_add(F.try_multiply(F.col(f"{bound}_seconds"), F.lit(NANOS_PER_SECOND)), F.col(f"{bound}_nanos").cast("long"))


def span_reject_reason(keys: tuple[str, str, str] = (OPERATION_KEY, HOST_KEY, APP_KEY)) -> tuple[F.Column, F.Column]:
    """First span-level rejection reason and a detail text, or nulls for a translatable span."""
    absent = [F.when(~F.map_contains_key("attributes", F.lit(k)), F.lit(k)) for k in keys]
    reason = (
        F.when(F.coalesce(*absent).isNotNull(), F.lit("missing_attribute"))
        .when(F.length("trace_id_bytes") < 16, F.lit("short_trace_id"))
        .when(F.length("span_id_bytes") < 8, F.lit("short_span_id"))
        .when(F.col("start_seconds").isNotNull() & (epoch_ns("start").isNull() | epoch_ns("end").isNull()), F.lit("time_out_of_range"))
    )
    detail = (
        F.when(reason == "missing_attribute", F.concat(F.lit("absent attributes: "), F.concat_ws(", ", F.array(*absent))))
        .when(reason == "short_trace_id", F.format_string("trace id has %d bytes", F.length("trace_id_bytes")))
        .when(reason == "short_span_id", F.format_string("span id has %d bytes", F.length("span_id_bytes")))
        .when(reason == "time_out_of_range", F.format_string("starts at %d s and ends at %d s", "start_seconds", "end_seconds"))
    )
    return reason, detail


def normalize_ids(raw: DataFrame) -> DataFrame:
    """Lower-case hex of the first 16 trace-id bytes and the first 8 span-id bytes (longer ids are cut)."""
    return raw.withColumn("trace_id", lower_hex(F.substring("trace_id_bytes", 1, 16))).withColumn(
        "span_id", lower_hex(F.substring("span_id_bytes", 1, 8))
    )


def normalize_times(raw: DataFrame) -> DataFrame:
    """Exact start in ns; end floored to ms; duration = end_ms - start floored to ms."""
    return (
        raw.withColumn("start_ns", epoch_ns("start"))
        .withColumn("end_ms", ns_to_ms(epoch_ns("end")))
        .withColumn("duration_ms", F.col("end_ms") - floor_div("start_ns", 1_000_000))
    )


def arrival_order() -> F.Column:
    """`arrival_seq` of a span by its payload_seq and position, wide enough for any payload_seq."""
    return F.col("payload_seq").cast("decimal(20,0)") * F.lit(MAX_SPANS_PER_PAYLOAD) + F.col("position")


def build_spans(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The nine-field span row keyed by trace id, request count 1, with its arrival order and the columns `keep`.

    From payload_seq 2^43 on, 64 bits can't hold `arrival_seq`. It is null there; `arrival_order` has the number.
    """
    return raw.select(
        *keep,
        F.try_add(F.try_multiply(F.col("payload_seq"), F.lit(MAX_SPANS_PER_PAYLOAD)), F.col("position")).alias("arrival_seq"),
        "trace_id",
        "span_id",
        "start_ns",
        "end_ms",
        "duration_ms",
        "operation_name",
        F.lit(1).cast("long").alias("request_count"),
        "hostname",
        "app_name",
    )


def classify_items(
    decoded: DataFrame, operation_key: str = OPERATION_KEY, host_key: str = HOST_KEY, app_key: str = APP_KEY
) -> DataFrame:
    """Every span of the usable payloads, with the `reason` and `detail` of its rejection, if any.

    A payload that is rejected whole, or is empty, has one row with a null
    position. Spans and rejects thus come from one parse of the payloads.
    """
    reason, detail = payload_reject_reason()
    staged = decoded.withColumn("payload_reason", reason).withColumn("payload_detail", detail)
    usable = F.when(F.col("payload_reason").isNull(), F.col("spans"))
    raw = staged.select("payload_seq", "payload_reason", "payload_detail", F.posexplode_outer(usable).alias("position", "s"))
    raw = raw.select("payload_seq", "payload_reason", "payload_detail", *_span_columns())
    reason, detail = span_reject_reason((operation_key, host_key, app_key))
    return (
        raw.withColumn("reason", F.coalesce("payload_reason", reason))
        .withColumn("detail", F.coalesce("payload_detail", detail))
        .drop("payload_reason", "payload_detail")
    )


def translate(
    decoded: DataFrame, operation_key: str = OPERATION_KEY, host_key: str = HOST_KEY, app_key: str = APP_KEY, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """(translated spans, rejected payloads and spans) of decoded payloads.

    The three attribute keys are parameters: instrumentation agents do not
    agree on them (one writes `host_name` where the translator reads `host`).
    `keep` names columns of the items, say payload_seq and position, that the spans keep.
    """
    items = classify_items(decoded, operation_key, host_key, app_key)
    ok = items.filter(F.col("reason").isNull() & F.col("position").isNotNull())
    spans = build_spans(extract_attributes(normalize_times(normalize_ids(ok)), operation_key, host_key, app_key), keep)
    return spans, items.filter(F.col("reason").isNotNull()).select("payload_seq", "position", "reason", "detail")


def first_error(rejected: DataFrame) -> tuple[int, int | None, str] | None:
    """(payload_seq, position, reason) of the first reject in arrival order, payloads that do not parse aside."""
    found = rejected.filter(F.col("reason") != "corrupt_payload").agg(F.min(F.struct("payload_seq", "position", "reason"))).first()[0]
    return tuple(found) if found else None


def with_payload_digest(dumps: DataFrame) -> DataFrame:
    """Add a SHA-256 content address of the payload bytes (null for a null payload)."""
    return dumps.withColumn("digest", F.sha2(F.col("value"), 256))


def redelivered_payloads(dumps: DataFrame) -> DataFrame:
    """Payloads whose bytes equal those of an earlier payload, with the original and copy number.

    Copies are found by content address; the running count per address is a
    two-level prefix scan, so one payload re-sent many times never lands in a
    single sorted task.
    """
    keyed = with_payload_digest(dumps.filter(F.col("value").isNotNull()).select("payload_seq", "value")).drop("value")
    scanned = prefix_scan(
        keyed,
        ["digest"],
        "payload_seq",
        [Running("occurrence", "sum", F.lit(1)), Running("original_seq", "min", "payload_seq")],
    )
    return scanned.filter(F.col("occurrence") > 1).select(
        "payload_seq", "original_seq", (F.col("occurrence") - 1).cast("int").alias("copy_number")
    )


def first_deliveries(dumps: DataFrame) -> DataFrame:
    """The dump topic without byte-identical re-deliveries (null payloads are kept).

    Only (payload_seq, digest) pairs are shuffled to find the copies; the
    payloads themselves meet the copy list in an anti-join, which Spark
    broadcasts when the list turns out small (copies are rare) and shuffles
    otherwise.
    """
    narrow = with_payload_digest(dumps.select("payload_seq", "value")).select("payload_seq", "digest")
    narrow = narrow.filter(F.col("digest").isNotNull())
    firsts = narrow.groupBy("digest").agg(F.min("payload_seq").alias("first_seq"))
    copies = narrow.join(firsts, "digest").filter(F.col("payload_seq") > F.col("first_seq")).select("payload_seq")
    return dumps.join(copies, "payload_seq", "left_anti")
