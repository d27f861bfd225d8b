"""Ingest jobs over the dump topic: decode, translate, quarantine and report.

Each public function takes `(spark, folder)` where `folder` holds the topic
tables and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold import schemas
from tracefold.operators import ingest as ig
from tracefold.plans.reconstruction import reconstruct
from tracefold.sources import tables


def _dumps(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_span_dumps(spark, tables.table_path(folder, "span_dumps"))


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return ig.decode_span_dumps(_dumps(spark, folder))


def decode_span_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Per payload: whether it parsed ('ok', 'null', 'corrupt'), its spans and size."""
    return _decoded(spark, folder).select("payload_seq", "status", "span_count", "n_bytes")


def explode_dump_spans(spark: SparkSession, folder: str) -> DataFrame:
    """One raw row per span of every parsed payload: position, raw ids, raw times, attributes."""
    raw = ig.explode_spans(_decoded(spark, folder))
    return raw.select(
        "payload_seq",
        "position",
        ig.lower_hex(F.col("trace_id_bytes")).alias("trace_id_hex"),
        ig.lower_hex(F.col("span_id_bytes")).alias("span_id_hex"),
        "start_seconds",
        "start_nanos",
        "end_seconds",
        "end_nanos",
        "attributes",
    )


def rejected_dump_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every payload or span translation cannot turn into a span row, with the reason."""
    return ig.translate(_decoded(spark, folder))[1]


def dump_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of payloads and spans by ingest outcome, from one pass over the payloads."""
    good = F.when(F.col("position").isNull(), F.lit("empty_payload")).otherwise(F.lit("translated"))
    items = ig.classify_items(_decoded(spark, folder))
    return items.groupBy(F.coalesce("reason", good).alias("outcome")).agg(F.count(F.lit(1)).alias("n"))


class TranslationStopped(RuntimeError):
    """Translation met an item that it cannot turn into a span."""


def publish_until_error(dumps: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write the spans of all payloads before the first one that holds an error to `path`, keyed by trace id.

    Payloads that do not parse are skipped. Returns one row: whether translation
    stopped, at which payload and position (null for a whole payload), why, and
    how many spans were published. With `strict`, a stop raises
    `TranslationStopped` once the spans are written.
    """
    spark = dumps.sparkSession
    stop = ig.first_error(ig.translate(ig.decode_span_dumps(dumps))[1])
    earlier = dumps if stop is None else dumps.filter(F.col("payload_seq") < stop[0])
    spans = ig.translate(ig.decode_span_dumps(earlier))[0]
    tables.write_spans(spans, path)
    if strict and stop is not None:
        raise TranslationStopped(f"payload {stop[0]}, position {stop[1]}: {stop[2]}")
    outcome = spark.createDataFrame([(stop is not None, *(stop or (None, None, None)))], "stopped boolean, payload_seq long, position int, reason string")
    return outcome.crossJoin(tables.read_back(spark, path, spans).agg(F.count(F.lit(1)).alias("spans_published")))


def translate_until_error(spark: SparkSession, folder: str) -> DataFrame:
    """Translation that stops at the first item it cannot translate, and names it."""
    return publish_until_error(_dumps(spark, folder), f"{tables.run_folder(spark, 'translate_until_error')}/spans")


def translate_span_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Batch ingest: spans written keyed and partitioned by trace id, rejects to their own table.

    Returns the span table as read back.
    """
    decoded = _decoded(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Both outputs come from one parse of the payloads.
        spans, rejected = ig.translate(decoded)
        out = tables.run_folder(spark, "translate_span_dumps")
        tables.write_spans(spans, f"{out}/spans")
        tables.write_table(rejected, f"{out}/rejected")
    finally:
        decoded.unpersist()
    return tables.read_back(spark, f"{out}/spans", spans)


def translate_span_dumps_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest that translates each distinct payload once (re-deliveries dropped)."""
    return ig.translate(ig.decode_span_dumps(ig.first_deliveries(_dumps(spark, folder))))[0]


def redelivered_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads byte-identical to an earlier one, with the original's seq and the copy number."""
    return ig.redelivered_payloads(_dumps(spark, folder))


def dump_batch_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute of arrival: payloads, null payloads, bytes and parsed spans."""
    return (
        _decoded(spark, folder)
        .groupBy(F.date_trunc("minute", "received_at").alias("minute_start"))
        .agg(
            F.count(F.lit(1)).alias("payloads"),
            F.count(F.when(F.col("status") == "null", 1)).alias("null_payloads"),
            F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("long").alias("bytes"),
            F.coalesce(F.sum(F.when(F.col("status") == "ok", F.col("span_count"))), F.lit(0)).cast("long").alias("spans"),
        )
    )


def attribute_key_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per (application, attribute key): spans carrying the key and how many hold non-string values."""
    raw = ig.explode_spans(_decoded(spark, folder))
    app = F.when(
        F.map_contains_key("attributes", F.lit(ig.APP_KEY)) & ~F.array_contains("non_string_keys", F.lit(ig.APP_KEY)),
        F.col("attributes")[ig.APP_KEY],
    )
    keys = raw.select(
        app.alias("application"),
        F.explode(F.map_keys("attributes")).alias("attribute_key"),
        "non_string_keys",
    )
    return keys.groupBy("application", "attribute_key").agg(
        F.count(F.lit(1)).alias("spans"),
        F.count(F.when(F.array_contains("non_string_keys", F.col("attribute_key")), 1)).alias("non_string"),
    )


def translated_as_spans(translated: DataFrame) -> DataFrame:
    """Translated span rows as canonical reconstruction input (`seq` = arrival_seq).

    Keep payload_seq and position in them if an arrival_seq may be null.
    """
    seq = F.coalesce("arrival_seq", ig.arrival_order()) if "payload_seq" in translated.columns else F.col("arrival_seq")
    return translated.select(seq.alias("seq"), *[f.name for f in schemas.SPANS.fields if f.name != "seq"])


def dumps_to_traces(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end import: payloads to reduced traces in one job, no intermediate topic.

    Writes the rejected payloads and spans and the reduced traces keyed by
    representative id; returns the traces as read back.
    """
    decoded = _decoded(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        spans, rejected = ig.translate(decoded, keep=("payload_seq", "position"))
        reduced = reconstruct(translated_as_spans(spans))
        out = tables.run_folder(spark, "dumps_to_traces")
        tables.write_table(rejected, f"{out}/rejected")
        tables.write_traces(reduced, f"{out}/traces")
    finally:
        decoded.unpersist()
    return tables.read_back(spark, f"{out}/traces", reduced)
