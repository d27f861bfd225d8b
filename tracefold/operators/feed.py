"""Operators over the reduced trace topic (the consumer side).

Every operator is narrow (a projection over one record and its span list)
except the latest-per-trace reduction, which is a partial + final aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefold.functions.columns import floor_div, timestamp_ns

FEED_REJECT_REASONS = ("null_span_list", "empty_span_list", "null_span_field", "bounds_mismatch")

_REQUIRED_SPAN_FIELDS = ("span_id", "trace_id", "start_time", "operation_name", "hostname", "app_name")


def span_count(span_list: str = "span_list") -> Column:
    """Number of elements, null for a null list."""
    return F.when(F.col(span_list).isNull(), F.lit(None).cast("int")).otherwise(F.size(span_list))


def feed_reject_reason() -> Column:
    """First schema failure of a received trace record, or null."""
    has_null_field = F.exists(
        "span_list", lambda s: reduce(lambda a, b: a | b, [s[f].isNull() for f in _REQUIRED_SPAN_FIELDS], s.isNull())
    )
    least_start = F.array_min(F.transform("span_list", lambda s: timestamp_ns(s["start_time"])))
    greatest_end = F.array_max(F.transform("span_list", lambda s: s["end_time_ms"]))
    mismatch = (timestamp_ns("start_time") != least_start) | (F.col("end_time_ms") != greatest_end)
    return (
        F.when(F.col("span_list").isNull(), F.lit("null_span_list"))
        .when(F.size("span_list") == 0, F.lit("empty_span_list"))
        .when(has_null_field, F.lit("null_span_field"))
        .when(mismatch, F.lit("bounds_mismatch"))
    )


def split_trace_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records, quarantine of (record_offset, trace_id, reason))."""
    staged = feed.withColumn("reason", feed_reject_reason())
    return (
        staged.filter(F.col("reason").isNull()).drop("reason"),
        staged.filter(F.col("reason").isNotNull()).select("record_offset", "trace_id", "reason"),
    )


def latest_per_trace(feed: DataFrame) -> DataFrame:
    """The newest record (greatest record_offset) of every trace id, all columns."""
    others = [c for c in feed.columns if c != "trace_id"]
    latest = feed.groupBy("trace_id").agg(F.max_by(F.struct(*others), "record_offset").alias("_r"))
    return latest.select("trace_id", *[F.col(f"_r.{c}").alias(c) for c in others])


def foreign_span_records(feed: DataFrame) -> DataFrame:
    """Records whose span list holds spans of other traces, with the foreign ids."""
    foreign = F.filter("span_list", lambda s: s["trace_id"].isNull() | (s["trace_id"] != F.col("trace_id")))
    staged = feed.select("record_offset", "trace_id", F.size("span_list").alias("spans"), foreign.alias("_f"))
    return staged.filter(F.size("_f") > 0).select(
        "record_offset",
        "trace_id",
        "spans",
        F.size("_f").alias("foreign_spans"),
        F.array_sort(F.array_distinct(F.filter(F.transform("_f", lambda s: s["trace_id"]), lambda t: t.isNotNull()))).alias(
            "foreign_ids"
        ),
    )


def operation_requests(latest: DataFrame) -> DataFrame:
    """Per (operation, app) over the span lists: elements, requests, requests weighted by trace_count."""
    spans = latest.select("trace_count", F.explode("span_list").alias("s"))
    return spans.groupBy(
        F.col("s.operation_name").alias("operation_name"), F.col("s.app_name").alias("app_name")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("s.request_count").cast("long")).alias("requests"),
        F.sum(F.col("s.request_count").cast("long") * F.col("trace_count").cast("long")).alias("weighted_requests"),
    )


def duration_recheck(feed: DataFrame) -> DataFrame:
    """Each record's duration recomputed from its bounds, with stale and negative flags."""
    recomputed = F.col("end_time_ms") * F.lit(1_000_000) - timestamp_ns("start_time")
    return feed.select(
        "record_offset",
        "trace_id",
        "duration_ns",
        recomputed.alias("recomputed_ns"),
    ).select(
        "*",
        (F.col("duration_ns") != F.col("recomputed_ns")).alias("stale"),
        (F.col("recomputed_ns") < 0).alias("negative"),
    )


def trace_summary(feed: DataFrame) -> DataFrame:
    """One summary line per received record: id, number of spans and similar-trace count."""
    n = span_count()
    return feed.select(
        "record_offset",
        "trace_id",
        n.alias("span_count"),
        "trace_count",
        F.format_string(
            "%s: stands for %s similar traces, span list of %s",
            F.col("trace_id"),
            F.col("trace_count").cast("string"),
            F.coalesce(n.cast("string"), F.lit("unknown length")),
        ).alias("line"),
    )


def span_details(feed: DataFrame) -> DataFrame:
    """One line per span of every record, ranked by start (ns), ties in list order, null starts first."""
    keyed = F.transform(
        "span_list",
        lambda s, i: F.struct(
            timestamp_ns(s["start_time"]).isNotNull().alias("has_start"),
            timestamp_ns(s["start_time"]).alias("start_ns"),
            i.alias("i"),
            s.alias("s"),
        ),
    )
    ranked = feed.select("record_offset", F.col("trace_id").alias("record_trace_id"), F.posexplode(F.array_sort(keyed)).alias("position", "k"))
    start_ms = floor_div(F.col("k.start_ns"), 1_000_000)
    return ranked.select(
        "record_offset",
        F.col("position").cast("int").alias("position"),
        "record_trace_id",
        F.col("k.s.trace_id").alias("span_trace_id"),
        start_ms.alias("start_ms"),
        F.col("k.s.end_time_ms").alias("end_ms"),
        F.col("k.s.operation_name").alias("operation_name"),
        F.col("k.s.request_count").alias("request_count"),
        F.format_string(
            "%s x%s [%s ms to %s ms]",
            F.col("k.s.operation_name"),
            F.col("k.s.request_count").cast("string"),
            start_ms.cast("string"),
            F.col("k.s.end_time_ms").cast("string"),
        ).alias("line"),
    )
