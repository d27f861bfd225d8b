"""Exact order statistics, sessions, sliding windows and duplicate detection on spans.

The exact statistics never sort a group in one task: a group's values are
first folded into a histogram of (group, value) counts, which partial
aggregation builds map-side and whose size is bounded by the distinct values,
not by the rows. Ranks are then read off cumulative counts of the histogram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracefold.functions.columns import floor_div
from tracefold.operators.prefix_scan import Running, prefix_scan


def lower_median_by_histogram(df: DataFrame, group: Sequence[str], value: str, count: str = "n") -> DataFrame:
    """Per group: the value at rank ceil(n/2) ascending, from a (group, value, count) histogram."""
    group = list(group)
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*group)
    cum = df.withColumn("_cum", F.sum(count).over(w)).withColumn("_tot", F.sum(count).over(total))
    target = F.ceil(F.col("_tot") / F.lit(2))
    return cum.filter(F.col("_cum") >= target).groupBy(*group).agg(F.min(value).alias("median"), F.first("_tot").alias("total"))


def robust_baseline(spans: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n, lower median of `value` and lower median of |value - median| (MAD)."""
    hist = spans.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    med = lower_median_by_histogram(hist, [group], value)
    dev = (
        hist.join(med.select(group, "median"), group)
        .withColumn("_dev", F.abs(F.col(value) - F.col("median")))
        .groupBy(group, "_dev")
        .agg(F.sum("n").alias("n"))
    )
    mad = lower_median_by_histogram(dev, [group], "_dev").withColumnRenamed("median", "mad").drop("total")
    return med.join(mad, group).select(group, F.col("total").alias("n"), "median", "mad")


def sliding_window_starts(event_time_ms: str | Column, size_ms: int, slide_ms: int) -> Column:
    """Starts of every window [k*slide, k*slide + size) that contains the time."""
    last = floor_div(event_time_ms, slide_ms) * F.lit(slide_ms)
    n = size_ms // slide_ms
    return F.array(*[last - F.lit(j * slide_ms) for j in range(n)])


def sessions(
    spans: DataFrame,
    key: str,
    start_ns: str,
    end_ns: Column,
    gap_ns: int,
    bucket_width_ns: int = 1 << 30,
    checkpoint_between: bool = True,
) -> DataFrame:
    """Add `session_start_ns`: spans of a key form one session until a start lies more than
    `gap_ns` after the greatest end of every earlier-starting span of that key.

    Spans with equal starts always land in the same session, whatever their
    order. Both running steps are two-level prefix scans over time buckets of
    `bucket_width_ns`, so a key with a great many spans is spread over tasks.
    """
    staged = spans.withColumn("_end_ns", end_ns)
    before = prefix_scan(staged, [key], start_ns, [Running("_prev_end", "max", "_end_ns")], bucket_width_ns, frame="before")
    flagged = before.withColumn(
        "_new_start",
        F.when(
            F.col("_prev_end").isNull() | (F.col(start_ns) > F.col("_prev_end") + F.lit(gap_ns)), F.col(start_ns)
        ),
    )
    if checkpoint_between:
        # The second scan reads its input twice (bucket totals and rows); cut the lineage
        # so the first scan is not run twice.
        flagged = flagged.checkpoint()
    opened = prefix_scan(flagged, [key], start_ns, [Running("session_start_ns", "max", "_new_start")], bucket_width_ns, frame="peers")
    return opened.drop("_end_ns", "_prev_end", "_new_start")


def content_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the listed columns' JSON text (null fields written out), a content address."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def repeated_records(df: DataFrame, order: str, content: Sequence[str]) -> DataFrame:
    """Rows whose content equals that of a row with a smaller `order`, with the first one's order and copy number.

    Equal content is found through a content address. Only addresses that occur
    more than once are ranked, which few do; the running count per
    address is a two-level prefix scan, so a record re-sent many times is not
    ranked in one task.
    """
    keyed = df.select(order, content_digest(content).alias("_digest"))
    repeated = keyed.groupBy("_digest").count().where("count > 1").select("_digest")
    scanned = prefix_scan(
        keyed.join(repeated, "_digest", "left_semi"),
        ["_digest"],
        order,
        [Running("_occurrence", "sum", F.lit(1)), Running("_original", "min", order)],
    )
    return scanned.filter(F.col("_occurrence") > 1).select(
        order, F.col("_original").alias("original"), (F.col("_occurrence") - 1).cast("int").alias("copy_number")
    )
