"""Physical plans: scans read only the columns a job needs, and hot keys are split."""

from __future__ import annotations

from table_checks import sf_folder
from tracefold.operators.prefix_scan import MAX_SPREAD_WIDTH, MIN_SPREAD_WIDTH, spread_width
from tracefold.plans import analytics as an
from tracefold.plans import feed as fp


def read_schemas(df) -> list[str]:
    text = df._jdf.queryExecution().sparkPlan().toString()
    return [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]


def test_latency_stats_reads_only_needed_columns(spark):
    scans = " ".join(read_schemas(an.operation_latency_stats(spark, sf_folder())))
    for needed in ("operation_name", "duration_ms", "trace_id", "hostname"):
        assert needed in scans
    for unneeded in ("published_at", "span_id", "app_name", "end_time_ms"):
        assert unneeded not in scans


def test_duration_recheck_does_not_read_span_lists(spark):
    scans = " ".join(read_schemas(fp.feed_duration_recheck(spark, sf_folder())))
    assert "span_list" not in scans and "duration_ns" in scans


def test_spread_width_bounds(spark):
    df = spark.range(0, 10_000_000).withColumnRenamed("id", "seq")
    w = spread_width(df, "seq")
    assert MIN_SPREAD_WIDTH <= w <= MAX_SPREAD_WIDTH
    cores = spark.sparkContext.defaultParallelism
    assert 10_000_000 // w <= 4 * cores
