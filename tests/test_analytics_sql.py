"""Span and trace analytics against their DuckDB statements on the shipped tables."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, data_folders, duck
from tracefold.plans import analytics as an

CASES = [
    (an.orphan_span_share, an.ORPHAN_SPAN_SHARE_SQL),
    (an.distinct_traces_per_app, an.DISTINCT_TRACES_PER_APP_SQL),
    (an.operation_latency_stats, an.OPERATION_LATENCY_STATS_SQL),
    (an.clock_skew_hosts, an.CLOCK_SKEW_HOSTS_SQL),
    (an.host_window_load, an.HOST_WINDOW_LOAD_SQL),
    (an.operation_rate_sliding, an.OPERATION_RATE_SLIDING_SQL),
    (an.duration_outliers, an.DURATION_OUTLIERS_SQL),
    (an.span_redeliveries, an.SPAN_REDELIVERIES_SQL),
    (an.trace_sessions, an.TRACE_SESSIONS_SQL),
    (an.span_table_load, an.SPAN_TABLE_LOAD_SQL),
    (an.trace_size_histogram, an.TRACE_SIZE_HISTOGRAM_SQL),
    (an.largest_trace_per_window, an.LARGEST_TRACE_PER_WINDOW_SQL),
    (an.split_traces, an.SPLIT_TRACES_SQL),
    (an.top_slowest_traces, an.TOP_SLOWEST_TRACES_SQL),
    (an.operation_cooccurrence, an.OPERATION_COOCCURRENCE_SQL),
    (an.shape_catalog, an.SHAPE_CATALOG_SQL),
    (an.shape_novelty, an.SHAPE_NOVELTY_SQL),
    (an.app_dependency_edges, an.APP_DEPENDENCY_EDGES_SQL),
    (an.span_quality_summary, an.SPAN_QUALITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", data_folders())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck(folder), sql)
