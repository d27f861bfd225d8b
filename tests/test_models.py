"""Graph, sketch, sampling and model jobs, checked against brute-force versions or bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import duck, sf_folder
from tracefold.plans import analytics as an
from tracefold.plans import reconstruction as rc

VALID = """
SELECT *, start_time.seconds * 1000000000 + start_time.nano_adjust AS start_ns FROM span_records
WHERE trace_id IS NOT NULL AND start_time IS NOT NULL AND operation_name IS NOT NULL
  AND start_time.seconds * 1000000000 + start_time.nano_adjust >= 0
"""


def test_trace_sample_is_stable_whole_and_about_ten_percent(spark):
    folder = sf_folder("sf0.1")
    sample = an.trace_sample(spark, folder)
    kept = {r.trace_id for r in sample.select("trace_id").distinct().collect()}
    all_ids = {r[0] for r in duck(folder).execute(f"SELECT DISTINCT trace_id FROM ({VALID})").fetchall()}
    assert len(all_ids) >= 10_000
    assert abs(len(kept) / len(all_ids) - 0.10) <= 0.01
    n_rows = duck(folder).execute(
        f"SELECT count(*) FROM ({VALID}) WHERE trace_id IN (SELECT unnest(?::VARCHAR[]))", [sorted(kept)]
    ).fetchone()[0]
    assert sample.count() == n_rows
    assert {r.trace_id for r in an.trace_sample(spark, folder).select("trace_id").distinct().collect()} == kept


def test_approx_top_operations_bounds(spark):
    folder = sf_folder("sf0.01")
    exact = dict(duck(folder).execute(f"SELECT operation_name, count(*) FROM ({VALID}) GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r.operation_name: r.approx_spans for r in an.approx_top_operations(spark, folder).collect()}
    assert len(got) <= 20
    for op, c in exact.items():
        if c > n / 20:
            assert op in got
    for op, a in got.items():
        assert exact[op] >= n / 20 - n / 1000
        assert abs(a - exact[op]) <= n / 1000


def _rank_ok(values, v, q, slack):
    xs = sorted(values)
    target = math.ceil(q * len(xs))
    lo = sum(1 for x in xs if x < v) + 1
    hi = sum(1 for x in xs if x <= v)
    return lo - slack <= target <= hi + slack


def test_latency_quantiles_within_rank_bounds(spark):
    folder = sf_folder("sf0.01")
    values = defaultdict(list)
    for op, d in duck(folder).execute(f"SELECT operation_name, duration_ms FROM ({VALID})").fetchall():
        values[op].append(d)
    for r in an.operation_latency_quantiles(spark, folder).collect():
        xs = values[r.operation_name]
        assert r.spans == len(xs)
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert _rank_ok(xs, v, q, 0.01 * len(xs))


def test_arrival_delay_quantiles_within_rank_bounds(spark):
    folder = sf_folder("sf0.01")
    values = defaultdict(list)
    sql = "SELECT app_name, epoch_us(published_at) // 1000 - end_time_ms FROM span_records WHERE app_name IS NOT NULL"
    for app, d in duck(folder).execute(sql).fetchall():
        values[app].append(d)
    for r in an.arrival_delay_quantiles(spark, folder).collect():
        xs = values[r.app_name]
        assert r.spans == len(xs)
        for q, v in ((0.5, r.p50_ms), (0.99, r.p99_ms), (0.999, r.p999_ms)):
            assert _rank_ok(xs, v, q, 0.001 * len(xs))


def test_extent_quantiles_within_rank_bounds(spark):
    folder = sf_folder("sf0.01")
    values = defaultdict(list)
    sql = f"SELECT window_start_ms // 60000 * 60000, end_ms * 1000000 - start_ns FROM ({rc.ASSEMBLE_TRACES_SQL})"
    for m, e in duck(folder).execute(sql).fetchall():
        values[m].append(e)
    for r in an.trace_extent_quantiles_by_minute(spark, folder).collect():
        xs = values[r.minute_start_ms]
        assert r.traces == len(xs)
        for q, v in ((0.5, r.p50_ns), (0.95, r.p95_ns), (0.99, r.p99_ns)):
            assert _rank_ok(xs, v, q, 0.01 * len(xs))


def test_approx_distinct_within_five_percent(spark):
    folder = sf_folder("sf0.01")
    exact = {(r.app_name, r.hour_start): r.traces for r in an.distinct_traces_per_app(spark, folder).collect()}
    got = {(r.app_name, r.hour_start): r.approx_traces for r in an.approx_distinct_traces_per_app(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_top_shapes_per_hour_counts(spark):
    folder = sf_folder("sf0.01")
    sql = f"""
    SELECT window_start_ms // 3600000 * 3600000 AS h, shape, sum(trace_count) AS n
    FROM ({rc.RECONSTRUCT_TRACES_SQL}) GROUP BY 1, 2"""
    per_hour = defaultdict(list)
    for h, _, n in duck(folder).execute(sql).fetchall():
        per_hour[h].append(n)
    got = defaultdict(list)
    for r in an.top_shapes_per_hour(spark, folder).collect():
        got[r.hour_start_ms].append((r.rank, r.traces))
    assert set(got) == set(per_hour)
    for h, ranked in got.items():
        ranked.sort()
        assert [k for k, _ in ranked] == list(range(1, len(ranked) + 1))
        assert [n for _, n in ranked] == sorted(per_hour[h], reverse=True)[:10]


def test_shape_latency_profile_within_rank_bounds(spark):
    folder = sf_folder("sf0.01")
    values = defaultdict(list)
    sql = f"SELECT shape, end_ms * 1000000 - start_ns FROM ({rc.ASSEMBLE_TRACES_SQL})"
    for shape, e in duck(folder).execute(sql).fetchall():
        values[tuple((x["operation_name"], x["hostname"], x["app_name"]) for x in shape)].append(e)
    rows = an.shape_latency_profile(spark, folder).collect()
    assert len(rows) == len(values)
    for r in rows:
        xs = values[tuple((x.operation_name, x.hostname, x.app_name) for x in r.shape)]
        assert r.traces == len(xs)
        for q, v in ((0.5, r.p50_ns), (0.95, r.p95_ns), (0.99, r.p99_ns)):
            assert _rank_ok(xs, v, q, 0.01 * len(xs))
