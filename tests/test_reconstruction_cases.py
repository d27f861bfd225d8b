"""Hand-built reconstruction cases, checked in final and record-by-record modes.

Every span runs on host `h1` in app `app1`; the step is both the
arrival order and the span id.
"""

from __future__ import annotations

import pytest

from tracefold import schemas
from tracefold.operators import spans as sp
from tracefold.operators import updates as up
from tracefold.plans.reconstruction import reconstruct

# case -> [(step, trace_id, (seconds, nanos), end_ms, operation, request_count)]
CASES = {
    "interleave": [
        (1, "a", (8, 0), 8100, "A", 1),
        (2, "b", (8, 100000000), 8150, "A", 1),
        (3, "b", (8, 200000000), 8300, "B", 1),
        (4, "a", (8, 300000000), 8400, "B", 1),
        (5, "a", (8, 400000000), 8500, "B", 5),
    ],
    "repeat": [
        (1, "m1", (8, 500000000), 9000, "Load", 3),
        (2, "m1", (9, 0), 8800, "Load", 1),
    ],
    "split": [
        (1, "n1", (3, 0), 3100, "Get", 1),
        (2, "n1", (5, 0), 5200, "Get", 1),
    ],
}

# Expected reduced traces when each finished trace is reduced once:
# (window start s, trace_id, trace_count, start, end_ms, duration_ns, [(operation, request_count)])
FINAL = {
    "interleave": [
        (8, "a", 2, (8, 0), 8500, 500000000, [("A", 1), ("B", 2)]),
    ],
    "repeat": [
        (8, "m1", 1, (8, 500000000), 9000, 500000000, [("Load", 4)]),
    ],
    "split": [
        (0, "n1", 1, (3, 0), 3100, 100000000, [("Get", 1)]),
        (4, "n1", 1, (5, 0), 5200, 200000000, [("Get", 1)]),
    ],
}

# Expected record-by-record output, one row per step:
# (step, window start s, trace_id, trace_count, start, end_ms, duration_ns, [(operation, request_count)])
UPDATES = {
    "interleave": [
        (1, 8, "a", 1, (8, 0), 8100, 100000000, [("A", 1)]),
        (2, 8, "a", 2, (8, 0), 8150, 100000000, [("A", 1)]),
        (3, 8, "b", 1, (8, 100000000), 8300, 200000000, [("A", 1), ("B", 1)]),
        (4, 8, "b", 2, (8, 0), 8400, 200000000, [("A", 1), ("B", 1)]),
        (5, 8, "b", 3, (8, 0), 8500, 200000000, [("A", 1), ("B", 2)]),
    ],
    "repeat": [
        (1, 8, "m1", 1, (8, 500000000), 9000, 500000000, [("Load", 3)]),
        (2, 8, "m1", 2, (8, 500000000), 9000, 500000000, [("Load", 4)]),
    ],
    "split": [
        (1, 0, "n1", 1, (3, 0), 3100, 100000000, [("Get", 1)]),
        (2, 4, "n1", 1, (5, 0), 5200, 200000000, [("Get", 1)]),
    ],
}


def ns(t):
    return t[0] * 1_000_000_000 + t[1]


def case_spans(spark, case):
    rows = [
        (step, tid, str(step), ns(start), end_ms, 10, op, rc, "h1", "app1")
        for step, tid, start, end_ms, op, rc in CASES[case]
    ]
    return spark.createDataFrame(rows, schemas.SPANS)


def ops(spans):
    return [(s["operation_name"], s["request_count"]) for s in spans]


@pytest.mark.parametrize("case", sorted(CASES))
def test_final_mode(spark, case):
    got = sorted(
        (r.window_start_ms // 1000, r.trace_id, r.trace_count, r.start_ns, r.end_ms, r.duration_ns, ops(r.spans))
        for r in reconstruct(case_spans(spark, case)).collect()
    )
    want = sorted((w, t, c, ns(s), e, d, o) for w, t, c, s, e, d, o in FINAL[case])
    assert got == want


@pytest.mark.parametrize("case", sorted(CASES))
def test_updates_mode(spark, case):
    accepted = sp.drop_late_spans(sp.assign_windows(case_spans(spark, case)))
    rows = up.reduced_trace_updates(up.trace_snapshots(accepted)).collect()
    got = sorted(
        (r.seq, r.window_start_ms // 1000, r.trace_id, r.trace_count, r.start_ns, r.end_ms, r.duration_ns, ops(r.spans))
        for r in rows
    )
    want = sorted((st, w, t, c, ns(s), e, d, o) for st, w, t, c, s, e, d, o in UPDATES[case])
    assert got == want


def test_spans_sorted_by_start_with_arrival_ties(spark):
    rows = [
        (1, "t", "1", ns((5, 13)), 20, 1, "OpB", 1, "h", "a"),
        (2, "t", "2", ns((5, 0)), 10, 1, "OpA", 1, "h", "a"),
        (3, "t", "3", ns((5, 0)), 10, 1, "OpC", 1, "h", "a"),
    ]
    (r,) = reconstruct(spark.createDataFrame(rows, schemas.SPANS)).collect()
    assert [s["operation_name"] for s in r.spans] == ["OpA", "OpC", "OpB"]
    assert [e["operation_name"] for e in r.shape] == ["OpB", "OpA", "OpC"]


def test_merge_keeps_first_host_and_counts_records(spark):
    rows = [
        (1, "t", "1", ns((1, 0)), 1500, 1, "Op", 5, "host-a", "a"),
        (2, "t", "2", ns((1, 1)), 1600, 1, "Op", 7, "host-b", "a"),
    ]
    (r,) = reconstruct(spark.createDataFrame(rows, schemas.SPANS)).collect()
    (s,) = r.spans
    assert (s["hostname"], s["request_count"], s["span_id"]) == ("host-a", 6, "1")


def test_exact_late_rule(spark):
    starts = [10, 14, 9, 11, 30]
    rows = [(i + 1, "t%d" % i, str(i), ns((s, 0)), s * 1000, 1, "Op", 1, "h", "a") for i, s in enumerate(starts)]
    windowed = sp.assign_windows(spark.createDataFrame(rows, schemas.SPANS))
    late = sorted(r.seq for r in sp.late_spans(windowed).collect())
    assert late == [3, 4]  # the spans starting at 9 s and 11 s


def test_sub_millisecond_trace_has_negative_duration(spark):
    rows = [(1, "t", "1", ns((1, 900000)), 1000, 0, "Op", 1, "h", "a")]
    (r,) = reconstruct(spark.createDataFrame(rows, schemas.SPANS)).collect()
    assert r.duration_ns == -900000


def test_shapes_are_ordered(spark):
    rows = [
        (1, "x", "1", ns((1, 0)), 1000, 0, "A", 1, "h", "a"),
        (2, "x", "2", ns((1, 1)), 1000, 0, "B", 1, "h", "a"),
        (3, "y", "3", ns((1, 2)), 1000, 0, "B", 1, "h", "a"),
        (4, "y", "4", ns((1, 3)), 1000, 0, "A", 1, "h", "a"),
    ]
    assert reconstruct(spark.createDataFrame(rows, schemas.SPANS)).count() == 2


def test_update_mode_through_reconstruct(spark):
    rows = reconstruct(case_spans(spark, "interleave"), mode="updates").collect()
    assert sorted((r.seq, r.trace_count) for r in rows) == [(1, 1), (2, 2), (3, 1), (4, 2), (5, 3)]


def test_fallback_start_keeps_records_without_a_start(spark):
    from pyspark.sql import functions as F

    rows = [(1, "t", None, None, 5, 0, "Op", 1, "h", "a", None)]
    records = spark.createDataFrame(rows, schemas.SPAN_RECORDS)
    valid, rejected = sp.split_span_records(records)
    assert valid.count() == 0 and [r.reason for r in rejected.collect()] == ["null_start"]
    valid, rejected = sp.split_span_records(records, fallback_ns=F.lit(7_000_000_123))
    (r,) = valid.collect()
    assert r.start_ns == 7_000_000_123 and rejected.count() == 0
