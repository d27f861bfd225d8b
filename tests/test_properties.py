"""Reconstruction against a plain sequential model, on random spans in random layouts."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tracefold import schemas
from tracefold.plans.reconstruction import reconstruct

WINDOW = 4000
GRACE = 2000


def sequential_model(spans, grace=GRACE):
    """Spans applied one by one in arrival order, the way a single-partition stream would; none is late without `grace`."""
    clock = None
    merged = {}
    for seq, tid, sid, start, end, dur, op, rc, host, app in sorted(spans):
        et = start // 1_000_000
        clock = et if clock is None else max(clock, et)
        w = et // WINDOW * WINDOW
        if grace is not None and w + WINDOW <= clock - grace:
            continue
        m = merged.get((w, tid, op))
        if m is None:
            merged[(w, tid, op)] = dict(sid=sid, start=start, end=end, dur=dur, rc=rc, host=host, app=app, first=seq, last=seq)
        else:
            m["start"], m["end"], m["rc"], m["last"] = min(m["start"], start), max(m["end"], end), m["rc"] + 1, seq
    traces = {}
    for (w, tid, op), m in merged.items():
        traces.setdefault((w, tid), []).append((op, m))
    groups = {}
    for (w, tid), ms in traces.items():
        ms.sort(key=lambda x: x[1]["first"])
        shape = tuple((op, m["host"], m["app"]) for op, m in ms)
        start = min(m["start"] for _, m in ms)
        end = max(m["end"] for _, m in ms)
        t = dict(tid=tid, start=start, end=end, first=ms[0][1]["first"], last=max(m["last"] for _, m in ms), ms=ms)
        groups.setdefault((w, shape), []).append(t)
    out = set()
    for (w, shape), ts in groups.items():
        rep = min(ts, key=lambda t: t["first"])
        last = max(ts, key=lambda t: t["last"])
        spans_out = sorted(last["ms"], key=lambda x: (x[1]["start"], x[1]["first"]))
        out.add(
            (
                w,
                shape,
                rep["tid"],
                len(ts),
                min(t["start"] for t in ts),
                max(t["end"] for t in ts),
                rep["end"] * 1_000_000 - rep["start"],
                tuple((op, m["rc"], m["host"], m["sid"]) for op, m in spans_out),
            )
        )
    return out


span_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),  # trace
        st.integers(0, 20_000),  # start, ms
        st.integers(0, 999_999),  # sub-ms part of the start, ns
        st.integers(-50, 3_000),  # end minus start, ms (may be negative)
        st.sampled_from(["Op1", "Op2", "Op3"]),
        st.integers(1, 3),  # request count
        st.sampled_from(["h1", "h2"]),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=span_rows, order=st.randoms(use_true_random=False), parts=st.integers(1, 5))
def test_reconstruction_matches_sequential_model(spark, rows, order, parts):
    spans = []
    seqs = list(range(1, len(rows) + 1))
    order.shuffle(seqs)  # arrival order independent of start order
    for seq, (tid, ms, sub, dur, op, rc, host) in zip(seqs, rows):
        start = ms * 1_000_000 + sub
        spans.append((seq, tid, f"s{seq}", start, ms + dur, dur, op, rc, host, "app"))
    shuffled = list(spans)
    order.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, schemas.SPANS).repartition(parts)
    got = {
        (
            r.window_start_ms,
            tuple((e.operation_name, e.hostname, e.app_name) for e in r.shape),
            r.trace_id,
            r.trace_count,
            r.start_ns,
            r.end_ms,
            r.duration_ns,
            tuple((s.operation_name, s.request_count, s.hostname, s.span_id) for s in r.spans),
        )
        for r in reconstruct(df).collect()
    }
    assert got == sequential_model(spans)
