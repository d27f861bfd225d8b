"""Call trees and what is drawn from them, against their definitions applied to all pairs of spans."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from table_checks import spark_rows
from tracefold import schemas
from tracefold.plans import calls

ZERO = "0" * 32


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up spans: nested and overlapping ones, equal bounds, ends before starts, copies, missing starts and ids."""
    rng, rows = random.Random(13), []
    at = dt.datetime(2026, 5, 4)
    for t in range(60):
        trace = ZERO if t == 0 else None if t == 1 else f"trace{t}"
        for _ in range(1 if t == 2 else rng.randint(1, 14)):
            start = rng.choice([0, 5, 5, 10, 20, 30]) + rng.randint(0, 3)
            seconds = None if rng.random() < 0.03 else (0, 0) if rng.random() < 0.05 else (100 + t, start * 1_000_000 + rng.choice([0, 0, 7]))
            end = (100 + t) * 1000 + start + rng.choice([-2, 0, 5, 5, 10, 40])
            rows.append((len(rows), trace, f"s{len(rows)}", seconds, end, 3, rng.choice(["main", "db", "db", "io", None] if rng.random() < 0.1 else ["main", "db", "io"]), 1, "h", "a", at))
            if rng.random() < 0.15:
                rows.append((len(rows), *rows[-1][1:]))
    path = str(tmp_path_factory.mktemp("calls"))
    spark.createDataFrame(rows, schemas.SPAN_RECORDS).repartition(4).write.parquet(f"{path}/span_records.parquet")
    return path, rows


def traces(rows):
    """(offset, operation, start, end) of each trace's spans without copies."""
    seen, out = set(), defaultdict(list)
    for offset, trace, span, start, end, duration, operation, *rest in rows:
        content = (trace, span, start, end, duration, operation, *rest[:-1])
        if trace not in (None, ZERO) and start and start != (0, 0) and operation and content not in seen:
            ns = start[0] * 10**9 + start[1]
            out[trace].append((offset, operation, ns, max(ns, end * 10**6)))
        seen.add(content)
    return out


def caller(s, spans):
    def encloses(p):
        return p is not s and p[2] <= s[2] and p[3] >= s[3] and ((p[2], p[3]) != (s[2], s[3]) or p[0] < s[0])

    return min((p for p in spans if encloses(p)), key=lambda p: (p[3] - p[2], -p[2], -p[0]), default=None)


def covered(spans):
    """Length of the union of spans, counted in the pieces between all their bounds."""
    cuts = sorted({x for s in spans for x in s[2:]})
    return sum(b - a for a, b in zip(cuts, cuts[1:]) if any(s[2] <= a and b <= s[3] for s in spans))


def plain_tree(rows):
    """trace -> list of (span or the trace itself, caller, depth, callees, own time, critical time)."""
    out = {}
    for trace, spans in traces(rows).items():
        above = {s[0]: caller(s, spans) for s in spans}
        top = (None, None, min(s[2] for s in spans), max(s[3] for s in spans))
        below = {s[0]: [c for c in spans if (above[c[0]] or top)[0] == s[0]] for s in [*spans, top]}
        critical = dict.fromkeys(below, 0)

        def walk(row):
            moment, own = row[3], row[3] - row[2]
            while ready := [c for c in below[row[0]] if c[3] <= moment and c[3] > c[2]]:
                last = max(ready, key=lambda c: c[3])
                moment, own = last[2], own - (last[3] - last[2])
                walk(last)
            critical[row[0]] = own

        walk(top)
        depth = lambda s: 0 if above[s[0]] is None else 1 + depth(above[s[0]])
        out[trace] = [(s, above.get(s[0]), None if s is top else depth(s), len(below[s[0]]), s[3] - s[2] - covered(below[s[0]]), critical[s[0]]) for s in [*spans, top]]
    return out


def test_call_tree_and_critical_path(spark, folder):
    path, rows = folder
    trees = plain_tree(rows)
    want = [(s[0], t, s[1], p and p[0], p and p[1], depth, n) for t, tree in trees.items() for s, p, depth, n, _, _ in tree if s[0] is not None]
    assert len(want) > 200 and max(w[5] for w in want) >= 3
    assert spark_rows(calls.trace_call_tree(spark, path)) == sorted(want, key=repr)
    want = [(t, s[0], s[1], s[3] - s[2], own, critical) for t, tree in trees.items() for s, _, _, _, own, critical in tree]
    assert spark_rows(calls.trace_critical_path(spark, path)) == sorted(want, key=repr)
    for t, tree in trees.items():
        assert sum(x[5] for x in tree) == tree[-1][0][3] - tree[-1][0][2], t


def test_repeated_calls(spark, folder):
    path, rows = folder
    groups = defaultdict(list)
    for tree in plain_tree(rows).values():
        for s, p, *_ in tree:
            if p:
                groups[p[1], s[1], p[0]].append(s)
    found = defaultdict(list)
    for (above, operation, _), spans in groups.items():
        found[above, operation].append((len(spans), covered(spans)))
    want = [(*k, len(g), sum(n > 1 for n, _ in g), sum(n for n, _ in g), max(n for n, _ in g), sum(c for n, c in g if n > 1)) for k, g in found.items() if any(n > 1 for n, _ in g)]
    assert want and spark_rows(calls.repeated_calls(spark, path)) == sorted(want, key=repr)


def test_tail_latency_causes(spark, folder):
    path, rows = folder
    kinds = defaultdict(list)
    for tree in plain_tree(rows).values():
        entry = min((s for s, *_ in tree[:-1]), key=lambda s: (s[2], s[0]))[1]
        times = defaultdict(int)
        for s, *_, critical in tree:
            times[s[1]] += critical
        kinds[entry].append((tree[-1][0][3] - tree[-1][0][2], times))
    want = []
    for entry, found in kinds.items():
        limit = sorted(length for length, _ in found)[math.ceil(19 * len(found) / 20) - 1]
        slow, others = [t for n, t in found if n > limit], [t for n, t in found if n <= limit]
        if slow:
            mean = lambda traces, operation: round(sum(t[operation] for t in traces) / len(traces), 6)
            want += [(entry, o, len(found), len(slow), mean(slow, o), mean(others, o)) for o in {o for _, t in found for o in t}]
    assert want and spark_rows(calls.tail_latency_causes(spark, path)) == sorted(want, key=repr)
