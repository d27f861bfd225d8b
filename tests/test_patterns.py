"""New request patterns and their nearest earlier ones, against all pairs."""

from __future__ import annotations

import random

import pytest

from table_checks import assert_same_rows, data_folders, duck
from tracefold.operators.patterns import nearest_earlier
from tracefold.plans import patterns


@pytest.mark.parametrize("folder", data_folders())
def test_changes_match_sql(spark, folder):
    assert_same_rows(patterns.pattern_changes(spark, folder), duck(folder), patterns.PATTERN_CHANGES_SQL)


def test_nearest_of_all_earlier_patterns(spark):
    rng = random.Random(4)
    rows = {(tuple(sorted(rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(1, 9)))), rng.randint(0, 3)): rng.randint(1, 3) for _ in range(250)}
    rows |= {(("only", "here"), 2): 1, (("a",), 0): 5}
    first: dict = {}
    for ops, hour in rows:
        first[ops] = min(hour, first.get(ops, hour))
    want = {}
    for ops, hour in first.items():
        best = (0.0, 0, None)
        for old in {o for o, h in rows if h < hour and set(o) & set(ops)}:
            past = sum(n for (o, h), n in rows.items() if o == old and h < hour)
            score = len(set(old) & set(ops)) / len(set(old) | set(ops))
            if (-score, -past, old) < (-best[0], -best[1], best[2] or ()) or best[2] is None:
                best = (score, past, old)
        if hour > 0:
            want[ops] = (hour, rows[ops, hour], best[2], best[0])
    table = spark.createDataFrame([(list(o), h, n) for (o, h), n in rows.items()], "operations array<string>, hour long, traces long")
    got = {tuple(r.operations): (r.hour, r.traces, r.nearest and tuple(r.nearest), r.similarity) for r in nearest_earlier(table).collect()}
    assert got == want


def test_no_patterns(spark):
    assert nearest_earlier(spark.createDataFrame([], "operations array<string>, hour long, traces long")).count() == 0
