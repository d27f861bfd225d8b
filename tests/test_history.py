"""Histories of merged spans against DuckDB and their own definition, and percentiles from summaries within their bound."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_folders, duck, sf_folder, spark_rows
from tracefold.operators import spans as sp
from tracefold.operators import traces as tr
from tracefold.plans import history
from tracefold.plans import reconstruction as rc
from tracefold.sources import tables


@pytest.mark.parametrize("folder", data_folders())
def test_span_history_equals_the_statement(spark, folder):
    assert_same_rows(history.merged_span_history(spark, folder), duck(folder), history.MERGED_SPAN_HISTORY_SQL)


def test_history_as_of_an_arrival_is_what_had_been_merged(spark):
    records = tables.read_span_records(spark, tables.table_path(sf_folder(), "span_records"))
    accepted = tables.stored(rc.accepted_spans(rc.windowed_spans(records)), "accepted")
    kept = tables.stored(history.span_history(accepted), "history")
    for seq in (300, 1000):
        merged = tr.merge_spans(accepted.filter(F.col("seq") <= seq)).withColumnRenamed("last_seq", "valid_from_seq")
        assert spark_rows(history.as_of(kept, seq).drop("valid_to_seq")) == spark_rows(merged.select(*[c for c in kept.columns if c != "valid_to_seq"]))


@pytest.mark.parametrize("loads", [1, 3])
def test_period_percentiles_keep_their_bound_however_spans_were_loaded(spark, loads):
    records = tables.read_span_records(spark, tables.table_path(sf_folder("sf0.01"), "span_records"))
    spans = sp.valid_span_records(records).filter(F.col("start_ns") > 0).select("operation_name", "start_ns", "duration_ms", "record_offset")
    kept = None
    for i in range(loads):
        added = history.latency_summaries(spans.filter(F.col("record_offset") % loads == i))
        kept = tables.stored(added if kept is None else history.merged_summaries(kept, added), "summaries")
    values = defaultdict(list)
    for name, start, duration, _ in spans.collect():
        slot = start // 10**6 // history.SLOT_MS * history.SLOT_MS
        for i in range(6):
            values[name, slot - i * history.SLOT_MS].append(duration)
    found = history.period_percentiles(kept).collect()
    assert {(r.operation_name, r.period_start_ms): r.spans for r in found} == {k: len(v) for k, v in values.items()}
    for r in found:
        own = sorted(values[r.operation_name, r.period_start_ms])
        for share, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            ranks = [i + 1 for i, v in enumerate(own) if v == value]
            wanted = math.ceil(share * len(own))
            assert ranks and ranks[0] - 0.01 * len(own) <= wanted <= ranks[-1] + 0.01 * len(own), (r, share)
