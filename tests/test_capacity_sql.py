"""Capacity reports and trace corrections against their DuckDB statements, and their laws."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, data_folders, duck, sf_folder, spark_rows
from tracefold import schemas
from tracefold.plans import capacity, corrections, reconstruction

CASES = [
    (capacity.application_structure, capacity.APPLICATION_STRUCTURE_SQL),
    (capacity.host_peak_concurrency, capacity.HOST_PEAK_CONCURRENCY_SQL),
    (capacity.operation_latency_shift, capacity.OPERATION_LATENCY_SHIFT_SQL),
    (corrections.late_trace_corrections, corrections.LATE_TRACE_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("folder", data_folders())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_corrections_complete_the_table_once(spark):
    folder = sf_folder()
    found = corrections.late_trace_corrections(spark, folder)
    once = corrections.apply_corrections(reconstruction.reconstruct_traces(spark, folder), found)
    complete = spark_rows(reconstruction.reconstruct_traces_all_spans(spark, folder), once.columns)
    assert found.count() > 0
    assert spark_rows(once) == complete
    assert spark_rows(corrections.apply_corrections(once, found)) == complete


def test_structure_counts_each_trace_once_on_a_path(spark, scratch_dir):
    # "a-x" sorts between "a" and "a.b", yet is no part of the package "a".
    calls = [("t1", "a"), ("t1", "a-x"), ("t1", "a.b"), ("t1", "a.b"), ("t1", "a.b.c"), ("t2", "a.b.d"), ("t2", "a..b"), ("t2", ".a")]
    fields = {f.name: None for f in schemas.SPAN_RECORDS.fields}
    start = {"seconds": 1777881600, "nano_adjust": 0}
    rows = [fields | {"record_offset": i, "trace_id": t, "start_time": start, "operation_name": o, "request_count": 1, "hostname": "h"} for i, (t, o) in enumerate(calls)]
    spark.createDataFrame(rows, schemas.SPAN_RECORDS).write.parquet(f"{scratch_dir}/span_records.parquet")
    got = {r.path: (r.depth, r.spans, r.own_spans, r.traces, r.hosts) for r in capacity.application_structure(spark, scratch_dir).collect()}
    assert got == {
        "a": (1, 6, 1, 2, 1), "a-x": (1, 1, 1, 1, 1), "a.b": (2, 4, 2, 2, 1), "a.b.c": (3, 1, 1, 1, 1), "a.b.d": (3, 1, 1, 1, 1),
        "a.": (2, 1, 0, 1, 1), "a..b": (3, 1, 1, 1, 1), "": (1, 1, 0, 1, 1), ".a": (2, 1, 1, 1, 1),
    }
