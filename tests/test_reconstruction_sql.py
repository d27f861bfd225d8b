"""Reconstruction jobs against their DuckDB statements on the shipped tables."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duck, data_folders
from tracefold.plans import reconstruction as rc

CASES = [
    (rc.validate_span_records, rc.VALIDATE_SPAN_RECORDS_SQL),
    (rc.span_windows, rc.SPAN_WINDOWS_SQL),
    (rc.late_spans, rc.LATE_SPANS_SQL),
    (rc.merge_spans, rc.MERGE_SPANS_SQL),
    (rc.assemble_traces, rc.ASSEMBLE_TRACES_SQL),
    (rc.reconstruct_traces, rc.RECONSTRUCT_TRACES_SQL),
    (rc.reconstruct_traces_all_spans, rc.RECONSTRUCT_TRACES_ALL_SPANS_SQL),
    (rc.window_reconstruction_summary, rc.WINDOW_RECONSTRUCTION_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", data_folders())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck(folder), sql)
