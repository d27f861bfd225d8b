"""Consumer jobs against their DuckDB statements on the shipped tables."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duck, data_folders
from tracefold.plans import feed as fp

CASES = [
    (fp.validate_trace_feed, fp.VALIDATE_TRACE_FEED_SQL, None),
    (fp.latest_trace_state, fp.LATEST_TRACE_STATE_SQL, None),
    (fp.foreign_span_records, fp.FOREIGN_SPAN_RECORDS_SQL, None),
    (fp.feed_operation_requests, fp.FEED_OPERATION_REQUESTS_SQL, None),
    (fp.feed_duration_recheck, fp.FEED_DURATION_RECHECK_SQL, None),
    (fp.trace_summary_report, fp.TRACE_SUMMARY_REPORT_SQL_KEYS, ["record_offset", "trace_id", "span_count", "trace_count"]),
    (
        fp.span_detail_report,
        fp.SPAN_DETAIL_REPORT_SQL_KEYS,
        ["record_offset", "position", "record_trace_id", "span_trace_id", "start_ms", "end_ms", "operation_name", "request_count"],
    ),
]


@pytest.mark.parametrize("folder", data_folders())
@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, columns):
    assert_same_rows(job(spark, folder), duck(folder), sql, columns)


def test_report_lines_name_their_values(spark):
    from table_checks import sf_folder

    rows = fp.trace_summary_report(spark, sf_folder()).filter("span_count is not null").limit(20).collect()
    for r in rows:
        assert r.trace_id in r.line and str(r.span_count) in r.line and str(r.trace_count) in r.line
    rows = fp.span_detail_report(spark, sf_folder()).filter("start_ms is not null").limit(20).collect()
    for r in rows:
        assert str(r.start_ms) in r.line and str(r.end_ms) in r.line and r.operation_name in r.line
