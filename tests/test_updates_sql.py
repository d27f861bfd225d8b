"""Update-feed jobs against their DuckDB statements on the shipped tables."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, data_folders, duck
from tracefold.plans import updates as up

CASES = [
    (up.trace_updates, up.TRACE_UPDATES_SQL),
    (up.reconstruct_trace_updates, up.RECONSTRUCT_TRACE_UPDATES_SQL),
    (up.reduced_trace_table, up.REDUCED_TRACE_TABLE_SQL),
]


@pytest.mark.parametrize("folder", data_folders())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck(folder), sql)
