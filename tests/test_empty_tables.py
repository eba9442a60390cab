"""Tests that every job succeeds on empty tables, and that jobs listing columns or tables still list them."""

import pytest

from lapledger import crosscheck
from lapledger.jobs import JOBS
from tests.support.compare import assert_same_rows

STATEMENTS = crosscheck.load_statements() | {
    "approx_distinct_profile": crosscheck.build_standalone_sql(
        "SELECT table_name, column_name, 0, 0 FROM landed_columns"
    )
}


@pytest.fixture(scope="module")
def results(empty, request):
    return empty.run_all(
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_on_empty_tables(empty, results, job):
    assert_same_rows(
        results[job].result(),
        empty.duck.sql(STATEMENTS[job]).fetchall() if job in STATEMENTS else [],
    )
