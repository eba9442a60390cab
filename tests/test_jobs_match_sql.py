"""Tests that every job expressible in SQL returns the same rows, column names and types as its reference query."""

import pytest

from lapledger import crosscheck
from tests.support.compare import assert_same_rows

STATEMENTS = crosscheck.load_statements()


@pytest.fixture(scope="module")
def results(dataset, request):
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    return dataset.run_all(dict.fromkeys(selected_jobs))


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(dataset, results, job):
    actual = results[job].result()
    expected = dataset.duck.sql(STATEMENTS[job]).to_arrow_table()

    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
