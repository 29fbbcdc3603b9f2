"""Compare each report that has a reference SQL query with that query's result."""

import pytest

from tests.expected_rows import SQL
from tests.named_reports import get_report
from tests.support import assert_matches_sql, run_concurrently


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    return run_concurrently(
        spark, request, lambda name: get_report(name)(spark, data_dir).toArrow()
    )


@pytest.mark.parametrize("name", SQL)
def test_report_matches_sql(results, data_dir, name):
    assert_matches_sql(results[name].result(), SQL[name], data_dir)
