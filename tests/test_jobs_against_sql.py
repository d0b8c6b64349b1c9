"""Check that each deterministic job matches its reference SQL query on sample, edge-case and empty datasets."""

import pytest

from tests.comparing import assert_matches_sql
from tickerpulse.plans import sql
from tickerpulse.plans.catalog import JOBS

JOBS_WITH_SQL = [name for name in JOBS if name in sql.names()]


@pytest.fixture(scope="module")
def comparisons(spark, data_dirs, side_by_side):
    def compare_with_sql(name: str, data: str) -> int:
        return assert_matches_sql(
            JOBS[name](spark, str(data_dirs[data])), name, data_dirs[data]
        )

    return side_by_side(test_job_matches_its_statement, compare_with_sql)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_job_matches_its_statement(comparisons, name, data):
    row_count = comparisons[frozenset({name, data})].result()
    assert row_count > 0 or data == "empty"


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_jobs_without_sql_return_no_rows_for_empty_input(spark, data_dirs, name):
    assert JOBS[name](spark, str(data_dirs["empty"])).collect() == []
