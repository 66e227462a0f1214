"""Compare each job that has a reference SQL query with its DuckDB result, row by row."""

import pytest

from tallyline.catalog import JOBS, SQL_FILES
from tests.support import assert_matches_sql


@pytest.mark.parametrize("name", [name for name in JOBS if name in SQL_FILES])
@pytest.mark.parametrize("data_dir", ["small", "awkward", "empty"], indirect=True)
def test_job_matches_reference_sql(spark, name, data_dir):
    assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)
