"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import pytest

from brewlake import jobs
from brewlake.sql import available, reference_sql
from tests import oracle


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    got = getattr(jobs, name)(spark, folder).collect()
    want = oracle.duck_rows(folder, reference_sql(name))
    problem = oracle.diff(got, want)
    assert not problem, problem
