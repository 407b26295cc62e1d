"""Check that every job with a SQL definition returns exactly the same result as that SQL."""

import pytest

from swapmeet.plans.catalog import get_jobs, load_sql_definition
from tests.compare import assert_matches_sql_definition

JOBS_WITH_SQL = [job for job in get_jobs().values() if load_sql_definition(job)]


@pytest.mark.concurrent
@pytest.mark.parametrize("data_set", ["sf0.01", "crowded", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_definition(spark, data_sets, data_set, job):
    data_dir = data_sets[data_set]
    assert_matches_sql_definition(job, job(spark, data_dir), data_dir)
