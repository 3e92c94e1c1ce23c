"""Test each job with an exact result against reference SQL on sample, edge-case and empty data."""

from __future__ import annotations

import pytest

from forumlake.jobs import sql
from forumlake.jobs.catalog import JOBS
from tests.support import (
    create_cluster_like_session,
    assert_matches_sql,
    precompute_in_parallel,
)

JOBS_WITH_SQL = sorted(sql.get_job_queries())
JOBS_WITHOUT_SQL = sorted(set(JOBS) - set(JOBS_WITH_SQL))


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def result_of(request, spark, folders):
    def run_job(name, data):
        session = (
            create_cluster_like_session(spark)
            if data == "awkward"
            else spark.newSession()
        )
        return JOBS[name](session, folders[data]).toArrow()

    yield from precompute_in_parallel(request, run_job)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(result_of, folders, name, data):
    result = result_of(name=name, data=data)
    assert_matches_sql(result, name, folders[data])
    assert len(result) > 0 or data == "empty"


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("data", ["empty"])
def test_job_without_reference_sql_handles_empty_input(result_of, name, data):
    assert len(result_of(name=name, data=data)) == 0
