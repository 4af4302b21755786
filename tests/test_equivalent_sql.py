"""Check that each job with a SQL equivalent matches it on realistic and adversarial data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.equivalent_sql import equivalent_sql
from martwright.jobs import JOBS
from tests.agreement import assert_matches_sql, submit_selected_checks


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, hostile_dir):
    data_dirs = {"sample": sample_dir, "hostile": hostile_dir}
    pool = ThreadPoolExecutor(6)
    yield submit_selected_checks(
        request,
        pool,
        lambda job, tables: assert_matches_sql(job, spark, data_dirs[tables]),
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "hostile"])
@pytest.mark.parametrize("job", list(filter(equivalent_sql, JOBS)))
def test_job_matches_equivalent_sql(request, comparisons, job, tables):
    row_count = comparisons[request.node.nodeid].result()
    assert row_count > 0
