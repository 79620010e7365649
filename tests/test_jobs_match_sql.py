"""Check that every job with reference SQL returns identical results and uses a scalable plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from idlewatch.catalog import all_jobs
from idlewatch.statements import get_job_sql
from tests.helpers import assert_job_matches_sql, only_scalable_plans

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]
DATA_FIXTURES = ["sample_data", "untidy_data", "empty_data"]


@pytest.fixture(scope="module", autouse=True)
def checked_plans():
    with only_scalable_plans():
        yield


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, as one job on small data leaves most cores idle."""
    selected = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.originalname == test_job_matches_its_statement.__name__
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, folder): pool.submit(
            assert_job_matches_sql, spark, JOBS[name], request.getfixturevalue(folder)
        )
        for name, folder in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("folder", DATA_FIXTURES)
def test_job_matches_its_statement(comparisons, name, folder):
    row_count = comparisons[name, folder].result()
    assert row_count > 0 or folder == "empty_data"


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(JOBS_WITH_SQL)))
def test_jobs_without_sql_handle_empty_tables(spark, empty_data, name):
    rows = JOBS[name](spark, empty_data).collect()
    if name == "approx_active_accounts":
        assert {row.n_accounts for row in rows} == {0}
    else:
        assert rows == []
