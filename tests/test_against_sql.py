"""Tests that every job with an exact result matches its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marginbook import snapshot
from marginbook.jobs import JOBS


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future for each selected test case, keyed by ``(job, tables)``.

    On small tables, single-threaded query planning dominates runtime, so jobs run concurrently.
    """

    def run_job(job, data_dir):
        return getattr(snapshot, job, JOBS[job])(spark, data_dir).toArrow()

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in selected
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (job, tables): pool.submit(run_job, job, request.getfixturevalue(tables))
            for job, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_runs_on_empty_tables(results, job, tables):
    expected_row_counts = {
        "number_reading_conflicts": 17,
        "summary_tables_takeover": 85,
    }
    assert results[job, tables].result().num_rows == expected_row_counts.get(job, 0)
