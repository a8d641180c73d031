"""Check that every job with a reference SQL statement matches DuckDB's result for it.

The sample dataset exercises the small-table code paths. The messy ("unruly") dataset exercises the
large-table paths, with salted joins and sliced windows.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from splitmart.catalog import JOBS
from splitmart.plans.statements import has_statement
from tests.comparing import assert_matches_sql

SQL_JOB_NAMES = [name for name in JOBS if has_statement(name)]

# These jobs raise an error when there are no events, so they are not run on the empty dataset.
JOBS_REQUIRING_EXPOSURES = {
    "build_user_exposure",
    "build_user_outcomes",
    "publish_marts",
    "verify_published_marts",
    "apply_landed_batch",
    "experiment_end_to_end",
}

CASES = [
    *((data, name) for data in ("sample", "unruly") for name in SQL_JOB_NAMES),
    *(
        ("empty", name)
        for name in SQL_JOB_NAMES
        if name not in JOBS_REQUIRING_EXPOSURES
    ),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, large, sample_dir, unruly_dir, empty_dir):
    """Run the selected cases in a thread pool, since one small job cannot saturate the cores."""
    datasets = {
        "sample": (spark, sample_dir),
        "unruly": (large, unruly_dir),
        "empty": (spark, empty_dir),
    }

    def compare(data: str, name: str) -> None:
        session, data_dir = datasets[data]
        assert_matches_sql(JOBS[name](session, data_dir), data_dir, name)

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {item.name: pool.submit(compare, **item.callspec.params) for item in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data, name", CASES)
def test_job_matches_reference_sql(request, comparisons, data, name):
    comparisons[request.node.name].result()
