"""Test each job against the edge cases and hand-computed results in ``boundaries``."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from splitmart.catalog import JOBS
from tests.boundaries.cases import CASES
from tests.building import write_tables
from tests.comparing import assert_rows_equal

for area in ("lifts", "loads", "reports"):
    import_module(f"tests.boundaries.{area}")


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs in a thread pool, since one small job cannot saturate the cores."""
    base_dir = tmp_path_factory.mktemp("boundaries")

    def run_job(job: str) -> list:
        return JOBS[job](spark, write_tables(base_dir / job, **CASES[job][1])).collect()

    items = (item for item in request.session.items if item.module is request.module)
    with ThreadPoolExecutor(4) as pool:
        yield {
            item.name: pool.submit(run_job, **item.callspec.params) for item in items
        }


@pytest.mark.parametrize("job", CASES)
def test_job_handles_edge_cases(request, results, job):
    assert_rows_equal(results[request.node.name].result(), CASES[job][0])
