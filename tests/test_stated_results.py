"""Tests that jobs match their reference SQL queries on typical, edge-case and empty tables."""

import importlib
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from hearthmark import plans, streaming
from tests.compare import assert_tables_equal, run_sql


def _discover_jobs_with_sql() -> Iterator[tuple[str, tuple[Callable, str]]]:
    """Yield ``(name, (job, sql))`` for each job with a ``NAME`` query in its sibling ``_sql`` module."""
    for package in (plans, streaming):
        module_names = {
            module.name
            for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        }
        for module_name in sorted(
            name for name in module_names if f"{name}_sql" in module_names
        ):
            queries = vars(importlib.import_module(f"{module_name}_sql"))
            for name, job in vars(importlib.import_module(module_name)).items():
                if (
                    getattr(job, "__module__", None) == module_name
                    and name.upper() in queries
                ):
                    yield name, (job, queries[name.upper()])


JOBS_WITH_SQL = dict(_discover_jobs_with_sql())


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the jobs for all selected tests concurrently, since one job on small tables leaves most cores idle."""

    def run_job(name: str, data_dir: str):
        return JOBS_WITH_SQL[name][0](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job_matches_its_sql"
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["usual", "odd", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_sql(request, results, name, tables):
    assert_tables_equal(
        results[name, tables].result(),
        run_sql(JOBS_WITH_SQL[name][1], request.getfixturevalue(tables)),
    )
