"""Tests that each job with a reference SQL statement returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tenantlens.cli import available_jobs
from tenantlens.statements import build_statement, statement_files
from tests.comparing import assert_rows, query_duckdb
from tests.scrambled import RandomTenantGenerator
from tests.tenants import write_tenant

JOBS = {
    job.__name__: job
    for job in available_jobs().values()
    if job.__name__ in statement_files()
}
TENANT_FACTORIES = {
    "scrambled": RandomTenantGenerator(1).tenant,
    "sparse": RandomTenantGenerator(1).sparse_tenant,
    "empty": dict,
}


@pytest.fixture(scope="module", params=["sample", *TENANT_FACTORIES])
def outcomes(request, spark, sample_data, tmp_path_factory):
    """Run selected jobs concurrently for one tenant, yielding futures of (Spark, DuckDB) results."""
    if request.param == "sample":
        data_dir = str(sample_data / "sf0.01")
    else:
        tables = TENANT_FACTORIES[request.param]()
        data_dir = write_tenant(tmp_path_factory.mktemp(request.param), tables)

    def run_job_and_reference_sql(name: str):
        return JOBS[name](spark, data_dir).toArrow(), query_duckdb(
            data_dir, build_statement(name)
        )

    selected_jobs = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
        and test.callspec.params["outcomes"] == request.param
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_job_and_reference_sql, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)
    spark.catalog.clearCache()


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(outcomes, name):
    assert_rows(*outcomes[name].result())
