"""Check that every job with reference SQL matches DuckDB in both values and column types."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgersift import catalog
from ledgersift.plans import alerts, summaries
from ledgersift.session import configured
from tests.support import LARGE_DATA_CONF, assert_results_equal, run_duckdb_query

JOBS = catalog.discover_jobs()

# These jobs write, sort or stream another job's result, so they reuse its reference SQL.
SHARED_SQL = {
    "alerts_by_score": alerts.FRAUD_ALERTS_SQL,
    "fraud_alerts_load": alerts.FRAUD_ALERTS_SQL,
    "customers_by_risk": summaries.CUSTOMER_PROFILES_SQL,
    "customer_risk_profile_export": summaries.CUSTOMER_PROFILES_SQL,
    "monthly_summary_export": summaries.MONTHLY_SUMMARY_SQL,
}


def get_reference_sql(job_name: str) -> str | None:
    return getattr(
        inspect.getmodule(JOBS[job_name]),
        f"{job_name.upper()}_SQL",
        SHARED_SQL.get(job_name),
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


def run_selected_jobs(request, spark, data_dir, settings):
    """Run the jobs for a class's selected tests and return their futures, keyed by job name.

    A job on tiny tables uses only one core, so jobs run concurrently in separate sessions.
    """

    def run_job(name):
        session = spark.newSession()
        with configured(session, settings):
            return JOBS[name](session, data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.parent is request.node
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, small_dir):
        return run_selected_jobs(request, spark, small_dir, {})

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job_matches_sql(self, runs, small_dir, name):
        assert_results_equal(
            runs[name].result(), run_duckdb_query(small_dir, get_reference_sql(name))
        )


class TestOddTablesWithHotKeysSplit:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, odd_dir):
        return run_selected_jobs(request, spark, odd_dir, LARGE_DATA_CONF)

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job_matches_sql(self, runs, odd_dir, name):
        assert_results_equal(
            runs[name].result(), run_duckdb_query(odd_dir, get_reference_sql(name))
        )


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, empty_dir):
        return run_selected_jobs(request, spark, empty_dir, {})

    @pytest.mark.parametrize("name", JOBS)
    def test_job_handles_empty_input(self, runs, empty_dir, name):
        if name in JOBS_WITH_SQL:
            assert_results_equal(
                runs[name].result(),
                run_duckdb_query(empty_dir, get_reference_sql(name)),
            )
        else:
            expected_row_counts = {
                "column_profile": 20,
                "full_batch_run": 1,
                "large_amount_threshold": 1,
            }
            assert runs[name].result().num_rows == expected_row_counts.get(name, 0)
