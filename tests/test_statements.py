"""Test that each job with a reference SQL statement returns the same result as that statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import product

import pyarrow as pa
import pytest

from reelpulse.cli import discover_jobs
from reelpulse.sources.batches import BATCH_LIMIT_KEY
from reelpulse.statements import STATEMENT_NAMES
from tests.support import assert_results_equal, run_statement

JOBS = discover_jobs()
# Streaming jobs that never drop late records.
LATE_DATA_TOLERANT_JOBS = [
    "city_sessions_stream",
    "current_rates_upsert",
    "latest_rates_stream",
    "movie_scores_stream",
    "rates_by_payload_time_stream",
    "raw_validate_and_archive",
    "tag_health_report_stream",
    "warehouse_rolling_retention",
    "warehouse_sync",
]
# Each case is (job name, input data fixture, whether to read one file per micro-batch).
CASES = [
    *product(sorted(JOBS.keys() & STATEMENT_NAMES), ["odd_dir", "sample_dir"], [False]),
    *product(LATE_DATA_TOLERANT_JOBS, ["odd_dir"], [True]),
]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""

    def run_job(name: str, data_dir: str, file_by_file: bool) -> pa.Table:
        session = spark.newSession()
        if file_by_file:
            session.conf.set(BATCH_LIMIT_KEY, "1")
        return JOBS[name](session, data_dir).toArrow()

    tests = (test for test in request.session.items if test.module is request.module)
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, fixture, file_by_file): pool.submit(
                run_job, name, request.getfixturevalue(fixture), file_by_file
            )
            for name, fixture, file_by_file in (
                test.callspec.params.values() for test in tests
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, tables, file_by_file", CASES)
def test_job_matches_reference_statement(request, results, name, tables, file_by_file):
    expected = run_statement(request.getfixturevalue(tables), name)
    assert len(expected) > 0
    assert_results_equal(results[name, tables, file_by_file].result(), expected)
