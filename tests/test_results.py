"""Every job with an exact result matches an independent reference implementation, row for row."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.jobs import JOBS
from skyledger.plain_sql import has_plain_sql, load_plain_sql
from tests.support import brute_force
from tests.support.comparing import assert_same_rows, load_tables, run_sql
from tests.support.samples import write_archive


def requires_only_archive(job):
    parameters = inspect.signature(job).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


ALL_JOBS = [job for jobs in JOBS.values() for job in jobs if requires_only_archive(job)]
parametrize_archives = pytest.mark.parametrize("archive", ["sample", "awkward"])


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory):
    empty_dir = write_archive(
        tmp_path_factory.mktemp("empty"), cameras=[], telescopes=[]
    )
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(spark, folders, request):
    """Run the selected tests' jobs in a thread pool, since no single job saturates the machine."""

    def run_job(job, archive):
        return job(spark, folders[archive]).checkpoint()

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["job"], test.callspec.params["archive"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@parametrize_archives
@pytest.mark.parametrize("job", [job for job in ALL_JOBS if has_plain_sql(job)])
def test_job_matches_reference_sql(runs, folders, job, archive):
    expected = run_sql(folders[archive], load_plain_sql(job))
    result_df = runs[job, archive].result()
    assert expected.num_rows > 0
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())


@parametrize_archives
@pytest.mark.parametrize(
    "job", [job for job in ALL_JOBS if hasattr(brute_force, job.__name__)]
)
def test_job_matches_brute_force(runs, folders, job, archive):
    expected = list(getattr(brute_force, job.__name__)(load_tables(folders[archive])))
    assert expected
    assert_same_rows(runs[job, archive].result(), expected)


@pytest.mark.parametrize("archive", ["empty"])
@pytest.mark.parametrize("job", ALL_JOBS)
def test_empty_archive_returns_only_summary_rows(runs, job, archive):
    summary_row_counts = dict(
        ingest_report=2,
        catalog_quality_report=8,
        integration_rollup=1,
        approx_distinct_content=1,
    )
    assert runs[job, archive].result().count() == summary_row_counts.get(
        job.__name__, 0
    )
