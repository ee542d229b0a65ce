"""Test that jobs expressible in SQL match their reference queries on the sample and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from tuneloom.cli import find_jobs
from tuneloom.plans import sql

JOBS = find_jobs()

# These jobs generate surrogate artist IDs, which the reference SQL omits.
STATEMENTS_WITHOUT_IDS = {
    "build_dimensions": "exported_artists",
    "ingest_history": "ingested_songs",
    "merge_new_artists": "new_artists",
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Yield a future per selected job. Jobs run concurrently since one leaves most cores idle on small tables."""

    def run_job(job):
        return JOBS[job](spark, data_dir).toArrow()

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    thread_pool = ThreadPoolExecutor(4)
    yield {
        job: thread_pool.submit(run_job, job) for job in dict.fromkeys(selected_jobs)
    }
    thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS_WITHOUT_IDS)
def test_job_matches_sql_and_assigns_unique_artist_ids(runs, data_dir, job):
    result = runs[job].result()
    assert_same_rows(
        result.drop_columns("artist_id"),
        run_sql(data_dir, sql.load_statement(STATEMENTS_WITHOUT_IDS[job])),
    )

    artists = set(
        zip(result["artist_id"].to_pylist(), result["artist_name"].to_pylist())
    ) - {(None, None)}
    ids, names = ({artist[index] for artist in artists} - {None} for index in (0, 1))
    assert len(ids) == len(names) == len(artists) > 0
