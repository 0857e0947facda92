"""Tests that every job with a SQL definition exactly matches the DuckDB result for that query."""

from contextlib import nullcontext

import pytest
from pyspark.errors import StreamingQueryException

from millrace.cli import JOBS, get_stream_defaults
from millrace.jobs import get_sql_definition
from millrace.streaming.delivery import MicroBatch
from millrace.streaming.job import StreamOptions
from tests.support import assert_matches_sql, get_data_folder

JOBS_WITH_SQL = [job for job in JOBS.values() if get_sql_definition(job)]
BATCH_JOBS = [job for job in JOBS_WITH_SQL if not get_stream_defaults(job)]
STREAMING_JOBS = [job for job in JOBS_WITH_SQL if get_stream_defaults(job)]

# These jobs have no custom micro-batch step to inject a failure into. They are still restarted and run twice.
NATIVE_SINK_JOBS = [JOBS["custom_source_stream"], JOBS["publish_lines_to_topic"]]


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_batch_job_on_sample_logs(spark, job):
    folder = get_data_folder("sf0.01")
    assert_matches_sql(job(spark, folder), job, folder)


@pytest.mark.usefixtures("few_partitions")
@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_streaming_job_on_sample_logs_in_single_micro_batch(spark, job):
    folder = get_data_folder("sf0.001")
    assert_matches_sql(
        job(spark, folder, options=StreamOptions(deliveries=1)), job, folder
    )


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_batch_job_writes_output_for_edge_case_logs(
    spark, job, awkward_logs, tmp_path, as_if_large
):
    assert_matches_sql(job(spark, awkward_logs, str(tmp_path)), job, awkward_logs)
    assert any(tmp_path.iterdir())


@pytest.mark.usefixtures("few_partitions")
@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_streaming_job_recovers_from_crash_and_restarts(
    spark, job, awkward_logs, tmp_path, tiny_slices, monkeypatch
):
    """Fail the second micro-batch after all its output is written, so the restarted job must reprocess it."""
    options = StreamOptions(restarts=True)
    original_commit = MicroBatch.commit

    def commit_or_crash(batch: MicroBatch) -> None:
        if batch.number == 1:
            raise OSError("the machine is lost")
        original_commit(batch)

    expectation = (
        nullcontext()
        if job in NATIVE_SINK_JOBS
        else pytest.raises(StreamingQueryException, match="is lost")
    )
    with monkeypatch.context() as patch, expectation:
        patch.setattr(MicroBatch, "commit", commit_or_crash)
        job(spark, awkward_logs, str(tmp_path), options)
    assert_matches_sql(
        job(spark, awkward_logs, str(tmp_path), options), job, awkward_logs
    )
