import time
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from feedtally.config import ConfigError
from feedtally.streaming.runner import Step, run_job
from tests.builders import message


def failing_step(feed, num_failures, attempts):
    def write_batch(batch_df, batch_id):
        attempts.append((batch_id, batch_df.count(), time.monotonic()))
        if len(attempts) <= num_failures:
            raise OSError("the sink is away")

    return Step("flaky", feed.writeStream.foreachBatch(write_batch))


def test_failed_batch_is_retried_after_restart_delay(spark, landing, job_settings):
    attempts = []
    settings = replace(job_settings, restart_delay_seconds=1)
    run_job(spark, settings, failing_step(landing.deliver(message()), 2, attempts))
    assert [attempt[:2] for attempt in attempts] == [(0, 1)] * 3
    assert all(
        current[2] - previous[2] >= 1 for previous, current in pairwise(attempts)
    )


def test_resume_rejects_mismatched_output_and_checkpoint(
    spark, landing, job_settings, tmp_path
):
    step = failing_step(landing.deliver(message()), 0, [])
    settings = replace(job_settings, checkpoint=f"{tmp_path}/a")
    run_job(spark, settings, step)
    with pytest.raises(ConfigError, match="use a new folder"):
        run_job(spark, replace(settings, checkpoint=f"{tmp_path}/b"), step)
    with pytest.raises(ConfigError, match="another folder"):
        run_job(spark, replace(settings, folder=f"{tmp_path}/c"), step)


def test_job_fails_after_three_attempts_and_restores_session_state(
    spark, landing, job_settings
):
    attempts, original_conf = [], spark.conf.getAll
    with pytest.raises(StreamingQueryException, match="the sink is away"):
        run_job(
            spark, job_settings, failing_step(landing.deliver(message()), 3, attempts)
        )
    assert len(attempts) == 3
    assert spark.streams.active == [] and spark.conf.getAll == original_conf
