import time
from dataclasses import replace
from pathlib import Path

from feedtally.sources.tables import read_table
from feedtally.streaming.silences import watch_for_silence
from feedtally.streaming.surges import watch_for_surges
from tests.builders import DAY, HOUR, capture_job, heartbeat, message, timestamp_at
from tests.compare import collect_rows


def test_inactivity_alert_fires_while_job_is_idle_and_resolves_when_it_resumes(
    spark, tables, landing, job_settings
):
    jobs_df = read_table(
        spark, tables(capture_jobs=[capture_job(3, "idle")]), "capture_jobs"
    )

    def collect_alerts(*messages):
        return collect_rows(
            watch_for_silence(
                landing.deliver(*messages), jobs_df, job_settings, limit_seconds=60
            )
        )

    assert collect_alerts(heartbeat(0, job_id=1), heartbeat(60, job_id=2)) == []
    assert collect_alerts(heartbeat(61, job_id=2)) == [
        (1, timestamp_at(0), timestamp_at(61), "ongoing"),
        (3, timestamp_at(0), timestamp_at(61), "never_seen"),
    ]
    assert collect_alerts(heartbeat(70, job_id=1), heartbeat(80, job_id=3)) == [
        (1, timestamp_at(0), timestamp_at(70), "resumed")
    ]
    assert collect_alerts(heartbeat(9, job_id=1)) == [
        (1, timestamp_at(9), timestamp_at(70), "resumed")
    ]
    assert collect_alerts(heartbeat(10, job_id=1)) == []


def test_wall_clock_detects_inactivity_with_single_job(
    spark, empty_dir, landing, job_settings
):
    feed_df = landing.deliver(heartbeat(0))
    jobs_df = read_table(spark, empty_dir, "capture_jobs")
    settings = replace(job_settings, clock="wall")
    assert watch_for_silence(feed_df, jobs_df, settings, limit_seconds=1).isEmpty()
    time.sleep(1)
    assert collect_rows(
        watch_for_silence(feed_df, jobs_df, settings, limit_seconds=1),
        "job_id",
        "state",
    ) == [(1, "ongoing")]

    version_paths = sorted(Path(settings.folder).glob("*/version=*"))
    assert watch_for_silence(feed_df, jobs_df, settings, limit_seconds=1).count() == 1
    assert sorted(Path(settings.folder).glob("*/version=*")) == version_paths


def test_surge_baseline_uses_hourly_windows_closed_by_previous_runs(
    landing, job_settings
):
    def make_inserts(count, seconds, database):
        return [message("c", seconds, db=database) for _ in range(count)]

    baseline = [
        *make_inserts(39, 0, "surging"),
        *make_inserts(40, 0, "at_the_limit"),
        *make_inserts(1, HOUR, "too_young"),
    ]
    watch_for_surges(landing.deliver(*baseline, heartbeat(2 * HOUR)), job_settings)
    current = [
        insert
        for name in ("surging", "at_the_limit", "too_young")
        for insert in make_inserts(10, DAY, name)
    ]
    assert watch_for_surges(landing.deliver(*current), job_settings).isEmpty()
    alerts_df = watch_for_surges(landing.deliver(heartbeat(DAY + HOUR)), job_settings)
    assert collect_rows(alerts_df) == [("surging", timestamp_at(DAY), 10, 39)]
