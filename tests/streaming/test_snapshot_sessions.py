from dataclasses import replace

from feedtally.streaming.snapshot_sessions import report_snapshot_sessions
from tests.builders import heartbeat, message, timestamp_at
from tests.compare import collect_rows
from tests.streaming.recovery import simulate_crash_before_commit, following


def test_session_closes_with_microsecond_precision_and_notifies_once(
    landing, job_settings
):
    notifications = []

    def run_and_collect(settings, *messages):
        sessions_df = report_snapshot_sessions(
            landing.deliver(*messages), settings, announce=notifications.append
        )
        return collect_rows(sessions_df, "session_start", "session_end", "read_count")

    expected_sessions = [(timestamp_at(0.000001), timestamp_at(10.000001), 3)]
    assert (
        run_and_collect(
            job_settings,
            message("r", 0.000001),
            message("r", 0.000001),
            message("c", 1),
        )
        == []
    )
    assert run_and_collect(job_settings, message("r", 5.000001), heartbeat(10)) == []
    assert run_and_collect(job_settings, heartbeat(10.000001)) == expected_sessions
    assert (
        run_and_collect(simulate_crash_before_commit(job_settings), message("r", 11))
        == expected_sessions
    )
    assert notifications == ["窗口的大小是：3"]


def test_follow_mode_reports_each_snapshot_without_further_input(
    spark, landing, job_settings
):
    notifications = []
    feed = landing.deliver(message("r"), message("r"))
    settings = replace(job_settings, follow=True, clock="wall", trigger_seconds=0.2)

    def run_snapshot_job():
        return report_snapshot_sessions(
            feed, settings, gap_seconds=1, announce=notifications.append
        )

    with following(spark, run_snapshot_job) as wait_until:
        wait_until(lambda: notifications)
        landing.deliver(message("r"))
        wait_until(lambda: len(notifications) > 1)
    assert notifications == ["窗口的大小是：2", "窗口的大小是：1"]
