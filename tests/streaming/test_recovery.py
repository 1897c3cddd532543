"""Jobs that read input incrementally and crash between write and commit must match an uninterrupted run."""

from operator import itemgetter

import pytest

from feedtally import statements
from feedtally.operators.selection import Fleet, TableSelection
from feedtally.sources.tables import read_table
from feedtally.streaming.closing_reports import (
    close_days,
    count_sliding,
    list_day_corrections,
    list_sliding_corrections,
)
from feedtally.streaming.commit_counts import count_by_deadline, count_distinct_inserts
from feedtally.streaming.insert_counts import CountingJob
from feedtally.streaming.live_counts import keep_live_counts
from feedtally.streaming.mirrors import keep_mirror
from feedtally.streaming.silences import watch_for_silence
from feedtally.streaming.snapshot_sessions import (
    list_session_corrections,
    report_snapshot_sessions,
)
from feedtally.streaming.surges import list_surge_corrections, watch_for_surges
from tests.compare import assert_matches_sql, query
from tests.streaming.recovery import simulate_crash_before_commit

STATEMENTS = statements.load_all()
SHOP = TableSelection("shop")

# Jobs keyed by the name of their reference SQL statement. Each takes a stream, settings and a reader for other tables.
CLOSING_JOBS = {
    "insert_count_job": lambda feed, settings, _: CountingJob(settings).count_feed(
        feed, SHOP
    ),
    "insert_count_fleet_job": lambda feed, settings, load_table: CountingJob(
        settings
    ).count_fleet(feed, Fleet(load_table("capture_jobs"))),
    "snapshot_session_job": lambda feed, settings, _: report_snapshot_sessions(
        feed, settings, SHOP
    ).drop("db_name"),
    "stream_daily_close": lambda feed, settings, _: close_days(feed, settings),
    "stream_sliding_insert_counts": lambda feed, settings, _: count_sliding(
        feed, settings
    ),
    "stream_event_time_counts": lambda feed, settings, _: count_by_deadline(
        feed, settings
    ),
    "stream_surge_alerts": lambda feed, settings, _: watch_for_surges(feed, settings),
}
MERGING_JOBS = {
    "stream_event_time_counts": CLOSING_JOBS["stream_event_time_counts"],
    "stream_live_counts": lambda feed, settings, _: keep_live_counts(feed, settings),
    "stream_distinct_insert_counts": lambda feed, settings, _: count_distinct_inserts(
        feed, settings
    ),
    "stream_silence_alerts": lambda feed, settings, load_table: watch_for_silence(
        feed, load_table("capture_jobs"), settings
    ),
    "stream_change_mirror": lambda feed, settings, load_table: keep_mirror(
        feed, load_table("table_dump"), settings
    ),
}
CORRECTIONS = {
    "snapshot_session_job": list_session_corrections,
    "stream_daily_close": list_day_corrections,
    "stream_sliding_insert_counts": list_sliding_corrections,
    "stream_surge_alerts": list_surge_corrections,
}


@pytest.fixture
def check_in_portions(spark, odd_dir, landing, job_settings):
    def check(name, job, order_by):
        messages = sorted(query(odd_dir, "FROM change_feed"), key=itemgetter(order_by))
        midpoint = len(messages) // 2

        def load_table(table_name):
            return read_table(spark, odd_dir, table_name)

        job(landing.deliver(*messages[:midpoint]), job_settings, load_table)
        result = job(
            landing.deliver(*messages[midpoint:]),
            simulate_crash_before_commit(job_settings),
            load_table,
        )
        assert_matches_sql(result.drop("emitted_at"), odd_dir, STATEMENTS[name])

    return check


@pytest.mark.parametrize("name", CLOSING_JOBS)
def test_recovery_restores_open_windows_without_duplicating_closed_windows(
    check_in_portions, name
):
    check_in_portions(name, CLOSING_JOBS[name], order_by="arrived_at")


@pytest.mark.parametrize("name", MERGING_JOBS)
def test_live_table_writes_are_order_independent_and_idempotent(
    check_in_portions, name
):
    check_in_portions(name, MERGING_JOBS[name], order_by="message_id")


@pytest.mark.parametrize("name", CLOSING_JOBS)
def test_out_of_order_backlog_with_one_file_per_batch_loses_no_data(
    spark, odd_dir, landing, job_settings, name
):
    messages = query(odd_dir, "FROM change_feed")
    # Use three batches because the watermark cannot drop late rows before the third.
    for batch_index in range(3):
        feed = landing.deliver(*messages[batch_index::3], files_per_batch=1)
    result = CLOSING_JOBS[name](
        feed, job_settings, lambda table_name: read_table(spark, odd_dir, table_name)
    )
    assert_matches_sql(result.drop("emitted_at"), odd_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", CORRECTIONS)
def test_corrections_reconcile_late_data_from_subsequent_run(
    spark, odd_dir, landing, job_settings, name
):
    messages = query(odd_dir, "FROM change_feed ORDER BY arrived_at DESC")
    later_half = messages[: len(messages) // 2]
    earlier_half = messages[len(messages) // 2 :]
    for batch in (later_half[::2], later_half[1::2] + earlier_half):
        output_df = CLOSING_JOBS[name](landing.deliver(*batch), job_settings, None)
    corrections_df = CORRECTIONS[name](spark, job_settings)
    withdrawn_df = corrections_df.filter("correction = 'withdraw'").select(
        output_df.columns
    )
    added_df = corrections_df.filter("correction = 'add'").select(output_df.columns)
    assert not added_df.isEmpty()
    assert_matches_sql(
        output_df.exceptAll(withdrawn_df).union(added_df), odd_dir, STATEMENTS[name]
    )
