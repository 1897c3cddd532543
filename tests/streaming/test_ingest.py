import shutil
from pathlib import Path

import pytest
from feedtally.config import JobSettings
from feedtally.plans.decoding.records import envelope_decode, feed_quarantine
from feedtally.plans.decoding.typed_tables import invoice_payload_decode
from feedtally.plans.snapshots.coverage import snapshot_marker_audit
from feedtally.sources.tables import stream_table
from feedtally.streaming.ingest import archive_feed, relay_records
from feedtally.streaming.insert_counts import insert_count_job, record_insert_count_job
from feedtally.streaming.intake import list_quarantine
from tests.builders import format_window_bound, heartbeat, message
from tests.compare import collect_column, collect_rows
from tests.streaming.recovery import simulate_crash_before_commit


@pytest.fixture(scope="module")
def archive_dir(spark, odd_dir, tmp_path_factory):
    """Archive the edge-case feed and add an uncommitted file to simulate output from a failed task."""
    settings = JobSettings(str(tmp_path_factory.mktemp("archive")))
    archive_feed(
        stream_table(spark, odd_dir, "change_feed", files_per_batch=2), settings
    )
    table_path = Path(settings.output_path("change_feed.parquet"))
    shutil.copy(next(table_path.glob("*.parquet")), table_path / "uncommitted.parquet")
    return settings.folder


def test_records_are_relayed_exactly_once_after_crash_and_counted_downstream(
    spark, landing, job_settings
):
    events = [message("c", 1), message("c", 2), message("d", 10)]
    relay_records(landing.deliver(events[0], heartbeat(1)), job_settings)
    records_df = relay_records(
        landing.deliver(*events[1:]), simulate_crash_before_commit(job_settings)
    )
    assert records_df.columns == ["record_id", "arrived_at", "record_json"]
    assert collect_column(records_df, "record_id") == [
        event["message_id"] for event in events
    ]
    assert collect_column(list_quarantine(spark, job_settings), "reason") == [
        "no_source"
    ]
    counts_df = record_insert_count_job(spark, job_settings.folder)
    assert collect_rows(counts_df, "window_start", "insert_count") == [
        (format_window_bound(0), 2)
    ]
