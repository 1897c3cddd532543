import datetime as dt
import shutil
import time
from dataclasses import replace

import pytest

from feedtally.config import ConfigError
from feedtally.operators.selection import TableSelection
from feedtally.sources.tables import read_table
from feedtally.streaming.insert_counts import CountingJob, topic_insert_count_job
from feedtally.streaming.intake import Intake, list_quarantine, read_intake
from feedtally.streaming.runner import run_job
from tests.builders import (
    DAY,
    HOUR,
    format_window_bound,
    heartbeat,
    message,
    timestamp_at,
    raw,
    topic_record,
    wrap_with_schema,
)
from tests.compare import collect_column, collect_rows


def collect_windows(counts_df):
    return collect_rows(counts_df, "sink_type", "window_start", "insert_count")


def utc_now():
    return dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0)


def test_window_is_emitted_when_any_message_advances_watermark_to_its_end(
    landing, job_settings
):
    job = CountingJob(job_settings)
    selection = TableSelection("shop")
    excluded = [
        message("r"),
        message("u"),
        message("c", db="Shop"),
        message("c", schema="audit"),
    ]
    inserts = [message("c", seconds) for seconds in (0, 9.999999, 10, HOUR)]
    closed_windows = [
        ("hour", format_window_bound(0), 3),
        ("hour", format_window_bound(HOUR), 1),
    ]
    closed_windows += [
        ("minute", format_window_bound(0), 2),
        ("minute", format_window_bound(10), 1),
        ("minute", format_window_bound(HOUR), 1),
    ]

    assert (
        collect_windows(
            job.count_feed(
                landing.deliver(*excluded, *inserts, heartbeat(DAY - 0.000001)),
                selection,
            )
        )
        == closed_windows
    )
    assert collect_windows(
        job.count_feed(landing.deliver(raw(None, DAY)), selection)
    ) == [("day", format_window_bound(0), 4), *closed_windows]


def test_sets_emitted_at_and_quarantines_invalid_messages(spark, landing, job_settings):
    # The truncated envelope is synthetic test data.
    malformed = raw('{"op":"c","sou', 10)
    started_at = utc_now()
    counts_df = CountingJob(job_settings).count_feed(
        landing.deliver(message("c"), malformed)
    )
    (emitted_at,) = collect_column(counts_df, "emitted_at")
    assert (
        started_at <= dt.datetime.strptime(emitted_at, "%Y-%m-%d %H:%M:%S") <= utc_now()
    )
    quarantined = collect_rows(
        list_quarantine(spark, job_settings), "message_id", "reason", "envelope"
    )
    assert quarantined == [
        (malformed["message_id"], "malformed", malformed["envelope"])
    ]


def test_utc_offset_shifts_output_timestamps_without_adding_columns(
    landing, job_settings
):
    job = CountingJob(replace(job_settings, utc_offset="+08:00"), lengths=[DAY])
    utc_offset = dt.timedelta(hours=8)
    started_at = utc_now()
    (row,) = job.count_feed(
        landing.deliver(message("c", DAY - 1), heartbeat(DAY))
    ).collect()
    assert row == (
        "shop",
        format_window_bound(8 * HOUR),
        format_window_bound(DAY + 8 * HOUR),
        1,
        row.emitted_at,
        "day",
    )
    assert (
        started_at
        <= dt.datetime.fromisoformat(row.emitted_at) - utc_offset
        <= utc_now()
    )


def test_allowed_lateness_keeps_windows_open_for_late_events(
    spark, landing, job_settings
):
    job = CountingJob(replace(job_settings, lateness_seconds=30), lengths=[10])
    assert (
        collect_windows(job.count_feed(landing.deliver(message("c", 1), heartbeat(39))))
        == []
    )
    assert collect_windows(
        job.count_feed(landing.deliver(message("c", 2), heartbeat(40)))
    ) == [("minute", format_window_bound(0), 2)]
    assert job.corrections(spark).isEmpty()


def test_corrections_fail_when_intake_batches_are_missing(
    spark, landing, job_settings, tmp_path
):
    job = CountingJob(job_settings, lengths=[10])
    job.count_feed(landing.deliver(message("c", 1)))
    assert collect_windows(
        job.count_feed(landing.deliver(message("c", 2), heartbeat(10)))
    ) == [("minute", format_window_bound(0), 2)]
    assert job.corrections(spark).isEmpty()
    shutil.copytree(
        job_settings.folder,
        tmp_path / "expired",
        ignore=shutil.ignore_patterns("batch=0000000000_*"),
    )
    with pytest.raises(ConfigError, match="1 batches are gone"):
        CountingJob(
            replace(job_settings, folder=str(tmp_path / "expired"))
        ).corrections(spark)


def test_intake_aggregates_selected_messages_per_second_and_excluded_into_one_row(
    spark, landing, job_settings
):
    excluded = [
        message(op, seconds, db="other") for op in "cu" for seconds in range(200)
    ]
    inserts = [message("c", seconds) for seconds in (1, 1.5, 1.999999, 2)]
    counts_df = CountingJob(job_settings).count_feed(
        landing.deliver(*excluded, *inserts), TableSelection("shop")
    )
    assert collect_windows(counts_df) == [("minute", format_window_bound(0), 4)]
    assert collect_rows(
        read_intake(spark, job_settings), "db_name", "arrived_at", "message_count"
    ) == [
        (None, timestamp_at(199), 400),
        ("shop", timestamp_at(1.999999), 3),
        ("shop", timestamp_at(2), 1),
    ]


def test_restart_after_intake_does_not_move_insert_to_later_window(
    spark, landing, job_settings
):
    settings = replace(job_settings, clock="wall", trigger_seconds=0.2)
    feed_df = landing.deliver(message("c"))
    started_at = utc_now()
    run_job(
        spark,
        settings,
        Intake.of_selected(feed_df, "c", TableSelection(), settings).step,
    )
    ingested_at = utc_now()
    time.sleep(2)
    (window,) = CountingJob(settings, lengths=[1]).count_feed(feed_df).collect()
    assert started_at <= dt.datetime.fromisoformat(window.window_start) <= ingested_at


def test_windows_stay_distinct_during_dst_fall_back_with_or_without_schema_wrapper(
    spark, tables
):
    dst_end = (dt.datetime(2024, 10, 27, 1) - timestamp_at(0)).total_seconds()
    insert = message("c")["envelope"]
    values_by_time = {-HOUR: insert, 0: wrap_with_schema(insert), HOUR: None}
    records = [
        topic_record(value, dst_end + seconds)
        for seconds, value in values_by_time.items()
    ]
    other_topic_records = [
        topic_record(insert, dst_end + seconds, topic="copy.shop.public.items")
        for seconds in (0, DAY)
    ]
    counts_df = topic_insert_count_job(
        spark, tables(topic_records=records + other_topic_records)
    ).filter("sink_type != 'minute'")
    assert collect_rows(
        counts_df, "starts_at", "window_start", "window_end", "insert_count"
    ) == [
        (
            timestamp_at(dst_end - HOUR),
            "2024-10-27 02:00:00.000",
            "2024-10-27 02:00:00.000",
            1,
        ),
        (
            timestamp_at(dst_end),
            "2024-10-27 02:00:00.000",
            "2024-10-27 03:00:00.000",
            1,
        ),
    ]


def test_wall_clock_closes_last_window_of_idle_source(landing, job_settings):
    job = CountingJob(
        replace(job_settings, clock="wall", trigger_seconds=0.2), lengths=[2]
    )
    started_at = utc_now()
    (window,) = job.count_feed(
        landing.deliver(message("c", 0), message("c", DAY), message("u"))
    ).collect()
    assert window.insert_count == 2
    assert (
        started_at
        <= dt.datetime.fromisoformat(window.window_end)
        <= dt.datetime.fromisoformat(window.emitted_at)
    )
    assert collect_column(
        job.count_feed(landing.deliver(message("c", 0))), "insert_count"
    ) == [1, 2]


def test_rejects_window_lengths_with_duplicate_labels(job_settings):
    with pytest.raises(ConfigError, match="same label"):
        CountingJob(job_settings, lengths=[10, 60])
