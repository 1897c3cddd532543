"""Test the tie-breaking rules and boundary conditions of jobs against hand-computed results."""

import datetime as dt
from itertools import count

from feedtally.plans.count_table.audits import count_emit_delay, count_table_reconcile
from feedtally.plans.count_table.trends import insert_level_shifts
from feedtally.plans.decoding.own_schemas import declared_type_changes
from feedtally.plans.decoding.payloads import payload_catalog_check
from feedtally.plans.delivery.backlog import topic_backlog_audit
from feedtally.plans.delivery.health import summarize_job_days
from feedtally.plans.replication.history import change_sequence_audit, find_lost_updates
from feedtally.plans.replication.sizes import table_size_daily
from feedtally.plans.snapshots.coverage import check_end_markers
from tests.builders import (
    DAY,
    HOUR,
    catalog,
    dump_row,
    heartbeat,
    message,
    millis,
    timestamp_at,
    raw,
    count_row,
    topic_record,
    wrap_with_schema,
)
from tests.compare import collect_rows


def day(day_offset):
    return timestamp_at(day_offset * DAY).date()


def test_job_health_splits_at_midnight_and_flags_clock_skew_only_for_commits_after_arrival(
    feed_of,
):
    events = [
        message("c", 1, ts_ms=millis(1), lsn=4),
        message("c", 1.0009, ts_ms=millis(1) + 1, lsn=3),
    ]
    # The truncated JSON is synthetic test data.
    rejected = [
        raw(None, 2),
        raw("{", 3),
        message("x", 4, ts_ms=millis(9), lsn=99),
        heartbeat(DAY - 0.000001),
    ]
    assert collect_rows(
        summarize_job_days(feed_of(*events, *rejected, heartbeat(DAY)))
    ) == [
        (1, day(0), 6, 2, 1, 1, 1, 1, 1, 4, timestamp_at(DAY - 0.000001)),
        (1, day(1), 1, 0, 0, 0, 1, 0, 0, None, timestamp_at(DAY)),
    ]


def test_lost_update_detection_compares_only_columns_in_both_row_images(feed_of):
    def make_update(lsn, before, after):
        return message("u", key="k", lsn=lsn, before=before, after=after)

    feed_df = feed_of(
        message("c", key="k", lsn=1, after={"a": 0}),
        message("c", key="k", lsn=1, after={"a": 1, "b": 1}),
        make_update(2, {"b": 1.0, "a": 1, "unknown": 9}, {"a": 2, "b": 2}),
        make_update(4, {"a": 3, "b": None}, {"a": 4}),
        make_update(5, None, {"a": 5}),
        message("d", key="k", lsn=6),
        make_update(7, {"a": 6}, {"a": 7}),
    )
    assert collect_rows(
        find_lost_updates(feed_df), "previous_lsn", "lsn", "column_names"
    ) == [(2, 4, ["a", "b"])]


def test_snapshots_are_grouped_by_database_and_lsn_and_completed_by_end_marker(feed_of):
    reads = [
        message("r", 0, lsn=1, snapshot="true"),
        message("r", HOUR, lsn=1, snapshot="last", table="b"),
    ]
    other_messages = [
        message("r", 1, lsn=2, snapshot="true"),
        message("c", 2, lsn=2, snapshot="last"),
        message("r", 3),
    ]
    assert collect_rows(
        check_end_markers(
            feed_of(*reads, *other_messages, message("r", 4, lsn=1, db="Shop"))
        )
    ) == [
        ("Shop", 1, timestamp_at(4), timestamp_at(4), 1, 1, False),
        ("shop", 1, timestamp_at(0), timestamp_at(HOUR), 2, 2, True),
        ("shop", 2, timestamp_at(1), timestamp_at(1), 1, 1, False),
    ]


def test_truncate_removes_row_only_when_strictly_between_two_events(spark, tables):
    changes_by_key = {
        "dumped": [("c", 1)],
        "redelivered": [("c", 1), ("c", 1)],
        "truncated": [("c", 4), ("u", 6)],
        "from_truncate": [("c", 5), ("u", 6)],
        "until_truncate": [("c", 4), ("c", 5)],
        "deleted_twice": [("r", 1), ("d", 2), ("d", 3)],
        "same_position": [("c", 1), ("d", 2), ("c", 2)],
    }
    feed = [
        message(op, key=key, lsn=lsn)
        for key, changes in changes_by_key.items()
        for op, lsn in changes
    ] + [message("t", lsn=5)]
    problems_df = change_sequence_audit(
        spark, tables(change_feed=feed, table_dump=[dump_row("dumped")])
    )
    assert collect_rows(problems_df, "row_key", "lsn", "problem") == [
        ("deleted_twice", 3, "delete_on_missing_row"),
        ("dumped", 1, "insert_on_live_row"),
        ("truncated", 6, "update_on_missing_row"),
        ("until_truncate", 5, "insert_on_live_row"),
    ]


def test_table_size_orders_by_commit_day_first_and_counts_duplicates_on_original_day(
    spark, tables
):
    changes = [
        ("c", 1, 0),
        ("c", 1, 1),
        ("c", 9, 0),
        ("c", 4, 1),
        ("t", 5, 1),
        ("d", 5, 1),
        ("d", 6, 3),
    ]
    feed = [
        message(op, key="k", lsn=lsn, ts_ms=millis(days * DAY))
        for op, lsn, days in changes
    ]
    keyless_row = dump_row(None)
    data_dir = tables(
        change_feed=feed,
        table_dump=[
            dump_row("a"),
            dump_row("a"),
            keyless_row,
            keyless_row,
            dump_row(None),
        ],
    )
    sizes = collect_rows(
        table_size_daily(spark, data_dir),
        "commit_day",
        "insert_count",
        "delete_count",
        "closing_rows",
    )
    assert sizes == [(day(0), 2, 0, 5), (day(1), 1, 1, -1), (day(3), 0, 1, -2)]


def test_reconciliation_covers_first_feed_hour_through_last_stored_hour(spark, tables):
    stored_counts = [
        count_row(hour * HOUR, HOUR, n)
        for hour, n in [(-1, 5), (0, 3), (1, 1), (1, 2), (2, 0), (4, 7)]
    ]
    feed = [
        heartbeat(HOUR - 1),
        *(message("c", hour * HOUR) for hour in (1, 1, 2, 4, 5)),
        message("c", HOUR, db="new"),
    ]
    data_dir = tables(
        count_history=[*stored_counts, count_row(0, HOUR, 1, db_name="old")],
        change_feed=feed,
    )
    assert collect_rows(count_table_reconcile(spark, data_dir)) == [
        ("shop", timestamp_at(0), 0, 3, "not_in_feed"),
        ("shop", timestamp_at(HOUR), 2, 2, "equal"),
        ("shop", timestamp_at(2 * HOUR), 1, 0, "not_stored"),
        ("shop", timestamp_at(4 * HOUR), 1, 7, "different"),
    ]


def test_emit_delays_use_first_write_and_lower_median(spark, tables):
    writes = [(0, -1), (10, 0), (20, 50), (20, 3), (30, 9)]
    stored_counts = [
        count_row(start, 10, 1, emitted_at=str(timestamp_at(start + 10 + delay)))
        for start, delay in writes
    ]
    invalid_rows = [
        count_row(40, 10, 1, emitted_at=None),
        count_row(50, 10, 1, sink_type="Minute"),
    ]
    delays_df = count_emit_delay(
        spark, tables(count_history=stored_counts + invalid_rows)
    )
    assert collect_rows(delays_df) == [("shop", "minute", 4, 1, 0, 9_000, 9_000)]


def test_level_shift_requires_four_days_per_side_and_breaks_ties_by_earliest_split(
    spark, tables
):
    daily_totals = {
        "flat": [5] * 9,
        "step": [1, 2, 2, 1, 2, 9, 9, 8, 8],
        "short": [1, 1, 1, 9, 9, 9, 9],
    }
    stored_counts = [
        count_row(start, HOUR, n, db_name=db)
        for db in daily_totals
        for start, n in zip(count(0, 2 * DAY), daily_totals[db])
    ]
    shifts = collect_rows(
        insert_level_shifts(spark, tables(count_history=stored_counts))
    )
    assert shifts == [
        ("flat", day(8), 5.0, 5.0, 0, 0),
        ("step", day(10), 2.0, 8.5, 28, 4),
    ]


def test_catalog_check_classifies_each_schema_violation(spark, tables):
    columns = catalog(
        "items",
        {"id": "bigint", "price": "numeric(10,4)", "note": "text"},
        nullable=["note"],
    )
    rows = [
        {"id": 1, "price": "AA==", "note": None},
        {"id": None, "price": 1.5, "Note": ""},
        {"id": None},
        None,
    ]
    feed = [message("u", seconds, after=row) for seconds, row in enumerate(rows)] + [
        message(table="unlisted", after={"x": 1})
    ]
    problems_df = payload_catalog_check(
        spark, tables(change_feed=feed, source_columns=columns)
    )
    assert collect_rows(
        problems_df, "column_name", "problem", "event_count", "first_seen"
    ) == [
        ("Note", "unknown_column", 1, timestamp_at(1)),
        ("id", "null_value", 2, timestamp_at(1)),
        ("note", "missing_column", 2, timestamp_at(1)),
        ("price", "missing_column", 1, timestamp_at(2)),
        ("price", "wrong_type", 1, timestamp_at(1)),
    ]


def test_record_enters_backlog_when_delivery_watermark_reaches_its_timestamp(
    spark, tables
):
    fetched = [(1, 0, 5, 10), (3, 0, 8, 4), (7, 1, 0, 10), (7, 2, 3, 10.000001)]
    records = [
        topic_record(
            None, seconds, delivery_no=delivery_no, partition=partition, offset=offset
        )
        for delivery_no, partition, offset, seconds in fetched
    ]
    assert collect_rows(
        topic_backlog_audit(spark, tables(topic_records=records)).drop("topic")
    ) == [
        (1, 0, 1, 6, 0, 1, timestamp_at(4)),
        (1, 1, 0, None, 0, 1, timestamp_at(10)),
        (3, 0, 1, 9, 2, 0, None),
        (3, 1, 0, None, 0, 1, timestamp_at(10)),
        (7, 0, 0, 9, 2, 0, None),
        (7, 1, 1, 1, 0, 0, None),
        (7, 2, 1, 4, 0, 0, None),
    ]


def test_type_changes_include_scale_but_ignore_defaults_and_other_databases(
    spark, tables
):
    def make_record_with_schema(seconds, scale, default=None, db="shop"):
        rate_field = {"field": "rate", "type": "bytes", "parameters": {"scale": scale}}
        columns = [rate_field, {"field": "unit", "type": "string", "default": default}]
        return topic_record(
            wrap_with_schema(message(db=db)["envelope"], columns), seconds
        )

    records = [
        make_record_with_schema(1, "4"),
        make_record_with_schema(2, "6"),
        make_record_with_schema(3, "4", "piece"),
        make_record_with_schema(4, "0", db="other"),
    ]
    assert collect_rows(
        declared_type_changes(spark, tables(topic_records=records))
    ) == [
        (
            "shop",
            "public",
            "items",
            "rate",
            "bytes",
            4,
            2,
            timestamp_at(1),
            timestamp_at(3),
        ),
        (
            "shop",
            "public",
            "items",
            "rate",
            "bytes",
            6,
            1,
            timestamp_at(2),
            timestamp_at(2),
        ),
    ]
