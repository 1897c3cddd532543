"""Validate restored and stale rows against a sequential replay of the events."""

import datetime as dt
import json
from operator import itemgetter

import pytest

from feedtally.operators.envelopes import ROW_KEY, TABLE_KEY
from feedtally.plans.delivery.health import find_out_of_order_rows, overtaken_rows
from feedtally.plans.replication.mirror import current_rows_merge, source_rows_as_of
from tests.builders import DAY, dump_row, message, millis, timestamp_at
from tests.compare import collect_column, query, collect_rows


def replay(events, sort_key):
    """Apply the events in sorted order and return the LSN of each remaining row."""
    tables = {}
    for event in sorted(events, key=sort_key):
        rows = tables.setdefault(itemgetter(*TABLE_KEY)(event), {})
        if event["op"] == "t":
            rows.clear()
        elif event["op"] == "d":
            rows.pop(event["row_key"], None)
        elif event["row_key"] is not None:
            rows[event["row_key"]] = event["lsn"]
    return {
        (*table, key): lsn
        for table, rows in tables.items()
        for key, lsn in rows.items()
    }


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_out_of_order_rows_match_diff_of_log_order_and_arrival_order_replays(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    events = query(
        data_dir, "FROM feed_events WHERE schema_name IS NOT NULL AND lsn IS NOT NULL"
    )

    def log_order(event):
        return event["lsn"], event["op"] != "t", event["message_id"]

    by_log = replay(events, log_order)
    by_arrival = replay(events, lambda event: (event["arrived_at"], log_order(event)))
    stale_keys = sorted(
        key for key in by_log | by_arrival if by_log.get(key) != by_arrival.get(key)
    )
    assert collect_rows(overtaken_rows(spark, data_dir), *ROW_KEY) == stale_keys != []


def test_detects_rows_affected_by_early_and_late_truncates(feed_of):
    early_truncate = [
        message("t", 1, lsn=5),
        message("c", 2, "back", lsn=4),
        message("c", 3, "fine", lsn=6),
    ]
    late_truncate = [
        message("c", 1, "wiped", lsn=8, table="other"),
        message("t", 2, lsn=7, table="other"),
    ]
    truncated_in_both_orders = [
        message("u", 0, "gone", lsn=3),
        message("u", 0.5, "gone", lsn=2),
    ]
    stale_df = find_out_of_order_rows(
        feed_of(*early_truncate, *late_truncate, *truncated_in_both_orders)
    )
    assert collect_rows(stale_df, "row_key", "problem") == [
        ("back", "resurrected"),
        ("wiped", "missing"),
    ]


def test_restore_to_future_date_returns_current_rows(spark, sample_dir):
    restored_df = source_rows_as_of(spark, sample_dir, before=dt.date(2100, 1, 1))
    assert collect_rows(restored_df.dropna(subset="row_key")) == collect_rows(
        current_rows_merge(spark, sample_dir)
    )


def test_restore_applies_undated_events_up_to_cutoff_lsn_and_includes_keyless_rows(
    spark, tables
):
    def make_hit_event(op, lsn, **images):
        return message(op, 0, lsn=lsn, table="hits", **images)

    keyed_events = [
        message("d", 2 * DAY, "deleted", lsn=10),
        message("c", 2 * DAY, "dated", lsn=11, ts_ms=millis(DAY) - 1),
        message("c", 2 * DAY, "undated_later", lsn=12),
        message("c", 2 * DAY, "at_midnight", lsn=13, ts_ms=millis(DAY)),
    ]
    reads = [
        make_hit_event("r", 1, after={"n": 1, "x": 0}),
        make_hit_event("r", 1, after={"n": 2}),
    ]
    writes = [make_hit_event("c", lsn, after={"n": 3}) for lsn in (2, 2, 3, 4)] + [
        make_hit_event("u", 5, before={"n": 3.0}, after={"n": 4})
    ]
    duplicates = [dump_row(None, '{"x":0,"n":1}', "hits") for _ in range(2)]
    data_dir = tables(
        change_feed=keyed_events + reads + writes,
        table_dump=[dump_row("deleted"), *duplicates, duplicates[0]],
    )
    restored_df = source_rows_as_of(spark, data_dir, before=timestamp_at(DAY).date())
    assert collect_column(restored_df.filter("table_name = 'items'"), "row_key") == [
        "dated"
    ]
    hits = collect_column(restored_df.filter("table_name = 'hits'"), "data")
    assert sorted(json.loads(row)["n"] for row in hits) == [1, 1, 2, 3, 3, 4]
