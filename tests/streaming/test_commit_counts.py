from feedtally.operators.lanes import filter_lane
from feedtally.streaming.commit_counts import count_by_deadline, count_distinct_inserts
from feedtally.streaming.intake import list_quarantine, read_intake
from tests.builders import DAY, HOUR, heartbeat, message, millis, timestamp_at
from tests.compare import collect_column, collect_rows


def test_insert_at_deadline_is_late_and_clock_skew_does_not_close_windows(
    spark, landing, job_settings
):
    def run(*messages):
        return collect_rows(
            count_by_deadline(
                landing.deliver(*messages), job_settings, 8 * HOUR, wait_seconds=60
            )
        )

    deadline = 8 * HOUR + 60
    late_insert = message("c", deadline, ts_ms=millis(3))
    assert (
        run(message("c", 5, ts_ms=millis(1)), message("c", 6, ts_ms=millis(9 * DAY)))
        == []
    )
    assert run(message("c", deadline - 0.000001, ts_ms=millis(2)), late_insert) == [
        ("shop", timestamp_at(0), 2, 1)
    ]
    assert collect_column(
        filter_lane(read_intake(spark, job_settings), "late"), "envelope"
    ) == [late_insert["envelope"]]


def test_on_time_insert_is_counted_regardless_of_processing_delay(
    spark, landing, job_settings
):
    overflow_insert = message("c", 6, ts_ms=2**62)
    count_by_deadline(
        landing.deliver(message("c", HOUR, ts_ms=millis(HOUR)), heartbeat(2 * HOUR)),
        job_settings,
    )
    counts_df = count_by_deadline(
        landing.deliver(message("c", 5, ts_ms=millis(5)), overflow_insert), job_settings
    )
    assert collect_rows(counts_df) == [
        ("shop", timestamp_at(0), 1, 0),
        ("shop", timestamp_at(HOUR), 1, 0),
    ]
    stored_df = spark.read.parquet(job_settings.output_path("commit_counts"))
    assert collect_rows(stored_df, "window_start", "is_correction") == [
        (timestamp_at(0), True),
        (timestamp_at(HOUR), False),
    ]
    quarantined = collect_rows(
        list_quarantine(spark, job_settings), "reason", "envelope"
    )
    assert ("unrepresentable_time", overflow_insert["envelope"]) in quarantined


def test_deduplicates_inserts_across_restarts_unless_lsn_is_null(landing, job_settings):
    def run(seconds):
        inserts = [
            message("c", seconds, ts_ms=millis(1), lsn=lsn) for lsn in (7, 7, None)
        ]
        return collect_rows(
            count_distinct_inserts(
                landing.deliver(*inserts, heartbeat(seconds + DAY)), job_settings
            )
        )

    assert run(2) == [("shop", timestamp_at(0), 2)]
    assert run(30 * DAY) == [("shop", timestamp_at(0), 3)]
