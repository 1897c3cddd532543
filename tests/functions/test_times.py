import datetime as dt

from pyspark.sql import functions as F

from feedtally.functions import times
from tests.compare import evaluate_expression

# This local time does not exist in the session time zone because of the DST transition.
DST_GAP_TIMESTAMP = dt.datetime(2024, 3, 10, 2, 30, 15, 999_999)


def test_epoch_conversions_use_utc_regardless_of_session_timezone(spark):
    epoch = dt.datetime(1970, 1, 1)
    timestamps = [
        epoch,
        dt.datetime(1969, 12, 31, 23, 59, 59, 1),
        DST_GAP_TIMESTAMP,
        dt.datetime.max,
    ]
    micros = [
        (timestamp - epoch) // dt.timedelta(microseconds=1) for timestamp in timestamps
    ]
    assert evaluate_expression(spark, times.epoch_micros, [*timestamps, None]) == [
        *micros,
        None,
    ]
    assert evaluate_expression(spark, times.from_epoch_micros, [*micros, None]) == [
        *timestamps,
        None,
    ]


def test_truncate_ignores_session_timezone_and_rounds_down_before_epoch(spark):
    timestamps = [DST_GAP_TIMESTAMP, dt.datetime(1969, 12, 31, 23, 59, 59)]
    formatted = evaluate_expression(
        spark,
        lambda value: times.format_window_bound(times.truncate(value, times.HOUR)),
        timestamps,
    )
    assert formatted == ["2024-03-10 02:00:00.000", "1969-12-31 23:00:00.000"]


def test_floor_div_rounds_towards_negative_infinity(spark):
    assert evaluate_expression(
        spark, lambda value: times.floor_div(value, 1_000), [1_999, 0, -1, -1_000]
    ) == [1, 0, -1, -1]


def test_parses_only_valid_timestamps_in_exact_format(spark):
    valid = "2024-02-29 23:59:59.123"
    invalid = [
        "2023-02-29 00:00:00.000",
        "2024-02-01 24:00:00.000",
        "2024-02-01 00:00:60.000",
        "2024-2-01 00:00:00.000",
        "2024-02-01T00:00:00.000",
        "２０２４-02-01 00:00:00.000",
        valid[:-4],
        valid + "\n",
        " " + valid,
        None,
    ]
    assert evaluate_expression(spark, times.parse_bound, [valid, *invalid]) == [
        dt.datetime.fromisoformat(valid)
    ] + [None] * len(invalid)
    assert evaluate_expression(spark, times.parse_clock, [valid[:-4], valid]) == [
        dt.datetime(2024, 2, 29, 23, 59, 59),
        None,
    ]


def test_current_time_is_utc_with_second_precision(spark):
    formatted, seconds = (
        spark.range(1)
        .select(times.format_current_time(), F.unix_seconds(F.current_timestamp()))
        .first()
    )
    assert formatted == dt.datetime.fromtimestamp(seconds, dt.UTC).strftime(
        "%Y-%m-%d %H:%M:%S"
    )
