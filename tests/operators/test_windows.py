from collections import Counter

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedtally.functions import times
from feedtally.operators.windows import (
    COUNT_COLUMNS,
    to_count_table_rows,
    label_of,
    sink_type,
    count_by_tumbling_window,
)
from feedtally.session import session_conf
from tests.builders import make_df
from tests.compare import evaluate_expression, collect_rows


def make_one_day_window(spark, insert_count):
    return make_df(
        spark,
        [("shop", 0, times.DAY, insert_count)],
        "db_name",
        "start_us",
        "end_us",
        "insert_count",
    )


@given(
    st.lists(st.integers(-times.MINUTE, times.MINUTE), min_size=30),
    st.lists(st.integers(1, 45), min_size=1),
)
@example([9_999_999, 10_000_000, -1], [10])
def test_tumbling_window_counts_match_reference(spark, timestamps_us, lengths_seconds):
    lengths_us = {length * times.SECOND for length in lengths_seconds}
    expected = Counter(
        (ts // length_us * length_us, (ts // length_us + 1) * length_us)
        for ts in timestamps_us
        for length_us in lengths_us
    )
    counts_df = count_by_tumbling_window(
        make_df(spark, [(ts,) for ts in timestamps_us], "at"),
        [],
        F.col("at"),
        lengths_seconds,
    )
    assert collect_rows(counts_df) == sorted(
        (*window, count) for window, count in expected.items()
    )


def test_sink_type_changes_at_hour_and_day_thresholds(spark):
    labels = {
        10: "minute",
        3_599: "minute",
        3_600: "hour",
        86_399: "hour",
        86_400: "day",
        2_592_000: "day",
    }
    assert evaluate_expression(
        spark, lambda seconds: sink_type(seconds * times.SECOND), list(labels)
    ) == list(labels.values())
    assert list(map(label_of, labels)) == list(labels.values())


def test_time_zone_changes_formatting_without_shifting_window_bounds(spark):
    counts_df = to_count_table_rows(
        make_one_day_window(spark, 3), zone=F.lit("Asia/Shanghai")
    )
    assert tuple(counts_df.columns) == COUNT_COLUMNS
    assert counts_df.drop("emitted_at").first() == (
        "shop",
        "1970-01-01 08:00:00.000",
        "1970-01-02 08:00:00.000",
        3,
        "day",
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_int32_count_overflow_raises_instead_of_wrapping(spark, ansi):
    with session_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            to_count_table_rows(make_one_day_window(spark, 2**31 - 1))
            .first()
            .insert_count
            == 2**31 - 1
        )
        with pytest.raises(PySparkException, match="does not fit int"):
            to_count_table_rows(make_one_day_window(spark, 2**31)).collect()
