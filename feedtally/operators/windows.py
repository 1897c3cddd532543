"""Tumbling-window counts and their conversion to count table rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions import times

# The window lengths of the count table, in seconds.
STANDARD_WINDOWS = (10, 3_600, 86_400)

# The count table's columns, and the key columns that identify a window.
COUNT_COLUMNS = (
    "db_name",
    "window_start",
    "window_end",
    "insert_count",
    "emitted_at",
    "sink_type",
)
COUNT_KEY = ("db_name", "sink_type", "window_start")

# The minimum window length for each label. Note that 10-second windows are labelled "minute".
_LABEL_THRESHOLDS = {"day": times.DAY, "hour": times.HOUR, "minute": 0}


def label_of(seconds: int) -> str:
    """Return the ``sink_type`` label for a window length in seconds."""
    return next(
        label
        for label, min_length in _LABEL_THRESHOLDS.items()
        if seconds * times.SECOND >= min_length
    )


def sink_type(length_us: Column) -> Column:
    """Return the ``sink_type`` label for a column of window lengths in microseconds."""
    return F.coalesce(
        *(
            F.when(length_us >= min_length, label)
            for label, min_length in _LABEL_THRESHOLDS.items()
        )
    )


def count_by_tumbling_window(
    df: DataFrame, keys: Sequence[str], time_us: Column, lengths: Sequence[int]
) -> DataFrame:
    """Count rows per key and epoch-aligned window (``start_us``, ``end_us``) for each of ``lengths``, in seconds.

    Rows are pre-aggregated once, at the greatest common divisor of the lengths, then rolled up to each length.
    """
    base_counts = df.groupBy(
        *keys,
        times.floor_to_multiple(time_us, math.gcd(*lengths) * times.SECOND).alias(
            "tick"
        ),
    ).count()
    start = times.floor_to_multiple("tick", F.col("length"))
    return (
        base_counts.withColumn(
            "length",
            F.explode(
                F.lit([seconds * times.SECOND for seconds in sorted(set(lengths))])
            ),
        )
        .groupBy(
            *keys, start.alias("start_us"), (start + F.col("length")).alias("end_us")
        )
        .agg(F.sum("count").alias("insert_count"))
    )


def to_count_table_rows(
    counts: DataFrame,
    *extra_cols: Column | str,
    zone: Column | None = None,
    count_type: str = "int",
) -> DataFrame:
    """Convert window counts to count table rows, stamped with the current time. Times are in ``zone`` or UTC."""

    def format_bound(micros_col: str) -> Column:
        return times.format_window_bound(
            times.to_local_time(times.from_epoch_micros(micros_col), zone)
        )

    return counts.select(
        "db_name",
        format_bound("start_us").alias("window_start"),
        format_bound("end_us").alias("window_end"),
        cast_count_or_fail(count_type).alias("insert_count"),
        times.format_current_time(zone).alias("emitted_at"),
        sink_type(F.col("end_us") - F.col("start_us")).alias("sink_type"),
        *extra_cols,
    )


def cast_count_or_fail(count_type: str = "int") -> Column:
    """Cast ``insert_count`` to ``count_type``. Overflow fails the job, even when ANSI mode is off."""
    count = F.col("insert_count")
    overflow_error = F.raise_error(
        F.concat(
            F.lit(f"insert_count does not fit {count_type}: "), count.cast("string")
        )
    )
    return F.coalesce(count.try_cast(count_type), overflow_error)
