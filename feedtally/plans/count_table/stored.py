"""Valid, deduplicated counts from the count table, which has no primary key and may contain malformed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions import times
from feedtally.functions.columns import with_pushdown_barrier

# The ``window_start`` suffix of a correctly aligned window, by label.
_WINDOW_START_SUFFIXES = {"minute": "", "hour": ":00:00.000", "day": " 00:00:00.000"}


def is_valid_window_count(label: str) -> Column:
    """Check that a row has this ``sink_type``, a positive count and a window start aligned for the label."""
    is_aligned = F.col("window_start").endswith(_WINDOW_START_SUFFIXES[label])
    return (F.col("sink_type") == label) & (F.col("insert_count") > 0) & is_aligned


def get_window_counts(history: DataFrame, label: str) -> DataFrame:
    """Deduplicate by database and parseable ``start``, keeping the maximum count because a replay may undercount."""
    return (
        history.filter(is_valid_window_count(label))
        .withColumn("start", with_pushdown_barrier(times.parse_bound("window_start")))
        .filter(F.col("start").isNotNull())
        .groupBy("db_name", "start")
        .agg(F.max("insert_count").cast("bigint").alias("insert_count"))
    )


def get_hourly_counts(history: DataFrame) -> DataFrame:
    """Return the deduplicated hourly series, which has at most 24 rows per database and day."""
    return get_window_counts(history, "hour").withColumnRenamed("start", "hour_start")


def get_daily_totals(history: DataFrame) -> DataFrame:
    """Sum the stored hourly counts per database and ``count_day``."""
    return (
        get_hourly_counts(history)
        .groupBy("db_name", times.to_date("hour_start").alias("count_day"))
        .agg(
            F.sum("insert_count").alias("insert_count"),
            F.count("*").cast("int").alias("hours_found"),
        )
    )
