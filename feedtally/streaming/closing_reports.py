"""Windowed reports by arrival time. Each row is written once, when its window closes, and its state is evicted."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.config import JobSettings
from feedtally.functions import times
from feedtally.sources.tables import stream_feed
from feedtally.streaming.clock import with_clock_watermark, window_bound
from feedtally.streaming.corrections import (
    compute_corrections,
    read_intake_and_watermark,
)
from feedtally.streaming.intake import Intake
from feedtally.streaming.runner import run_job
from feedtally.streaming.tables import StreamedTable

# Aggregates inserts with a ``clock`` column into one row per database and ``window``.
Report = Callable[[DataFrame], DataFrame]

SLIDING_SECONDS, STEP_SECONDS = 3_600, 600


def close_days(feed: DataFrame, settings: JobSettings) -> DataFrame:
    """After each UTC midnight, write one row per database with the day's insert count and its busiest hour."""
    return _append_closed_windows(feed, settings, "closed_days", _count_daily_windows)


def list_day_corrections(spark: SparkSession, settings: JobSettings) -> DataFrame:
    """List the daily report rows to add or withdraw because inserts were read after their day had closed."""
    return _compute_report_corrections(
        spark, settings, "closed_days", _count_daily_windows
    )


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one final row per database and UTC day, then evict that day's state."""
    return close_days(
        stream_feed(spark, data_dir), JobSettings.fresh(spark, "daily-close")
    )


def _count_daily_windows(inserts: DataFrame) -> DataFrame:
    hour_of_day = times.floor_div(
        F.pmod(F.unix_micros("clock"), F.lit(times.DAY)), times.HOUR
    )
    hourly_counts = (
        F.sum(F.when(F.col("hour") == hour, F.col("message_count")))
        for hour in range(24)
    )
    peak_count = F.array_max("hours")
    return (
        inserts.withColumn("hour", hour_of_day)
        .groupBy("db_name", F.window("clock", "1 day"))
        .agg(
            F.sum("message_count").alias("insert_count"),
            F.array(*hourly_counts).alias("hours"),
        )
        .select(
            "db_name",
            "window",
            times.to_date(window_bound("start")).alias("arrival_day"),
            "insert_count",
            F.size(F.array_compact("hours")).alias("active_hours"),
            (F.array_position("hours", peak_count) - 1)
            .cast("int")
            .alias("busiest_hour"),
            peak_count.alias("busiest_count"),
        )
    )


def count_sliding(
    feed: DataFrame,
    settings: JobSettings,
    length_seconds: int = SLIDING_SECONDS,
    step_seconds: int = STEP_SECONDS,
) -> DataFrame:
    """Every ``step_seconds``, write each database's insert count for the last ``length_seconds``."""
    return _append_closed_windows(
        feed,
        settings,
        "sliding_counts",
        partial(_count_sliding_windows, length_seconds, step_seconds),
    )


def list_sliding_corrections(
    spark: SparkSession,
    settings: JobSettings,
    length_seconds: int = SLIDING_SECONDS,
    step_seconds: int = STEP_SECONDS,
) -> DataFrame:
    """List the sliding counts to add or withdraw because inserts were read after their windows had closed."""
    return _compute_report_corrections(
        spark,
        settings,
        "sliding_counts",
        partial(_count_sliding_windows, length_seconds, step_seconds),
    )


def stream_sliding_insert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts per database in one-hour windows that slide every ten minutes."""
    return count_sliding(
        stream_feed(spark, data_dir), JobSettings.fresh(spark, "sliding-counts")
    )


def _count_sliding_windows(
    length_seconds: int, step_seconds: int, inserts: DataFrame
) -> DataFrame:
    bounds = (window_bound(name).alias(f"window_{name}") for name in ("start", "end"))
    return (
        inserts.groupBy(
            "db_name",
            F.window("clock", f"{length_seconds} seconds", f"{step_seconds} seconds"),
        )
        .agg(F.sum("message_count").alias("insert_count"))
        .select("db_name", "window", *bounds, "insert_count")
    )


def _append_closed_windows(
    feed: DataFrame, settings: JobSettings, table_name: str, report_fn: Report
) -> DataFrame:
    intake = Intake.of_inserts(feed, settings)
    table = StreamedTable(
        report_fn(with_clock_watermark(intake.stream(), settings)).drop("window"),
        settings,
        table_name,
        on_job_clock=True,
    )
    run_job(feed.sparkSession, settings, intake.step, table.step)
    return table.read()


def _compute_report_corrections(
    spark: SparkSession, settings: JobSettings, table_name: str, report_fn: Report
) -> DataFrame:
    inserts, watermark_us = read_intake_and_watermark(spark, settings)
    recomputed = (
        report_fn(with_clock_watermark(inserts, settings))
        .filter(F.unix_micros("window.end") <= watermark_us)
        .drop("window")
    )
    return compute_corrections(
        spark.read.schema(recomputed.schema).parquet(settings.output_path(table_name)),
        recomputed,
    )
