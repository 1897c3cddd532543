"""Alerts on surges in a database's insert volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.config import JobSettings
from feedtally.functions import times
from feedtally.sinks.versioned import AppendTable, OverwriteTable
from feedtally.sources.tables import stream_feed
from feedtally.streaming.clock import with_clock_watermark
from feedtally.streaming.corrections import (
    compute_corrections,
    read_intake_and_watermark,
)
from feedtally.streaming.intake import Intake
from feedtally.streaming.runner import Step, make_batch_handler, run_job

SURGES_SCHEMA = "db_name string, hour_start timestamp_ntz, insert_count bigint, previous_count bigint"
_CLOSED_HOURS_SCHEMA = "db_name string, hour_us bigint, insert_count bigint"

FACTOR, MIN_INSERTS, BASELINE_HOURS = 6, 10, 24


def watch_for_surges(
    feed: DataFrame,
    settings: JobSettings,
    factor: int = FACTOR,
    min_inserts: int = MIN_INSERTS,
    baseline_hours: int = BASELINE_HOURS,
) -> DataFrame:
    """Append an alert when a closed hour's insert count exceeds ``factor`` times the trailing hourly mean.

    A database raises no alerts until it has ``baseline_hours`` of history. Between batches, only its first hour and
    the hours that can still contribute to a baseline are retained.
    """
    spark = feed.sparkSession
    alert_table = _alert_table(spark, settings)
    baseline_table = OverwriteTable(
        spark, settings.output_path("baseline_hours"), _CLOSED_HOURS_SCHEMA
    )
    hour = F.col("hour_us")
    db_window = Window.partitionBy("db_name")
    is_recent = F.max(hour).over(db_window) - hour < baseline_hours * times.HOUR
    is_needed = (hour == F.min(hour).over(db_window)) | is_recent

    def raise_alerts(closed_hours: DataFrame, batch_id: int) -> None:
        hourly_counts = closed_hours.unionByName(
            baseline_table.read(), allowMissingColumns=True
        )
        # Write alerts first: until they are committed, a replay must see the pre-batch baseline.
        alert_table.append(
            _detect_surges(hourly_counts, factor, min_inserts, baseline_hours), batch_id
        )
        baseline_table.replace(
            hourly_counts.withColumn("is_needed", is_needed).filter("is_needed"),
            batch_id,
        )

    intake = Intake.of_inserts(feed, settings)
    writer = _count_hourly_windows(intake.stream(), settings).writeStream.foreachBatch(
        make_batch_handler(raise_alerts)
    )
    run_job(
        spark, settings, intake.step, Step("surge_alerts", writer, on_job_clock=True)
    )
    return alert_table.read()


def list_surge_corrections(
    spark: SparkSession,
    settings: JobSettings,
    factor: int = FACTOR,
    min_inserts: int = MIN_INSERTS,
    baseline_hours: int = BASELINE_HOURS,
) -> DataFrame:
    """List the surge alerts to add or retract because of inserts ingested after their hourly window closed."""
    inserts, watermark_us = read_intake_and_watermark(spark, settings)
    hourly_counts = _count_hourly_windows(inserts, settings).filter(
        F.col("hour_us") + times.HOUR <= watermark_us
    )
    return compute_corrections(
        _alert_table(spark, settings).read(),
        _detect_surges(hourly_counts, factor, min_inserts, baseline_hours),
    )


def _alert_table(spark: SparkSession, settings: JobSettings) -> AppendTable:
    return AppendTable(spark, settings.output_path("surge_alerts"), SURGES_SCHEMA)


def _count_hourly_windows(messages: DataFrame, settings: JobSettings) -> DataFrame:
    return (
        with_clock_watermark(messages, settings)
        .groupBy("db_name", F.window("clock", "1 hour"))
        .agg(F.sum("message_count").alias("insert_count"))
        .select(
            "db_name",
            F.unix_micros("window.start").alias("hour_us"),
            "insert_count",
            F.lit(True).alias("is_new"),
        )
    )


def _detect_surges(
    hourly_counts: DataFrame, factor: int, min_inserts: int, baseline_hours: int
) -> DataFrame:
    hour = F.col("hour_us")
    count = F.col("insert_count")
    lookback_us = baseline_hours * times.HOUR
    db_window = Window.partitionBy("db_name").orderBy(hour)
    previous_count = F.coalesce(
        F.sum(count).over(db_window.rangeBetween(-lookback_us, -1)), F.lit(0)
    )
    with_baseline = hourly_counts.withColumns(
        {
            "previous_count": previous_count,
            "since_first": hour - F.min(hour).over(db_window),
        }
    )
    is_surge = (count >= min_inserts) & (
        count * baseline_hours > F.col("previous_count") * factor
    )
    surges = with_baseline.filter(
        F.col("is_new") & (F.col("since_first") >= lookback_us) & is_surge
    )
    return surges.select(
        "db_name",
        times.from_epoch_micros(hour).alias("hour_start"),
        count,
        "previous_count",
    )


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a closed hour's insert count far exceeds the hourly mean of the previous 24 hours."""
    return watch_for_surges(
        stream_feed(spark, data_dir), JobSettings.fresh(spark, "surge-alerts")
    )
