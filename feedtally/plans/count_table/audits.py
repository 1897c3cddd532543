"""Audits of the stored counts: consistency across granularities, reconciliation with the feed, and emit delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.functions import times
from feedtally.operators import envelopes
from feedtally.plans.count_table.stored import get_hourly_counts, get_window_counts
from feedtally.sources.tables import read_feed, read_history


def compare_granularities(history: DataFrame) -> DataFrame:
    """For each hour with 10-second rows, compare their sum with the stored hourly count."""
    hourly_counts = get_hourly_counts(history).withColumnRenamed(
        "insert_count", "hour_count"
    )
    fine_sum = F.col("fine_sum")
    hour_count = F.col("hour_count")
    verdict = (
        F.when(fine_sum == hour_count, "equal")
        .when(fine_sum < hour_count, "fine_lower")
        .when(fine_sum > hour_count, "fine_higher")
    )
    return (
        get_window_counts(history, "minute")
        .groupBy("db_name", times.truncate("start", times.HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("fine_windows"), F.sum("insert_count").alias("fine_sum")
        )
        .join(hourly_counts, ["db_name", "hour_start"], "left")
        .withColumn("verdict", verdict.otherwise("no_hour_row"))
    )


def count_table_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored 10-second counts sum to the hourly counts, to detect lost or incorrect writes."""
    return compare_granularities(read_history(spark, data_dir))


def reconcile_hours(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Compare stored and recomputed hourly counts, from the feed's first hour to each database's last stored hour."""
    feed_counts = (
        envelopes.get_captured_inserts(feed)
        .groupBy(
            "db_name", times.truncate("arrived_at", times.HOUR).alias("hour_start")
        )
        .agg(F.count("*").alias("feed_count"))
    )
    stored_counts = get_hourly_counts(history).withColumnRenamed(
        "insert_count", "stored_count"
    )
    feed_count = F.col("feed_count")
    stored_count = F.col("stored_count")
    db_window = Window.partitionBy("db_name")
    first_hour = feed.agg(times.truncate(F.min("arrived_at"), times.HOUR)).scalar()
    last_hour = F.max(F.when(stored_count > 0, F.col("hour_start"))).over(db_window)
    verdict = (
        F.when(stored_count == 0, "not_stored")
        .when(feed_count == 0, "not_in_feed")
        .when(feed_count == stored_count, "equal")
    )
    return (
        feed_counts.join(stored_counts, ["db_name", "hour_start"], "full")
        .fillna(0, ["feed_count", "stored_count"])
        .withColumn(
            "audited_until", F.when(F.max(feed_count).over(db_window) > 0, last_hour)
        )
        .filter(F.col("hour_start").between(first_hour, F.col("audited_until")))
        .select(
            "db_name",
            "hour_start",
            feed_count,
            stored_count,
            verdict.otherwise("different").alias("verdict"),
        )
    )


def count_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored hourly counts with counts recomputed from the feed, over the hours that both cover."""
    return reconcile_hours(read_feed(spark, data_dir), read_history(spark, data_dir))


def measure_emit_delays(history: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay from a window's end to its first write, using a histogram of delays."""
    group_keys = ("db_name", "sink_type")
    delay = F.col("delay_ms")
    frequency = F.col("count")
    first_write = times.epoch_micros(F.min(times.parse_clock("emitted_at")))
    histogram = (
        history.filter(F.col("sink_type").isin("minute", "hour", "day"))
        .withColumn("end", times.epoch_micros(times.parse_bound("window_end")))
        .groupBy(*group_keys, "end")
        .agg(
            times.floor_div(first_write - F.col("end"), times.MILLISECOND).alias(
                "delay_ms"
            )
        )
        .filter(delay.isNotNull())
        .groupBy(*group_keys, delay)
        .count()
    )
    running_window = Window.partitionBy(*group_keys).orderBy(delay)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("total") * percent, delay))

    return (
        histogram.withColumns(
            {
                "reached": F.sum(frequency).over(running_window),
                "total": F.sum(frequency).over(full_window),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(frequency).alias("window_count"),
            F.sum(F.when(delay < 0, frequency).otherwise(0)).alias("early_count"),
            percentile(50).alias("median_ms"),
            percentile(99).alias("p99_ms"),
            F.max(delay).alias("max_ms"),
        )
    )


def count_emit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long after a window's end its count was written, per database and granularity."""
    return measure_emit_delays(read_history(spark, data_dir))
