"""Commit-to-arrival lag and duplicate delivery metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.functions import times
from feedtally.operators import envelopes
from feedtally.operators.envelopes import ROW_KEY
from feedtally.operators.skew import max_before, with_scans
from feedtally.sources.tables import read_feed

# Watermark delays to evaluate, in seconds.
CANDIDATE_DELAYS = (0, 10, 60, 600, 3_600, 86_400)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def compare_arrival_with_commit(feed: DataFrame) -> DataFrame:
    """Count the inserts that arrived, were committed, or both within each hour, per database."""
    arrival_hour = times.floor_to_multiple(
        times.epoch_micros("arrived_at"), times.HOUR
    ).alias("arrived")
    commit_hour = times.floor_to_multiple("commit_us", times.HOUR).alias("committed")
    is_arrival_hour = F.col("arrived") == F.col("hour")
    is_commit_hour = F.col("committed") == F.col("hour")
    cases = {
        "arrived": is_arrival_hour,
        "committed": is_commit_hour,
        "both": is_arrival_hour & is_commit_hour,
    }
    return (
        envelopes.get_change_events(feed, "c", having=["commit_us"])
        .groupBy("db_name", arrival_hour, commit_hour)
        .count()
        .withColumn(
            "hour", F.explode(F.array_distinct(F.array("arrived", "committed")))
        )
        .groupBy("db_name", times.from_epoch_micros("hour").alias("hour_start"))
        .agg(
            *(
                F.sum(F.when(case, F.col("count")).otherwise(0)).alias(f"{name}_count")
                for name, case in cases.items()
            )
        )
    )


def arrival_vs_commit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly insert counts by arrival time with those by commit time."""
    return compare_arrival_with_commit(read_feed(spark, data_dir))


def count_late_inserts(
    feed: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count late inserts per database and watermark delay.

    An insert is late if its commit time trails that of an earlier-arriving insert by more than the delay.
    Inserts with the same arrival time are ordered by commit time, so they cannot make each other late.
    """
    sort_keys = ("arrived_at", "commit_ms")
    inserts = (
        envelopes.get_change_events(feed, "c", having=["commit_ms"])
        .groupBy("db_name", *sort_keys)
        .count()
    )
    lateness = F.col("newest_commit") - F.col("commit_ms")
    late_counts = (
        F.struct(
            F.lit(seconds).alias("delay_seconds"),
            F.sum(
                F.when(lateness > seconds * 1_000, F.col("count")).otherwise(0)
            ).alias("late_count"),
        )
        for seconds in delays
    )
    late_share = F.col("late_count") / F.col("insert_count")
    return (
        with_scans(
            inserts, ["db_name"], sort_keys, newest_commit=max_before("commit_ms")
        )
        .groupBy("db_name")
        .agg(
            F.sum("count").alias("insert_count"), F.array(*late_counts).alias("losses")
        )
        .select("db_name", "insert_count", F.inline("losses"))
        .select(
            "db_name",
            "delay_seconds",
            "insert_count",
            "late_count",
            late_share.alias("late_share"),
        )
    )


def watermark_delay_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many inserts each watermark delay would drop, to assess a switch to event-time counts."""
    return count_late_inserts(read_feed(spark, data_dir))


def estimate_lags(feed: DataFrame) -> DataFrame:
    """Estimate commit-to-arrival lag quantiles in milliseconds, using one mergeable sketch per database and UTC day."""
    percents = (50, 90, 99)
    lag_ms = times.floor_div(
        times.epoch_micros("arrived_at"), times.MILLISECOND
    ) - F.col("commit_ms")
    quantiles = F.percentile_approx(
        "lag", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        envelopes.get_change_events(feed, "cudt", having=["commit_ms"])
        .select(
            "db_name",
            times.to_date("arrived_at").alias("arrival_day"),
            lag_ms.alias("lag"),
        )
        .groupBy("db_name", "arrival_day")
        .agg(
            F.count("*").alias("change_count"),
            *(
                quantiles[index].alias(f"p{percent}_ms")
                for index, percent in enumerate(percents)
            ),
            F.max("lag").alias("max_lag_ms"),
        )
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case commit-to-arrival lag per database and day."""
    return estimate_lags(read_feed(spark, data_dir))


def count_redeliveries(feed: DataFrame) -> DataFrame:
    """Count total and duplicate change deliveries per database and UTC day.

    Duplicates are pre-aggregated by day before the window, so a heavily redelivered change does not cause skew.
    """
    change_key = ("lsn", "op", *ROW_KEY)
    arrival_us = times.epoch_micros("arrived_at")
    duplicate_count = F.col("copies") - (F.col("first") == F.col("original")).cast(
        "int"
    )
    delay_ms = times.floor_div(F.col("last") - F.col("original"), times.MILLISECOND)
    return (
        envelopes.get_table_events(feed, "cudt", having=["lsn"])
        .groupBy(*change_key, times.to_date("arrived_at").alias("arrival_day"))
        .agg(
            F.count("*").alias("copies"),
            F.min(arrival_us).alias("first"),
            F.max(arrival_us).alias("last"),
        )
        .withColumn("original", F.min("first").over(Window.partitionBy(*change_key)))
        .groupBy("db_name", "arrival_day")
        .agg(
            F.sum("copies").alias("delivered_count"),
            F.sum(duplicate_count).alias("redelivered_count"),
            F.sum(F.when(F.col("op") == "c", duplicate_count).otherwise(0)).alias(
                "redelivered_inserts"
            ),
            F.max(F.when(duplicate_count > 0, delay_ms)).alias("max_delay_ms"),
        )
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many changes were redelivered after restarts, and how much they inflate insert counts."""
    return count_redeliveries(read_feed(spark, data_dir))
