"""Feed volume by source table, insert bursts and peak insert rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.functions import times
from feedtally.operators import envelopes
from feedtally.operators.envelopes import CHANGE_TYPES, TABLE_KEY
from feedtally.operators.sessions import SESSION_GAP_SECONDS, with_session_start
from feedtally.sources.tables import read_feed
from feedtally.workspace import materialize


def count_changes_by_hour(feed: DataFrame) -> DataFrame:
    """Count events per table and UTC hour of arrival, with one column for each change type."""
    return (
        envelopes.get_table_events(feed)
        .groupBy(
            *TABLE_KEY, times.truncate("arrived_at", times.HOUR).alias("hour_start")
        )
        .agg(
            *(
                F.count_if(F.col("op") == op).alias(f"{name}_count")
                for op, name in CHANGE_TYPES.items()
            )
        )
    )


def table_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's hourly counts of reads, inserts, updates, deletes and truncates."""
    return count_changes_by_hour(read_feed(spark, data_dir))


def roll_up_volume(feed: DataFrame) -> DataFrame:
    """Sum events and bytes per table, with subtotals. The rollup runs on per-table aggregates, not on raw events."""
    table_totals = materialize(
        envelopes.get_change_events(feed)
        .groupBy(*TABLE_KEY)
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("op") == "c").alias("insert_count"),
            F.sum(F.octet_length("envelope")).alias("envelope_bytes"),
        )
    )
    rollup_level = F.bit_count(F.grouping_id())
    grain = F.get(F.lit(["table", "schema", "database", "total"]), rollup_level)
    measures = ("event_count", "insert_count", "envelope_bytes")
    share = F.col("envelope_bytes") / table_totals.agg(F.sum("envelope_bytes")).scalar()
    return (
        table_totals.rollup(*TABLE_KEY)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
        .select("grain", *TABLE_KEY, *measures, share.alias("byte_share"))
    )


def change_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the feed's events and bytes by database, schema and table, to show the cost of change data capture."""
    return roll_up_volume(read_feed(spark, data_dir))


def rank_tables_by_day(feed: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` tables by inserts per database and UTC arrival day, breaking ties by schema and table name."""
    day_window = Window.partitionBy("db_name", "arrival_day")
    rank = F.row_number().over(
        day_window.orderBy(F.desc("insert_count"), "schema_name", "table_name")
    )
    share = F.col("insert_count") / F.sum("insert_count").over(day_window)
    return (
        envelopes.get_table_events(feed, "c")
        .groupBy(*TABLE_KEY, times.to_date("arrived_at").alias("arrival_day"))
        .agg(F.count("*").alias("insert_count"))
        .withColumns({"place": rank, "insert_share": share})
        .filter(F.col("place") <= top_n)
        .select(
            "db_name",
            "arrival_day",
            "place",
            "schema_name",
            "table_name",
            "insert_count",
            "insert_share",
        )
    )


def top_tables_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three tables with the most inserts per database and day."""
    return rank_tables_by_day(read_feed(spark, data_dir))


def find_bursts(
    feed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, min_inserts: int = 10
) -> DataFrame:
    """Find per-table sessions of at least ``min_inserts`` inserts, each at most ``gap_seconds`` after the previous."""
    inserts = envelopes.get_table_events(feed, "c", optional=["tx_id"]).select(
        *TABLE_KEY, "arrived_at", "tx_id"
    )
    return (
        with_session_start(inserts, TABLE_KEY, gap_seconds)
        .groupBy(*TABLE_KEY, F.col("session_start").alias("first_arrival"))
        .agg(
            F.max("arrived_at").alias("last_arrival"),
            F.count("*").alias("insert_count"),
            F.count_distinct("tx_id").alias("transaction_count"),
        )
        .filter(F.col("insert_count") >= min_inserts)
    )


def bulk_insert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bulk loads that arrive as ordinary inserts and inflate the counts."""
    return find_bursts(read_feed(spark, data_dir))


def find_daily_peaks(feed: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Find each database's daily peak insert count over sliding windows of ``window_seconds`` that end at an arrival.

    An insert enters the sliding count on arrival and expires one window length later. With time split into buckets of
    that length, the count at a bucket's start equals the number of inserts that expire during that bucket. So each
    bucket is summed independently, and a window partition only covers one database's distinct timestamps in one bucket.
    """
    window_us = window_seconds * times.SECOND
    arrival = F.col("arrival")
    insert_count = F.col("count")
    zero = F.lit(0).cast("bigint")
    arrival_counts = (
        envelopes.get_change_events(feed, "c")
        .groupBy("db_name", times.epoch_micros("arrived_at").alias("arrival"))
        .count()
    )
    deltas = F.stack(
        F.lit(2), arrival, insert_count, zero, arrival + window_us, zero, insert_count
    ).alias("at", "entered", "left")

    bucket_window = Window.partitionBy("db_name", "block").orderBy("at")
    initial_count = F.sum("left").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    sliding_count = initial_count + F.sum(F.col("entered") - F.col("left")).over(
        bucket_window
    )
    timestamp = times.from_epoch_micros("at")
    return (
        arrival_counts.select("db_name", deltas)
        .withColumn("block", times.floor_to_multiple("at", window_us))
        .withColumn("load", sliding_count)
        .filter(F.col("entered") > 0)
        .groupBy("db_name", times.to_date(timestamp).alias("arrival_day"))
        .agg(
            F.max("load").alias("peak_count"),
            times.from_epoch_micros(
                F.max_by("at", F.struct("load", -F.col("at")))
            ).alias("peak_at"),
            F.sum("entered").alias("insert_count"),
        )
    )


def peak_insert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each database's busiest 60-second sliding window per day, for capacity planning."""
    return find_daily_peaks(read_feed(spark, data_dir))
