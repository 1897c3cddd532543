"""Streaming insert counts by commit time, for feeds that deliver changes late or more than once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.config import ConfigError, JobSettings
from feedtally.functions import times
from feedtally.operators import envelopes
from feedtally.operators.envelopes import ROW_KEY
from feedtally.operators.lanes import ACCEPTED, filter_lane, route_to_lanes
from feedtally.sinks.versioned import AppendTable, KeyedTable, OverwriteTable
from feedtally.sources.tables import stream_feed
from feedtally.streaming.intake import RAW_MESSAGE_COLUMNS, Intake
from feedtally.streaming.runner import Step, make_batch_handler, run_job

# Lane for inserts that missed their window's deadline.
LATE = "late"

# Quarantine reason for inserts whose commit time overflows a timestamp.
UNREPRESENTABLE = "unrepresentable_time"

COMMIT_COUNTS_SCHEMA = "db_name string, window_start timestamp_ntz, insert_count bigint, is_correction boolean"
HOUR_COUNTS_SCHEMA = "db_name string, hour_start timestamp_ntz, insert_count bigint"
_OPEN_WINDOWS_SCHEMA = (
    "db_name string, start_us bigint, insert_count bigint, clock_us bigint"
)

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def count_by_deadline(
    feed: DataFrame,
    settings: JobSettings,
    length_seconds: int = 60,
    wait_seconds: int = 600,
) -> DataFrame:
    """Count inserts in commit-time windows, and write each window once, ``wait_seconds`` after its end.

    Inserts that arrive at or after that deadline go to the intake's "late" lane. Lateness depends only on the insert,
    not on earlier input. Inserts that arrived on time but are read after the deadline are appended as a correction
    to their window. Returns each window's corrected count and late insert count. The result is independent of
    input order and micro-batch boundaries.
    """
    if settings.clock != "arrival":
        raise ConfigError(
            "deadlines are compared with arrival times, so this job needs the arrival clock"
        )
    length_us = length_seconds * times.SECOND
    deadline_offset_us = (length_seconds + wait_seconds) * times.SECOND
    is_insert = envelopes.is_change_event("c")
    is_late = times.epoch_micros("arrived_at") >= F.col("start_us") + deadline_offset_us
    is_counted = is_insert & F.col("commit_us").isNotNull()
    is_overflow = (
        is_insert & F.col("commit_ms").isNotNull() & F.col("commit_us").isNull()
    )
    window_key = {
        "db_name": F.col("db_name"),
        "start_us": times.floor_to_multiple("commit_us", length_us),
    }
    validated = (
        envelopes.parse_envelopes(feed, ["commit_ms", "commit_us"])
        .withColumns(
            {name: F.when(is_counted, value) for name, value in window_key.items()}
        )
        .withColumn(
            "reason",
            F.when(is_late, LATE)
            .when(is_overflow, UNREPRESENTABLE)
            .otherwise(F.col("reason")),
        )
    )
    routed = route_to_lanes(validated, ["arrived_at", *window_key], RAW_MESSAGE_COLUMNS)
    intake = Intake(
        routed.withColumn("lane", F.when(is_late, LATE).otherwise(F.col("lane"))),
        settings,
    )

    spark = feed.sparkSession
    counts = AppendTable(
        spark, settings.output_path("commit_counts"), COMMIT_COUNTS_SCHEMA
    )
    open_windows = OverwriteTable(
        spark, settings.output_path("open_windows"), _OPEN_WINDOWS_SCHEMA
    )
    publish_delay_us = deadline_offset_us + settings.lateness_seconds * times.SECOND
    batch_handler = make_batch_handler(
        partial(_publish_due_windows, counts, open_windows, publish_delay_us),
        partial(_merge_windows, open_windows),
    )
    run_job(
        spark,
        settings,
        intake.step,
        Step("commit_counts", intake.stream().writeStream.foreachBatch(batch_handler)),
    )

    late_counts = filter_lane(intake.read(), LATE).select(
        "db_name", _window_start(), F.col("message_count").alias("late_count")
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("insert_count", "late_count")
    )
    return (
        late_counts.unionByName(counts.read(), allowMissingColumns=True)
        .groupBy("db_name", "window_start")
        .agg(*totals)
    )


def _window_start() -> Column:
    return times.from_epoch_micros("start_us").alias("window_start")


def _merge_windows(waiting: OverwriteTable, batch: DataFrame) -> DataFrame:
    """Merge a batch into the open windows. Uncounted messages form one null-key row so they still advance the clock."""
    window_key = (
        F.when(F.col("lane") == ACCEPTED, F.col(name)).alias(name)
        for name in ("db_name", "start_us")
    )
    batch_counts = batch.select(
        *window_key, F.col("message_count").alias("insert_count"), "arrived_at"
    )
    return (
        batch_counts.unionByName(waiting.read(), allowMissingColumns=True)
        .groupBy("db_name", "start_us")
        .agg(
            F.sum("insert_count").alias("insert_count"),
            F.max("clock_us").alias("earlier_clock_us"),
            F.max(F.coalesce("clock_us", times.epoch_micros("arrived_at"))).alias(
                "clock_us"
            ),
        )
    )


def _publish_due_windows(
    counts: AppendTable,
    waiting: OverwriteTable,
    hold: int,
    windows: DataFrame,
    number: int,
) -> None:
    """Append the due windows to ``counts`` and store the rest in ``waiting``.

    A window is due ``hold`` microseconds after its start. The row with the latest arrival is never due, so the clock
    carries over to the next batch.
    """
    previous_clock, current_clock = map(
        F.lit, windows.agg(F.max("earlier_clock_us"), F.max("clock_us")).first()
    )

    def is_due(clock: Column) -> Column:
        return (F.col("start_us") + hold <= clock).eqNullSafe(True)

    # Write the counts first: until they are stored, a replay must see the open windows as they were before this batch.
    due_windows = windows.filter(is_due(current_clock)).select(
        "*", _window_start(), is_due(previous_clock).alias("is_correction")
    )
    counts.append(due_windows, number)
    waiting.replace(windows.filter(~is_due(current_clock)), number)


def stream_event_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts per minute of commit time with a ten-minute grace period, tracking later arrivals separately."""
    return count_by_deadline(
        stream_feed(spark, data_dir), JobSettings.fresh(spark, "commit-minutes")
    )


def count_distinct_inserts(feed: DataFrame, settings: JobSettings) -> DataFrame:
    """Maintain deduplicated insert counts per database and hour of commit time, however late duplicates arrive.

    Deduplication keys are retained indefinitely in disk-backed state. This uses an aggregation instead of
    ``dropDuplicates``, which would shuffle every duplicate of an insert to a single task.
    """
    spark = feed.sparkSession
    key_columns = ["db_name", "hour_start"]
    table = KeyedTable(
        spark, settings.output_path("distinct_counts"), HOUR_COUNTS_SCHEMA, key_columns
    )
    batch_time = F.current_timestamp()

    # Inserts without an LSN can't be deduplicated, so they are counted as new in every batch.
    is_missing_lsn = F.col("lsn").isNull()
    occurrences = (
        envelopes.get_table_events(feed, "c", having=["commit_us"], optional=["lsn"])
        .withColumn("batch_time", batch_time)
        .groupBy(
            *ROW_KEY,
            "commit_us",
            "lsn",
            F.when(is_missing_lsn, F.col("batch_time")).alias("counted_in"),
        )
        .agg(
            F.count("*").alias("copies"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def count_new_inserts(batch: DataFrame) -> DataFrame:
        hour_start = times.from_epoch_micros(
            times.floor_to_multiple("commit_us", times.HOUR)
        )
        insert_count = F.sum(F.when(is_missing_lsn, F.col("copies")).otherwise(1))
        return (
            batch.filter("is_new")
            .groupBy("db_name", hour_start.alias("hour_start"))
            .agg(insert_count.alias("added"))
        )

    def upsert_counts(hourly_counts: DataFrame, number: int) -> None:
        total = F.col("added") + F.coalesce("insert_count", F.lit(0))
        table.upsert(
            hourly_counts.join(table.read(), key_columns, "left").select(
                *key_columns, total.alias("insert_count")
            ),
            number,
        )

    writer = occurrences.writeStream.outputMode("update").foreachBatch(
        make_batch_handler(upsert_counts, count_new_inserts)
    )
    run_job(
        spark,
        settings,
        Step("distinct_counts", writer, _ROCKSDB_STATE_STORE_CONF, remembers=True),
    )
    return table.read()


def stream_distinct_insert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct inserts per hour of commit time, ignoring redelivered duplicates."""
    return count_distinct_inserts(
        stream_feed(spark, data_dir), JobSettings.fresh(spark, "distinct-counts")
    )
