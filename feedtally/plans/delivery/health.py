"""Capture job health metrics and delivery order checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.functions import times
from feedtally.operators import envelopes
from feedtally.operators.envelopes import ROW_KEY, TABLE_KEY
from feedtally.operators.skew import join_lookup
from feedtally.sources.tables import read_feed
from feedtally.workspace import materialize_with_stats


def summarize_job_days(feed: DataFrame) -> DataFrame:
    """Summarize message outcomes, events with a commit time after arrival, and the maximum LSN per job and UTC day."""
    is_event = F.col("reason").isNull()
    is_clock_ahead = F.col("commit_ms") > times.floor_div(
        times.epoch_micros("arrived_at"), times.MILLISECOND
    )
    return (
        envelopes.parse_envelopes(feed, ["commit_ms", "lsn"])
        .groupBy("job_id", times.to_date("arrived_at").alias("arrival_day"))
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(is_event).alias("event_count"),
            *(
                F.count_if(F.col("reason") == reason).alias(f"{reason}_count")
                for reason in envelopes.REASONS
            ),
            F.count_if(is_event & is_clock_ahead).alias("fast_clock_count"),
            F.max(F.when(is_event, F.col("lsn"))).alias("last_lsn"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def capture_job_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily message validity, clock skew and log progress for each capture job."""
    return summarize_job_days(read_feed(spark, data_dir))


def validate_commit_times(feed: DataFrame) -> DataFrame:
    """Count events with invalid or implausible commit times per database, arrival day and ``problem``.

    Event-time jobs drop events whose commit time is "absent" (missing or not a positive integer) or "unrepresentable"
    (overflows a timestamp). They still count "far_ahead" events, whose commit time is more than a day after arrival,
    which suggests the wrong time unit.
    """
    problem = (
        F.when(F.col("commit_ms").isNull(), "absent")
        .when(F.col("commit_us").isNull(), "unrepresentable")
        .when(
            F.col("commit_us") > times.epoch_micros("arrived_at") + times.DAY,
            "far_ahead",
        )
    )
    return (
        envelopes.get_change_events(feed, optional=["commit_ms", "commit_us"])
        .groupBy(
            "db_name",
            times.to_date("arrived_at").alias("arrival_day"),
            problem.alias("problem"),
        )
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("op") == "c").alias("insert_count"),
            F.min("message_id").alias("first_message_id"),
        )
        .filter(F.col("problem").isNotNull())
    )


def commit_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that commit-time reports drop or assign to the wrong window, by reason."""
    return validate_commit_times(read_feed(spark, data_dir))


def find_out_of_order_rows(feed: DataFrame) -> DataFrame:
    """Find keyed rows whose final state differs when events are applied in arrival order instead of LSN order.

    ``problem`` describes the consumer's final state: an "outdated" version, a "resurrected" row that was deleted or
    truncated at the source, or a "missing" row removed by a late delete or truncate. The other columns describe the
    row's last event to arrive. Arrival time ties are broken by LSN, and a truncate sorts first within an LSN.
    """
    is_truncate = F.col("op") == "t"
    is_upsert = F.col("op").isin(*"rcu").alias("leaves_row")
    latest = materialize_with_stats(
        envelopes.get_table_events(feed, having=["lsn"])
        .filter(is_truncate | F.col("row_key").isNotNull())
        .groupBy(*TABLE_KEY, F.when(~is_truncate, F.col("row_key")).alias("row_key"))
        .agg(
            F.max(
                F.struct(
                    F.struct("arrived_at", "lsn").alias("turn"), "message_id", is_upsert
                )
            ).alias("last"),
            F.max(F.struct("lsn", "message_id", is_upsert)).alias("newest"),
        )
    )
    has_key = F.col("row_key").isNotNull()
    truncates = latest.frame.filter(~has_key).select(
        *TABLE_KEY, F.struct("last.turn", "newest.lsn").alias("truncate")
    )
    rows = join_lookup(
        latest.narrowed(lambda df: df.filter(has_key)), truncates, TABLE_KEY, "left"
    )

    never_truncated = F.col("truncate").isNull()
    in_replica = F.col("last.leaves_row") & (
        never_truncated | (F.col("last.turn") >= F.col("truncate.turn"))
    )
    in_source = F.col("newest.leaves_row") & (
        never_truncated | (F.col("newest.lsn") >= F.col("truncate.lsn"))
    )
    problem = (
        F.when(in_replica & ~in_source, "resurrected")
        .when(in_source & ~in_replica, "missing")
        .when(in_replica & (F.col("last.turn.lsn") < F.col("newest.lsn")), "outdated")
    )
    newest_lsn = F.col("newest.lsn").alias("newest_lsn")
    classified = rows.select(
        *ROW_KEY, "last.message_id", "last.turn.*", newest_lsn, problem.alias("problem")
    )
    return classified.dropna(subset="problem")


def overtaken_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that would be stale if a consumer applied changes in arrival order."""
    return find_out_of_order_rows(read_feed(spark, data_dir))
