"""Streaming job that counts snapshot reads per session to measure the size of each initial load."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.config import Config, JobSettings
from feedtally.functions import times
from feedtally.operators.selection import TableSelection
from feedtally.operators.sessions import SESSION_GAP_SECONDS, sessionize_spans
from feedtally.sinks.versioned import AppendTable
from feedtally.sources.streams import open_feed
from feedtally.streaming.clock import with_clock_watermark
from feedtally.streaming.corrections import (
    compute_corrections,
    read_intake_and_watermark,
)
from feedtally.streaming.intake import Intake
from feedtally.streaming.runner import (
    LOCAL_SESSION_MERGE_CONF,
    Step,
    make_batch_handler,
    run_job,
)

# Prefix of the session size message; Chinese for "the size of the window is:".
MESSAGE_PREFIX = "窗口的大小是："

SESSIONS_SCHEMA = "db_name string, session_start timestamp_ntz, session_end timestamp_ntz, read_count bigint, message string"

# Session ends need microsecond precision; see with_clock_watermark.
_TIME_SCALE_FACTOR = 1_000


def report_snapshot_sessions(
    feed: DataFrame,
    settings: JobSettings,
    selection: TableSelection = TableSelection(),
    gap_seconds: int = SESSION_GAP_SECONDS,
    announce: Callable[[str], None] | None = print,
) -> DataFrame:
    """Write and ``announce`` each closed session of the selected tables, per database, and return all stored sessions.

    The state is one counter per open session. Writes are exactly-once. Announcements are at-least-once, repeating only
    if the job fails between announcing a session and writing it.
    """
    spark = feed.sparkSession
    intake = Intake.of_selected(feed, "r", selection, settings)
    table = AppendTable(spark, settings.output_path("sessions"), SESSIONS_SCHEMA)

    def write_sessions(sessions: DataFrame, batch_id: int) -> None:
        if announce and not table.has(batch_id):
            for session in (
                sessions.sortWithinPartitions("session_end")
                .select("message")
                .toLocalIterator()
            ):
                announce(session.message)
        table.append(sessions, batch_id)

    writer = _aggregate_closed_sessions(
        intake.stream(), settings, gap_seconds
    ).writeStream.foreachBatch(make_batch_handler(write_sessions))
    run_job(
        spark,
        settings,
        intake.step,
        Step("sessions", writer, LOCAL_SESSION_MERGE_CONF, on_job_clock=True),
    )
    return table.read()


def _aggregate_closed_sessions(
    messages: DataFrame, settings: JobSettings, gap_seconds: int
) -> DataFrame:
    def get_session_bound(name: str) -> Column:
        micros = times.floor_div(
            F.unix_micros(f"session_window.{name}"), _TIME_SCALE_FACTOR
        )
        return times.from_epoch_micros(micros).alias(f"session_{name}")

    # The first and last arrival in each second produce the same session bounds as all of its reads.
    endpoints = F.posexplode(F.array_distinct(F.array("first_at", "arrived_at"))).alias(
        "end", "arrived_at"
    )
    reads = messages.select("db_name", "taken_us", "message_count", endpoints)
    return (
        with_clock_watermark(reads, settings, _TIME_SCALE_FACTOR)
        .groupBy(
            "db_name",
            F.session_window("clock", f"{gap_seconds * _TIME_SCALE_FACTOR} seconds"),
        )
        .agg(
            F.sum(F.when(F.col("end") == 0, F.col("message_count")).otherwise(0)).alias(
                "read_count"
            )
        )
        .select(
            "db_name",
            get_session_bound("start"),
            get_session_bound("end"),
            "read_count",
            _format_message(),
        )
    )


def _format_message() -> Column:
    return F.concat(F.lit(MESSAGE_PREFIX), F.col("read_count").cast("string")).alias(
        "message"
    )


def list_session_corrections(
    spark: SparkSession, settings: JobSettings, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """List the sessions to add or retract because of snapshot rows ingested after their session closed."""
    reads, watermark_us = read_intake_and_watermark(spark, settings)
    spans = reads.withColumns(
        {
            "first_us": times.epoch_micros("first_at"),
            "last_us": times.epoch_micros("arrived_at"),
        }
    )
    end_us = F.max("last_us") + gap_seconds * times.SECOND
    recomputed = (
        sessionize_spans(spans, ["db_name"], gap_seconds)
        .groupBy("db_name", "session_start")
        .agg(
            times.from_epoch_micros(end_us).alias("session_end"),
            F.sum("message_count").alias("read_count"),
        )
        .filter(times.epoch_micros("session_end") <= watermark_us)
        .select("*", _format_message())
    )
    return compute_corrections(
        AppendTable(spark, settings.output_path("sessions"), SESSIONS_SCHEMA).read(),
        recomputed,
    )


def size_snapshots(
    spark: SparkSession, config: Config, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Print the snapshot row count (initial load size) of each session for the configured database."""
    feed = open_feed(spark, config.require("source"))
    return report_snapshot_sessions(
        feed, config.require("job"), config.selection, gap_seconds
    )


def snapshot_session_job(
    spark: SparkSession, data_dir: str, database: str = "shop"
) -> DataFrame:
    """Stream one database's archived snapshot rows and print the row count of each session."""
    config = Config.replay(
        spark, data_dir, "snapshot-sessions", selection=TableSelection(database)
    )
    return size_snapshots(spark, config).drop("db_name")
