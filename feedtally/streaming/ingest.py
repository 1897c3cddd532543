"""Ingestion jobs that store a live feed as an archive for batch jobs, a change log or change records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally import jvm
from feedtally.config import JobSettings
from feedtally.operators import envelopes
from feedtally.operators.lanes import ACCEPTED, filter_lane, route_to_lanes
from feedtally.operators.records import (
    LOG_DETAIL_COLUMNS,
    change_log_columns,
    record_json,
)
from feedtally.sources.tables import DECODED_MARKER
from feedtally.streaming.intake import INTAKE
from feedtally.streaming.runner import run_job
from feedtally.streaming.tables import StreamedTable


def archive_feed(feed: DataFrame, settings: JobSettings) -> DataFrame:
    """Append every message to ``change_feed`` in the job directory, which batch jobs can use as their data directory.

    Each message is stored with its decoded header, so jobs that don't need payloads skip reading and parsing envelopes.
    """
    archive = StreamedTable(
        envelopes.parse_envelopes(feed, envelopes.DETAIL_COLUMNS),
        settings,
        "change_feed.parquet",
    )
    jvm.make_dirs(feed.sparkSession, f"{archive.path}/{DECODED_MARKER}")
    run_job(feed.sparkSession, settings, archive.step)
    return archive.read()


def ingest_changes(feed: DataFrame, settings: JobSettings) -> DataFrame:
    """Append a feed to the typed change log, routing invalid messages to the quarantine lane, and return that table."""
    parsed = envelopes.parse_envelopes(feed, LOG_DETAIL_COLUMNS).withColumn(
        "message", F.col("envelope")
    )
    event_columns = ("envelope", "op", *envelopes.TABLE_KEY, *LOG_DETAIL_COLUMNS)
    masked = parsed.withColumns(
        {name: F.when(F.col("reason").isNull(), F.col(name)) for name in event_columns}
    )
    routed = route_to_lanes(
        masked, ["job_id", "row_key", *change_log_columns()], ["message"]
    )
    intake = StreamedTable(
        routed.withColumnRenamed("message", "envelope"), settings, INTAKE, ["lane"]
    )
    run_job(feed.sparkSession, settings, intake.step)
    return intake.read()


def relay_records(feed: DataFrame, settings: JobSettings) -> DataFrame:
    """Append each event once, as a change record, to ``change_records`` in the job directory, and return that table.

    ``count_record_inserts`` can consume the table by using the job directory as its data directory. Invalid messages
    remain in the intake's quarantine lane.
    """
    record = F.when(F.col("reason").isNull(), record_json()).alias("record_json")
    record_columns = [F.col("message_id").alias("record_id"), "arrived_at", record]
    intake = StreamedTable(
        route_to_lanes(envelopes.parse_envelopes(feed), record_columns, ["envelope"]),
        settings,
        INTAKE,
        ["lane"],
    )
    accepted = filter_lane(intake.stream(), ACCEPTED).drop("envelope", "reason")
    records = StreamedTable(accepted, settings, "change_records.parquet")
    run_job(feed.sparkSession, settings, intake.step, records.step)
    return records.read()


def summarize_ingest(change_log: DataFrame) -> DataFrame:
    """Count messages per database and change type. Quarantined messages have type "rejected" and a null database."""
    change_type = F.coalesce("change_type", F.lit("rejected"))
    return change_log.groupBy("db_name", change_type.alias("change_type")).agg(
        F.count("*").alias("line_count")
    )
