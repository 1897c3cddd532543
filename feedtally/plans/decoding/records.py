"""Message-level validation and decoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from feedtally.operators import envelopes
from feedtally.operators.lanes import ACCEPTED, QUARANTINE, filter_lane, route_to_lanes
from feedtally.operators.records import (
    LOG_DETAIL_COLUMNS,
    deserialize_records,
    change_log_columns,
    record_json,
)
from feedtally.operators.selection import Fleet
from feedtally.sinks.folders import write_table
from feedtally.sources.tables import read_feed, read_table


def feed_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the feed into accepted and quarantined messages, and return the quarantined ones with their reason."""
    messages = envelopes.parse_envelopes(read_feed(spark, data_dir))
    routed = route_to_lanes(messages, messages.drop(*envelopes.HEADER_TYPES).columns)
    validated_feed = write_table(routed, out_dir, "validated_feed", ["lane"])
    return filter_lane(validated_feed, QUARANTINE).select(
        "message_id", "job_id", "arrived_at", "reason", "envelope"
    )


def envelope_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the typed change log so downstream jobs do not need to parse envelopes again."""
    change_log = envelopes.get_change_events(
        read_feed(spark, data_dir), optional=LOG_DETAIL_COLUMNS
    ).select(*change_log_columns())
    return write_table(change_log, out_dir, "change_log")


def change_record_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a JSON change record for every event, and return the deserialized records."""
    record = F.when(F.col("reason").isNull(), record_json()).alias("record_json")
    routed = route_to_lanes(
        envelopes.parse_envelopes(read_feed(spark, data_dir)),
        ["message_id", record],
        ["envelope"],
    )
    records = filter_lane(
        write_table(routed, out_dir, "exported_records", ["lane"]), ACCEPTED
    )
    return deserialize_records(records.select("message_id", "record_json"))


def typed_envelopes_to_records(changes: DataFrame) -> DataFrame:
    """Convert typed envelopes to one change record per ``change_id``, for any ``after_image`` schema."""

    def get_json_safe_value(field: StructField) -> Column:
        value = F.col("after_image")[field.name]
        if isinstance(field.dataType, (FloatType, DoubleType)):
            # JSON cannot represent NaN or infinity, so replace them with null.
            return F.when(F.abs(value) < float("inf"), value)
        return value

    values = {
        field.name: get_json_safe_value(field)
        for field in changes.schema["after_image"].dataType
    }
    data = F.to_json(
        F.struct(*(value.alias(name) for name, value in values.items())),
        {"ignoreNullFields": "false"},
    )
    null_count = sum(value.isNull().cast("int") for value in values.values())
    has_after_image = F.col("after_image").isNotNull()
    records = changes.select(
        "change_id",
        "origin.db_name",
        "origin.table_name",
        envelopes.change_type().alias("change_type"),
        F.when(has_after_image, data).otherwise("{}").alias("data"),
        F.when(has_after_image, len(values)).otherwise(0).alias("data_members"),
        F.when(has_after_image, null_count).otherwise(0).alias("null_members"),
    )
    return records.dropna(subset=["db_name", "table_name", "change_type"]).distinct()


def typed_envelope_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert typed parcel envelopes to the same change record format as text envelopes."""
    return typed_envelopes_to_records(read_table(spark, data_dir, "parcel_changes"))


def evaluate_table_selection(feed: DataFrame, fleet: Fleet) -> DataFrame:
    """Evaluate each job's table selection rules. Events are aggregated first, so patterns are matched once per table."""
    group_keys = ("job_id", "schema_name", "table_name")
    table_counts = (
        envelopes.get_table_events(feed)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("event_count"))
    )
    return fleet.with_settings(table_counts).select(
        *group_keys, fleet.verdict().alias("verdict"), "event_count"
    )


def table_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tables each job's settings include, and how many events they exclude."""
    return evaluate_table_selection(
        read_feed(spark, data_dir), Fleet(read_table(spark, data_dir, "capture_jobs"))
    )
