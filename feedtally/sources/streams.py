"""Streaming sources. Each returns a stream with the ``change_feed`` schema."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.config import ConfigError, SourceSettings
from feedtally.functions import times
from feedtally.operators import envelopes
from feedtally.sources.tables import file_stream_reader, read_table, stream_table


def open_feed(spark: SparkSession, source: SourceSettings) -> DataFrame:
    """Stream messages from any configured source, unwrapping envelope payloads where needed."""
    messages = _open_messages(spark, source)
    return (
        envelopes.unwrap_payloads(messages)
        if source.envelope_form == "either"
        else messages
    )


def _open_messages(spark: SparkSession, source: SourceSettings) -> DataFrame:
    if source.kind == "kafka":
        return kafka_records_to_messages(
            spark.readStream.format("kafka").options(**topic_options(source)).load(),
            source.job_id,
        )
    if source.kind == "topics":
        is_subscribed = F.col("topic").rlike(
            rf"\A(?:{topic_options(source)['subscribePattern']})\z"
        )
        records = open_table(spark, source, "topic_records").filter(is_subscribed)
        return kafka_records_to_messages(
            records.withColumn("timestamp", times.to_instant("timestamp")),
            source.job_id,
        )
    if source.kind == "lines":
        return stream_lines(spark, source)
    return open_table(spark, source, "change_feed")


def open_table(
    spark: SparkSession, source: SourceSettings, name: str, streaming: bool = True
) -> DataFrame:
    """Read a table from the source's data directory as a streaming or batch DataFrame."""
    if not source.data_dir:
        raise ConfigError(
            f"this job reads the table {name}, so the source needs data_dir"
        )
    if streaming:
        return stream_table(spark, source.data_dir, name, source.files_per_batch)
    return read_table(spark, source.data_dir, name)


def topic_options(source: SourceSettings) -> dict[str, str]:
    """Build Kafka options to subscribe to a database's ``<prefix>.<schema>.<table>`` and heartbeat topics.

    The first run starts at the earliest offsets to include the initial snapshot. Later runs resume from the checkpoint.
    """
    prefix = re.escape(source.topic_prefix)
    topic_pattern = rf"{prefix}\..+|__debezium-heartbeat\.{prefix}"
    return {
        "subscribePattern": topic_pattern,
        "startingOffsets": "earliest",
        **source.options,
    }


def kafka_records_to_messages(records: DataFrame, job_id: int) -> DataFrame:
    """Convert Kafka records to messages, using the record timestamp as arrival time so replays produce the same windows.

    Message IDs are a per-partition base plus the offset, which preserves offset order within each partition.
    """
    base_id = F.shiftrightunsigned(F.xxhash64("topic", "partition"), 2)
    return records.select(
        (base_id + F.col("offset")).alias("message_id"),
        F.lit(job_id).cast("bigint").alias("job_id"),
        times.from_instant("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("row_key"),
        F.col("value").cast("string").alias("envelope"),
    )


def stream_lines(spark: SparkSession, source: SourceSettings) -> DataFrame:
    """Stream line-delimited envelopes from a landing directory. IDs and keys are null, and arrival time is ingestion time."""
    reader = file_stream_reader(spark, source.files_per_batch).options(**source.options)
    return reader.text(source.landing_dir).select(
        F.lit(None).cast("bigint").alias("message_id"),
        F.lit(source.job_id).cast("bigint").alias("job_id"),
        times.from_instant(F.current_timestamp()).alias("arrived_at"),
        F.lit(None).cast("string").alias("row_key"),
        F.col("value").alias("envelope"),
    )
