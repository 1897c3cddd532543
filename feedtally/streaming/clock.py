"""Clocks and watermarks that determine when a streaming job's windows close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.config import JobSettings
from feedtally.functions import times


def get_clock_timestamps(
    messages: DataFrame, settings: JobSettings
) -> tuple[DataFrame, Column]:
    """Return the rows that advance the job's clock and an expression for their timestamps in epoch microseconds.

    Every message advances the arrival clock, including updates and heartbeats. The wall clock also advances on one
    tick (an all-null row) per micro-batch, so it progresses while the source is idle. Ingested rows keep their
    ingestion timestamp. Each micro-batch reads all stored rows, so its tick never causes them to be treated as late.
    """
    if settings.clock == "arrival":
        return messages, times.epoch_micros("arrived_at")
    ticks = (
        messages.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    df = messages.unionByName(
        ticks.select(F.lit(None).cast("bigint").alias("taken_us")),
        allowMissingColumns=True,
    )
    return df, F.coalesce("taken_us", F.unix_micros(F.current_timestamp()))


def with_clock_watermark(
    messages: DataFrame, settings: JobSettings, time_scale: int = 1
) -> DataFrame:
    """Add a watermarked ``clock`` column for windowing and keep only ingested messages with a ``db_name``.

    Watermarks have millisecond precision. Use a ``time_scale`` of 1000 so that windows with microsecond boundaries
    close exactly.
    """
    df, timestamp_us = get_clock_timestamps(messages, settings)
    timestamped = df.withColumn("clock", F.timestamp_micros(timestamp_us * time_scale))
    watermarked = timestamped.withWatermark(
        "clock", f"{settings.lateness_seconds * time_scale} seconds"
    )
    # All rows must advance the watermark. Reference the clock column to prevent predicate pushdown below the watermark.
    always_false = F.col("clock") < F.timestamp_micros(F.lit(-(2**63)))
    return watermarked.filter(F.col("db_name").isNotNull() | always_false)


def window_bound(bound: str) -> Column:
    """Return the ``start`` or ``end`` of a streaming window in UTC."""
    return times.from_instant(F.col("window")[bound])
