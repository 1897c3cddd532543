"""Corrections to a job's output for messages that were read after their window had been written.

Written rows are immutable, but the intake retains every selected event, however late it was read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.config import ConfigError, JobSettings
from feedtally.functions import times
from feedtally.operators import envelopes
from feedtally.streaming.intake import count_missing_batches, read_intake


def read_intake_and_watermark(
    spark: SparkSession, settings: JobSettings
) -> tuple[DataFrame, Column]:
    """Return a job's selected intake rows and the watermark (epoch microseconds) up to which windows have closed."""
    if settings.clock != "arrival":
        raise ConfigError("by the wall clock no message is ever late")
    if missing_count := count_missing_batches(spark, settings):
        raise ConfigError(
            f"{missing_count} batches are gone from the intake in {settings.folder}, so it can't be recounted"
        )
    messages = read_intake(spark, settings)
    watermark_us = (
        times.epoch_micros(envelopes.max_arrival_time(messages))
        - settings.lateness_seconds * times.SECOND
    )
    return messages.filter(F.col("db_name").isNotNull()), watermark_us


def compute_corrections(written: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the row-level diff from ``written`` to ``recomputed``, with a ``correction`` of "withdraw" or "add"."""
    signed_rows = written.withColumn("side", F.lit(-1)).unionByName(
        recomputed.withColumn("side", F.lit(1))
    )
    correction = F.when(F.sum("side") < 0, "withdraw").when(F.sum("side") > 0, "add")
    return (
        signed_rows.groupBy(*written.columns)
        .agg(correction.alias("correction"))
        .dropna(subset="correction")
    )
