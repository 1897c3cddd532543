"""Detect snapshot loads by sessionizing read events in the archived feed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.functions import times
from feedtally.operators import envelopes
from feedtally.operators.envelopes import TABLE_KEY
from feedtally.operators.regression import with_fitted_values
from feedtally.operators.sessions import (
    SESSION_GAP_SECONDS,
    sessionize_spans,
    slots,
    with_session_start,
)
from feedtally.sources.tables import read_feed


def find_load_sessions(
    feed: DataFrame, gaps: Sequence[int] = (SESSION_GAP_SECONDS, 60, 600)
) -> DataFrame:
    """Sessionize snapshot reads across all databases in one pass, for each session gap in ``gaps`` (seconds)."""
    spans = slots(
        envelopes.get_change_events(feed, "r"),
        ["db_name"],
        math.gcd(*gaps),
        F.count("*").alias("read_count"),
    )
    gap = F.col("gap_seconds")
    return (
        sessionize_spans(
            spans.withColumn("gap_seconds", F.explode(F.lit(sorted(set(gaps))))),
            ["gap_seconds"],
            gap,
        )
        .groupBy("gap_seconds", "session_start")
        .agg(
            times.from_epoch_micros(
                F.max("last_us") + gap.cast("bigint") * times.SECOND
            ).alias("session_end"),
            F.sum("read_count").alias("read_count"),
            F.count_distinct("db_name").alias("database_count"),
        )
    )


def global_snapshot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods during which any database was loading a snapshot."""
    return find_load_sessions(read_feed(spark, data_dir))


def summarize_loads_by_table(
    feed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each database's snapshot reads and compute per-table metrics for each session."""
    size_bytes = F.octet_length("envelope").alias("size")
    reads = envelopes.get_table_events(feed, "r").select(
        *TABLE_KEY, "row_key", "arrived_at", size_bytes
    )
    session_read_count = F.sum("read_count").over(
        Window.partitionBy("db_name", "session_start")
    )
    return (
        with_session_start(reads, ["db_name"], gap_seconds)
        .groupBy("db_name", "session_start", "schema_name", "table_name")
        .agg(
            F.count("*").alias("read_count"),
            F.count_distinct("row_key").alias("distinct_keys"),
            F.sum("size").alias("envelope_bytes"),
        )
        .withColumn("read_share", F.col("read_count") / session_read_count)
    )


def snapshot_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows and bytes per table for each snapshot load, to show which tables account for its size."""
    return summarize_loads_by_table(read_feed(spark, data_dir))


def model_load_durations(
    feed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Predict the duration of each table load with at least two reads, using a per-database linear regression."""
    features = ("read_count", "envelope_bytes")
    aggs = F.count("*").alias("read_count"), F.sum(F.octet_length("envelope")).alias(
        "envelope_bytes"
    )
    loads = (
        sessionize_spans(
            slots(envelopes.get_table_events(feed, "r"), TABLE_KEY, gap_seconds, *aggs),
            TABLE_KEY,
            gap_seconds,
        )
        .groupBy(*TABLE_KEY, F.col("session_start").alias("load_start"))
        .agg(
            *(F.sum(name).alias(name) for name in features),
            (F.max("last_us") - F.min("first_us")).alias("duration"),
        )
        .filter(F.col("read_count") >= 2)
    )
    return with_fitted_values(loads, ["db_name"], features, "duration").select(
        *TABLE_KEY,
        "load_start",
        *features,
        (F.col("duration") / times.MILLISECOND).alias("duration_ms"),
        F.greatest(F.col("fitted") / times.MILLISECOND, F.lit(1.0)).alias(
            "predicted_ms"
        ),
    )


def snapshot_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each database's table snapshot durations from row and byte counts to detect slow loads."""
    return model_load_durations(read_feed(spark, data_dir))
