"""Gap-based sessionization of archived rows, without shuffling all rows of a key to one task.

Rows are first pre-aggregated into *slots*: time buckets no longer than the gap, which can never contain two sessions.
The number of slots per key is bounded by the time range rather than the row count. Slots are then sessionized within
each hour, and only one row per hour is used to merge sessions across hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions import times
from feedtally.operators.skew import join_lookup
from feedtally.workspace import materialize_with_stats

# The default maximum gap between consecutive rows of a session.
SESSION_GAP_SECONDS = 5


def slots(
    df: DataFrame, keys: Sequence[str], gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key and ``slot`` of ``arrived_at``, with ``first_us``, ``last_us`` and ``aggregates``."""
    return (
        _with_time_slot(df, gap_seconds)
        .groupBy(*keys, "slot")
        .agg(
            F.min("arrival_us").alias("first_us"),
            F.max("arrival_us").alias("last_us"),
            *aggregates,
        )
    )


def sessionize_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: Column | int
) -> DataFrame:
    """Add ``session_start`` to rows spanning ``first_us`` to ``last_us``. The gap threshold is inclusive."""
    gap = F.lit(gap_seconds).cast("bigint") * times.SECOND
    merged = _merge_sessions_across_hours(
        _sessionize_within_hours(spans, keys, gap), keys, gap
    )
    start = F.coalesce(
        "_start", F.max("_head_start").over(Window.partitionBy(*keys, "_hour"))
    )
    return merged.select(
        *spans.columns, times.from_epoch_micros(start).alias("session_start")
    )


def with_session_start(
    df: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add ``session_start`` to every row, for aggregates such as distinct counts that aren't additive across slots."""
    slotted = materialize_with_stats(
        _with_time_slot(df, gap_seconds).drop("arrival_us")
    )
    starts = sessionize_spans(
        slots(slotted.frame, keys, gap_seconds), keys, gap_seconds
    )
    return join_lookup(
        slotted, starts.select(*keys, "slot", "session_start"), [*keys, "slot"]
    ).drop("slot")


def _with_time_slot(df: DataFrame, gap_seconds: int) -> DataFrame:
    with_arrival = df.withColumn("arrival_us", times.epoch_micros("arrived_at"))
    return with_arrival.withColumn(
        "slot", times.floor_to_multiple("arrival_us", gap_seconds * times.SECOND)
    )


def _sessionize_within_hours(
    spans: DataFrame, keys: Sequence[str], gap: Column
) -> DataFrame:
    """Find the sessions that start after each hour's first row (its *head*). ``_start`` is null in the head's session.

    Also adds the hour's last such session start and its maximum end time to every row.
    """
    first_us = F.col("first_us")
    running_window = Window.partitionBy(*keys, "_hour").orderBy(first_us)
    hour_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_session_start = F.when(first_us - F.col("_reach") > gap, first_us)
    return (
        spans.withColumn("_hour", times.floor_to_multiple(first_us, times.HOUR))
        .withColumn(
            "_reach",
            F.max("last_us").over(
                running_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumns(
            {
                "_is_head": F.col("_reach").isNull(),
                "_start": F.max(new_session_start).over(running_window),
                "_last_start": F.max(new_session_start).over(hour_window),
                "_hour_reach": F.max("last_us").over(hour_window),
            }
        )
    )


def _merge_sessions_across_hours(
    hourly_sessions: DataFrame, keys: Sequence[str], gap: Column
) -> DataFrame:
    """Add ``_head_start`` to each hour's first row: the start of the earlier session it continues, or else its own start.

    Only these first rows share a window partition per key. All other rows stay partitioned by key and hour.
    """
    first_us = F.col("first_us")
    is_head = F.col("_is_head")
    head_window = Window.partitionBy(*keys, F.when(~is_head, F.col("_hour"))).orderBy(
        first_us
    )
    continues_session = first_us - F.lag("_hour_reach").over(head_window) <= gap
    prev_start = F.max(F.coalesce("_last_start", "_opened")).over(
        head_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_starts = hourly_sessions.withColumn(
        "_opened", F.when(~continues_session.eqNullSafe(True), first_us)
    )
    return with_starts.withColumn(
        "_head_start", F.when(is_head, F.coalesce("_opened", prev_start))
    )
