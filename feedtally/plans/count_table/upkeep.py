"""Jobs that rewrite the count table. Each writes a new ``count_history``, which the next one can take as its input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.functions import times
from feedtally.operators.lanes import QUARANTINE, filter_lane, route_to_lanes
from feedtally.operators.windows import (
    COUNT_COLUMNS,
    COUNT_KEY,
    to_count_table_rows,
    sink_type,
)
from feedtally.plans.count_table.stored import (
    get_daily_totals,
    is_valid_window_count,
    get_window_counts,
)
from feedtally.plans.counting.inserts import closed_counts
from feedtally.sinks.folders import write_table
from feedtally.sources.tables import read_feed, read_history
from feedtally.workspace import materialize_with_stats

COMPACT_BEFORE = dt.date(2024, 3, 1)


def _has_key() -> Column:
    return F.col("sink_type").isNotNull() & F.col("window_start").isNotNull()


def validate_counts(history: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation rule that the row fails, or null if it is valid."""
    start = F.col("start")
    length = F.col("end") - F.col("start")
    rules = {
        "bad_bounds": length > 0,
        "misaligned": F.try_mod(start, length) == 0,
        "bad_label": F.col("sink_type") == sink_type(length),
        "bad_count": F.col("insert_count") >= 1,
        "bad_emit_time": times.parse_clock("emitted_at").isNotNull(),
    }
    reason = F.coalesce(
        *(
            F.when(~condition.eqNullSafe(True), name)
            for name, condition in rules.items()
        )
    )
    bounds = {
        name: times.epoch_micros(times.parse_bound(f"window_{name}"))
        for name in ("start", "end")
    }
    return history.withColumns(bounds).select(*history.columns, reason.alias("reason"))


def count_table_validate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid count rows to separate partitions, and return the invalid ones with their reason."""
    routed = route_to_lanes(
        validate_counts(read_history(spark, data_dir)), COUNT_COLUMNS
    )
    return filter_lane(
        write_table(routed, out_dir, "validated_counts", ["lane"]), QUARANTINE
    )


def deduplicate_counts(history: DataFrame) -> DataFrame:
    """Keep one row per window, by highest count and then latest write. ``copies`` is the window's original row count."""
    return (
        history.filter(_has_key())
        .groupBy(*COUNT_KEY)
        .agg(
            F.max(F.struct("insert_count", "emitted_at", "window_end")).alias("best"),
            F.count("*").alias("copies"),
        )
        .select(*COUNT_KEY, "best.*", "copies")
        .select(*COUNT_COLUMNS, "copies")
    )


def count_table_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove duplicate windows caused by retries and restarts, and write rows with a null key to a separate table."""
    history = read_history(spark, data_dir)
    write_table(history.filter(~_has_key()), out_dir, "keyless_counts")
    return write_table(deduplicate_counts(history), out_dir, "count_history")


def upsert_counts(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, returning one row per window with its ``action``. Deduplication and merge share one shuffle."""
    is_fresh = F.col("is_fresh")
    action = (
        F.when(F.bool_and(is_fresh), "inserted")
        .when(F.bool_or(is_fresh), "updated")
        .otherwise("kept")
    )
    preferred_row = F.max(
        F.struct(is_fresh, "insert_count", "window_end", "emitted_at")
    )
    return (
        history.filter(_has_key())
        .select(*COUNT_COLUMNS, F.lit(False).alias("is_fresh"))
        .unionByName(updates.select(*COUNT_COLUMNS, F.lit(True).alias("is_fresh")))
        .groupBy(*COUNT_KEY)
        .agg(preferred_row.alias("best"), action.alias("action"))
        .select(*COUNT_KEY, "best.*", "action")
        .select(*COUNT_COLUMNS, "action")
    )


def count_table_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert counts recomputed from the feed into the count table, leaving one row per window."""
    merged = upsert_counts(
        read_history(spark, data_dir), closed_counts(read_feed(spark, data_dir))
    )
    return write_table(merged, out_dir, "count_history").drop("emitted_at")


def backfill_missing_days(history: DataFrame) -> DataFrame:
    """Sum the stored hourly counts into daily rows, for days that have hourly rows but no valid daily row."""
    stored_days = get_window_counts(history, "day").select(
        "db_name", times.to_date("start").alias("count_day"), "start"
    )
    start = times.epoch_micros(F.col("count_day").cast("timestamp_ntz"))
    missing_days = (
        get_daily_totals(history)
        .join(stored_days, ["db_name", "count_day"], "left")
        .filter(F.col("start").isNull())
    )
    with_bounds = missing_days.withColumns(
        {"start_us": start, "end_us": start + times.DAY}
    )
    return to_count_table_rows(with_bounds, "hours_found", count_type="bigint")


def count_table_day_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the missing daily rows and return them."""
    history = read_history(spark, data_dir)
    return _write_count_table(history, backfill_missing_days(history), out_dir)


def compact_counts(history: DataFrame, before: dt.date) -> tuple[DataFrame, DataFrame]:
    """Return the unchanged rows, and the per-minute rollups that replace finer-grained rows older than ``before``."""
    start = times.parse_bound("window_start")
    is_compactable = is_valid_window_count("minute") & (
        times.to_date(start) < F.lit(before)
    )
    minute_counts = (
        history.filter(is_compactable)
        .groupBy("db_name", times.epoch_micros(start).alias("start"))
        .agg(F.max("insert_count").alias("insert_count"), F.count("*").alias("copies"))
        .groupBy(
            "db_name", times.floor_to_multiple("start", times.MINUTE).alias("start_us")
        )
        .agg(
            F.sum("insert_count").alias("insert_count"),
            F.sum("copies").alias("replaced_rows"),
        )
        .withColumn("end_us", F.col("start_us") + times.MINUTE)
    )
    return history.filter(~is_compactable.eqNullSafe(True)), to_count_table_rows(
        minute_counts, "replaced_rows", count_type="bigint"
    )


def count_table_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: dt.date = COMPACT_BEFORE,
) -> DataFrame:
    """Compact the count table by replacing old 10-second rows with one row per minute, and return the new rows."""
    return _write_count_table(
        *compact_counts(read_history(spark, data_dir), before), out_dir
    )


def _write_count_table(
    unchanged: DataFrame, new_rows: DataFrame, out_dir: str | None
) -> DataFrame:
    """Write both inputs as one count table and return the new rows. Counts widen to bigint only on int overflow."""
    added = materialize_with_stats(
        new_rows, flag=F.col("insert_count").try_cast("int").isNull()
    )
    table = unchanged.select(*COUNT_COLUMNS).unionByName(
        added.frame.select(*COUNT_COLUMNS)
    )
    count_type = (
        "bigint" if added.flagged else unchanged.schema["insert_count"].dataType
    )
    write_table(
        table.withColumn("insert_count", F.col("insert_count").cast(count_type)),
        out_dir,
        "count_history",
    )
    return added.frame.drop("emitted_at")
