"""Source table row counts derived from change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.functions import times
from feedtally.operators import envelopes
from feedtally.operators.envelopes import ROW_KEY, TABLE_KEY
from feedtally.operators.skew import join_lookup
from feedtally.sources.tables import read_feed, read_table
from feedtally.workspace import materialize_with_stats


def track_table_sizes(feed: DataFrame, dump: DataFrame) -> DataFrame:
    """Count inserts, deletes and closing rows per table for each commit day with changes, using the dump as a baseline."""
    # Each truncate starts a new segment and resets the running row count to zero.
    segment_id = F.count_if("was_truncated").over(
        Window.partitionBy(*TABLE_KEY).orderBy("commit_day")
    )
    running_delta = F.sum("net_rows").over(
        Window.partitionBy(*TABLE_KEY, "era").orderBy("commit_day")
    )
    initial_count = F.coalesce(
        F.when(F.col("era") == 0, F.col("dumped_rows")), F.lit(0)
    )
    return (
        _compute_daily_deltas(feed)
        .join(_count_dump_rows(dump), list(TABLE_KEY), "left")
        .withColumn("era", segment_id)
        .select(
            *TABLE_KEY,
            "commit_day",
            "insert_count",
            "delete_count",
            (initial_count + running_delta).alias("closing_rows"),
        )
    )


def table_size_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each table's daily row count from its initial size, inserts, deletes and truncates."""
    return track_table_sizes(
        read_feed(spark, data_dir), read_table(spark, data_dir, "table_dump")
    )


def _compute_daily_deltas(feed: DataFrame) -> DataFrame:
    """Compute daily row count deltas. Only changes after a day's last truncate affect the size, so no sort is needed."""
    day_key = (*TABLE_KEY, "commit_day")
    commit_day = times.to_date(times.from_epoch_micros("commit_us"))
    changes = materialize_with_stats(
        envelopes.get_table_events(feed, "cdt", having=["lsn", "commit_us"])
        .groupBy(*ROW_KEY, "lsn", "op")
        .agg(
            F.min("message_id").alias("message_id"),
            F.min_by(commit_day, "message_id").alias("commit_day"),
        )
        .drop("row_key")
    )
    position = F.struct("lsn", "message_id")
    last_truncate = F.col("reset")
    truncates = (
        changes.frame.filter(F.col("op") == "t")
        .groupBy(*day_key)
        .agg(F.max(position).alias("reset"))
    )
    is_insert = F.col("op") == "c"
    is_delete = F.col("op") == "d"
    affects_size = last_truncate.isNull() | (position > last_truncate)
    return (
        join_lookup(changes, truncates, day_key, "left")
        .groupBy(*day_key)
        .agg(
            F.count_if(is_insert).alias("insert_count"),
            F.count_if(is_delete).alias("delete_count"),
            (
                F.count_if(is_insert & affects_size)
                - F.count_if(is_delete & affects_size)
            ).alias("net_rows"),
            F.bool_or(last_truncate.isNotNull()).alias("was_truncated"),
        )
    )


def _count_dump_rows(dump: DataFrame) -> DataFrame:
    distinct_rows = dump.select(
        *ROW_KEY, F.when(F.col("row_key").isNull(), F.col("dump_id"))
    ).distinct()
    return distinct_rows.groupBy(*TABLE_KEY).agg(F.count("*").alias("dumped_rows"))
