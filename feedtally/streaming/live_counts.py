"""Incrementally updated insert counts. Rows can be merged in any order, so the output table is the only state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.config import JobSettings
from feedtally.functions import times
from feedtally.operators import envelopes
from feedtally.operators.envelopes import TABLE_KEY
from feedtally.sinks.versioned import KeyedTable
from feedtally.sources.tables import stream_feed
from feedtally.streaming.runner import Step, run_job

LIVE_COUNTS_SCHEMA = (
    "db_name string, schema_name string, table_name string, total_count bigint, day_count bigint, hour_count bigint,"
    " last_insert_at timestamp_ntz"
)


def keep_live_counts(feed: DataFrame, settings: JobSettings) -> DataFrame:
    """Maintain one row per source table with its insert counts: in total, and for its latest insert's day and hour."""
    spark = feed.sparkSession
    table = KeyedTable(
        spark, settings.output_path("live_counts"), LIVE_COUNTS_SCHEMA, TABLE_KEY
    )
    inserts = envelopes.get_table_events(feed, "c").select(*TABLE_KEY, "arrived_at")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(_compute_live_count_updates(table.read(), batch), batch_id)

    run_job(
        spark,
        settings,
        Step("live_counts", inserts.writeStream.foreachBatch(upsert_batch)),
    )
    return table.read()


def _compute_live_count_updates(
    existing_counts: DataFrame, inserts: DataFrame
) -> DataFrame:
    """Merge hourly counts of new inserts into the existing counts. Day and hour counts cover only the latest period."""
    hourly_counts = inserts.groupBy(
        *TABLE_KEY, times.truncate("arrived_at", times.HOUR).alias("new_hour")
    ).agg(
        *(
            F.count("*").alias(name)
            for name in ("total_count", "day_count", "hour_count")
        ),
        F.max("arrived_at").alias("last_insert_at"),
    )

    def sum_latest_period(count_column: str, period_us: int) -> Column:
        is_latest = times.truncate("last_insert_at", period_us) == times.truncate(
            "latest", period_us
        )
        return F.sum(F.when(is_latest, F.col(count_column))).alias(count_column)

    return (
        hourly_counts.unionByName(existing_counts, allowMissingColumns=True)
        .withColumn(
            "latest", F.max("last_insert_at").over(Window.partitionBy(*TABLE_KEY))
        )
        .groupBy(*TABLE_KEY)
        .agg(
            F.sum("total_count").alias("total_count"),
            sum_latest_period("day_count", times.DAY),
            sum_latest_period("hour_count", times.HOUR),
            F.max("last_insert_at").alias("last_insert_at"),
            F.count("new_hour").alias("new_hours"),
        )
        .filter(F.col("new_hours") > 0)
        .drop("new_hours")
    )


def stream_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a dashboard table of insert counts per source table, without waiting for windows to close."""
    return keep_live_counts(
        stream_feed(spark, data_dir), JobSettings.fresh(spark, "live-counts")
    )
