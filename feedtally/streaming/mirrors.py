"""Mirrors of source tables, updated from the change feed and tolerant of out-of-order and duplicate changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.config import JobSettings
from feedtally.operators.envelopes import ROW_KEY
from feedtally.plans.replication.mirror import (
    ORDERING_COLUMNS,
    dump_to_entries,
    feed_to_entries,
    get_live_rows,
    get_latest_entries,
)
from feedtally.sinks.versioned import AppendTable, KeyedTable
from feedtally.sources.tables import read_table, stream_feed
from feedtally.streaming.runner import Step, run_job


def keep_mirror(
    feed: DataFrame, table_dump: DataFrame, settings: JobSettings
) -> DataFrame:
    """Mirror all source tables from the feed, and return the live rows. The first run bootstraps from the dump."""
    spark = feed.sparkSession
    entries = feed_to_entries(feed)
    mirror = KeyedTable(
        spark, settings.output_path("mirror"), entries.schema, ROW_KEY, ORDERING_COLUMNS
    )
    mirror.upsert(get_latest_entries(dump_to_entries(table_dump)), 0)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        mirror.upsert(get_latest_entries(batch), batch_id + 1)

    run_job(
        spark, settings, Step("mirror", entries.writeStream.foreachBatch(upsert_batch))
    )
    return get_live_rows(mirror.read())


def stream_change_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a mirror of all source tables from the stream, rewriting only what changes."""
    dump = read_table(spark, data_dir, "table_dump")
    return keep_mirror(
        stream_feed(spark, data_dir), dump, JobSettings.fresh(spark, "change-mirror")
    )


def keep_typed_mirror(
    parcel_changes: DataFrame, settings: JobSettings, key: str = "parcel_no"
) -> DataFrame:
    """Mirror a source table with primary key ``key`` from its typed envelopes, and return the live rows.

    The change with the highest LSN wins. Deletes are retained as tombstones marked ``is_deleted``, so an older
    change that arrives later can't restore the row. Invalid changes go to the ``unusable_changes`` table.
    """
    spark = parcel_changes.sparkSession
    is_delete = F.col("op") == "d"
    row_key = F.when(is_delete, F.col("before_image")[key]).otherwise(
        F.col("after_image")[key]
    )
    rejection_reason = (
        F.when(~F.col("op").isin(*"rcud").eqNullSafe(True), "bad_op")
        .when(
            F.col("origin.db_name").isNull() | F.col("origin.lsn").isNull(), "no_origin"
        )
        .when(row_key.isNull(), "no_key")
    )
    value_columns = [
        name
        for name in parcel_changes.schema["after_image"].dataType.names
        if name != key
    ]
    sort_key = F.struct("origin.lsn", "change_id")
    entry = F.struct(
        *(F.col("after_image")[name].alias(name) for name in value_columns),
        is_delete.alias("is_deleted"),
    )

    def get_latest_changes(batch: DataFrame) -> DataFrame:
        return (
            batch.filter(F.col("reason").isNull())
            .groupBy(F.col("origin.db_name"), row_key.alias(key))
            .agg(
                F.max_by(entry, sort_key).alias("entry"), F.max(sort_key).alias("order")
            )
            .select("db_name", key, "entry.*", "order.*")
        )

    validated = parcel_changes.withColumn("reason", rejection_reason)
    quarantine = AppendTable(
        spark, settings.output_path("unusable_changes"), validated.schema
    )
    mirror = KeyedTable(
        spark,
        settings.output_path("mirror"),
        get_latest_changes(validated).schema,
        ["db_name", key],
        newest_by=["lsn", "change_id"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.append(batch.filter(F.col("reason").isNotNull()), batch_id)
        mirror.upsert(get_latest_changes(batch), batch_id)

    run_job(
        spark,
        settings,
        Step("mirror", validated.writeStream.foreachBatch(process_batch)),
    )
    return (
        mirror.read()
        .filter(~F.col("is_deleted"))
        .select("db_name", key, *value_columns, "lsn")
    )
