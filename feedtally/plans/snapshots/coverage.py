"""Snapshot completeness checks based on source table dumps and snapshot end markers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.operators import envelopes
from feedtally.operators.envelopes import CHANGE_TYPES, ROW_KEY, TABLE_KEY
from feedtally.operators.skew import join_lookup
from feedtally.sinks.folders import write_table
from feedtally.sources.tables import read_feed, read_table
from feedtally.workspace import materialize


def backfill_snapshots(feed: DataFrame, dump: DataFrame) -> DataFrame:
    """Return all snapshot reads plus one read for each dump row they missed, including the ``data`` payload.

    Keyless rows can't be matched individually, so they are backfilled only for tables with no snapshot reads.
    """

    def to_read_records(
        df: DataFrame, origin: str, id_column: str, timestamp_column: str, data: Column
    ) -> DataFrame:
        return df.select(
            F.lit(origin).alias("origin"),
            F.col(id_column).alias("source_id"),
            *ROW_KEY,
            F.lit(CHANGE_TYPES["r"]).alias("change_type"),
            F.col(timestamp_column).alias("seen_at"),
            data.alias("data"),
        )

    feed_reads = to_read_records(
        envelopes.get_table_events(feed, "r"),
        "feed",
        "message_id",
        "arrived_at",
        envelopes.image(),
    )
    reads = materialize(feed_reads)
    dump_reads = to_read_records(
        dump, "dump", "dump_id", "dumped_at", F.col("row_json")
    )
    has_key = F.col("row_key").isNotNull()

    value_columns = [name for name in dump_reads.columns if name not in ROW_KEY]
    missing_keyed = (
        dump_reads.filter(has_key)
        .groupBy(*ROW_KEY)
        .agg(F.max_by(F.struct(*value_columns), "source_id").alias("newest"))
        .join(
            reads.select(*ROW_KEY).distinct().withColumn("was_read", F.lit(True)),
            list(ROW_KEY),
            "left",
        )
        .filter(F.col("was_read").isNull())
        .select(*ROW_KEY, "newest.*")
    )
    missing_keyless = join_lookup(
        dump_reads.filter(~has_key),
        reads.select(*TABLE_KEY).distinct(),
        TABLE_KEY,
        "left_anti",
    ).distinct()
    return reads.unionByName(missing_keyed).unionByName(missing_keyless)


def snapshot_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing or incomplete snapshots from the dump and write all rows as read records."""
    backfilled = backfill_snapshots(
        read_feed(spark, data_dir), read_table(spark, data_dir, "table_dump")
    )
    return write_table(backfilled, out_dir, "completed_snapshots").drop("data")


def audit_snapshots(feed: DataFrame, dump: DataFrame) -> DataFrame:
    """Reconcile snapshot keys against dump keys for each table."""
    reads = envelopes.get_table_events(feed, "r").select(
        *ROW_KEY, F.lit(True).alias("is_read")
    )
    was_read = F.col("reads") > 0
    was_dumped = F.col("was_dumped")
    status = F.when(F.col("read_keys") == 0, "no_snapshot").when(
        F.col("missing_keys") > 0, "incomplete"
    )
    return (
        reads.unionByName(dump.select(*ROW_KEY, F.lit(False).alias("is_read")))
        .filter(F.col("row_key").isNotNull())
        .groupBy(*ROW_KEY)
        .agg(
            F.count_if("is_read").alias("reads"),
            F.bool_or(~F.col("is_read")).alias("was_dumped"),
        )
        .groupBy(*TABLE_KEY)
        .agg(
            F.count_if(was_dumped).alias("dumped_keys"),
            F.count_if(was_read).alias("read_keys"),
            F.count_if(~was_read).alias("missing_keys"),
            F.count_if(~was_dumped).alias("extra_keys"),
            (F.sum("reads") - F.count_if(was_read)).alias("repeated_reads"),
        )
        .withColumn("verdict", status.otherwise("complete"))
    )


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per table, whether snapshots delivered every row that existed in the source before the feed began."""
    return audit_snapshots(
        read_feed(spark, data_dir), read_table(spark, data_dir, "table_dump")
    )


def check_end_markers(feed: DataFrame) -> DataFrame:
    """Summarize each snapshot, identified by the LSN its reads share, and check whether its end marker arrived."""
    return (
        envelopes.get_table_events(
            feed, "r", having=["lsn"], optional=["snapshot_mark"]
        )
        .groupBy("db_name", "lsn")
        .agg(
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            F.count("*").alias("read_count"),
            F.count_distinct("schema_name", "table_name").alias("table_count"),
            (F.count_if(F.col("snapshot_mark") == "last") > 0).alias("is_complete"),
        )
    )


def snapshot_marker_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure snapshots and flag incomplete ones without relying on session gaps, which can split or merge loads."""
    return check_end_markers(read_feed(spark, data_dir))
