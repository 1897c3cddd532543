"""Source transaction summaries and dependency groups of tables and transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.functions import times
from feedtally.operators import envelopes
from feedtally.operators.envelopes import ROW_KEY, TABLE_KEY
from feedtally.operators.graphs import group_by_shared_link
from feedtally.operators.skew import join_lookup
from feedtally.operators.windows import STANDARD_WINDOWS
from feedtally.sources.tables import read_feed
from feedtally.workspace import materialize_with_stats


def summarize_transactions(feed: DataFrame) -> DataFrame:
    """Return one summary row per transaction, deduplicating changes to their first delivery."""
    window_start = times.floor_to_multiple(
        times.epoch_micros("arrived_at"), min(STANDARD_WINDOWS) * times.SECOND
    )
    return (
        envelopes.get_table_events(feed, "cudt", having=["tx_id", "lsn"])
        .groupBy(*ROW_KEY, "tx_id", "lsn", "op")
        .agg(F.min("arrived_at").alias("arrived_at"))
        .groupBy("db_name", "tx_id")
        .agg(
            F.count("*").alias("change_count"),
            F.count_if(F.col("op") == "c").alias("insert_count"),
            _count_distinct_via_set(F.struct("schema_name", "table_name")).alias(
                "table_count"
            ),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            _count_distinct_via_set(window_start).alias("window_count"),
        )
    )


def _count_distinct_via_set(column: Column) -> Column:
    """Count distinct non-null values per group. Intended for bounded-cardinality values such as tables or time windows.

    With two ``count_distinct`` calls alongside other aggregates, Spark would expand every row threefold and add a shuffle.
    """
    return F.size(F.collect_set(column)).cast("bigint")


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct source transactions to find large ones and those spanning multiple 10-second windows."""
    return summarize_transactions(read_feed(spark, data_dir))


def group_tables(feed: DataFrame) -> DataFrame:
    """Link tables by shared transactions and label each with its connected component's first table and size."""
    table = F.struct("schema_name", "table_name")
    changes = envelopes.get_table_events(feed, "cudt", having=["tx_id"]).withColumn(
        "node", F.to_json(table)
    )
    group_window = Window.partitionBy("db_name", "root")
    first_table = F.min(table).over(group_window)
    return (
        group_by_shared_link(changes, "db_name", ["tx_id"])
        .withColumn(
            "name", F.from_json("node", "schema_name string, table_name string")
        )
        .select("db_name", "name.*", "root")
        .select(
            *TABLE_KEY,
            first_table["schema_name"].alias("group_schema"),
            first_table["table_name"].alias("group_table"),
            F.count("*").over(group_window).alias("group_size"),
        )
    )


def co_changed_table_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables so that a capture job can be divided into table lists without splitting any transaction."""
    return group_tables(read_feed(spark, data_dir))


def group_transactions(feed: DataFrame) -> DataFrame:
    """Link transactions by shared rows and label each with its connected component's minimum ID and size."""
    changes = envelopes.get_table_events(
        feed, "cud", having=["tx_id"]
    ).withColumnRenamed("tx_id", "node")
    members = materialize_with_stats(
        group_by_shared_link(
            changes, "db_name", ["schema_name", "table_name", "row_key"]
        )
    )
    group_key = ("db_name", "root")
    group_stats = members.frame.groupBy(*group_key).agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    # Most groups are single transactions, which need no lookup.
    return join_lookup(
        members, group_stats.filter(F.col("size") > 1), group_key, "left"
    ).select(
        "db_name",
        F.col("node").alias("tx_id"),
        F.coalesce("least", "node").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def transaction_replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each database's transactions into groups that share no rows and can be replayed independently."""
    return group_transactions(read_feed(spark, data_dir))
